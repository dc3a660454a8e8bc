"""Helpers shared by the streaming jobs.

Every streaming job writes through ``foreachBatch`` into a table partitioned
by the micro-batch id, replacing only that batch's partition.  Structured
Streaming re-runs a micro-batch after a failure with the same id and the
same input, so a replay replaces its own output instead of adding to it:
together with the checkpoint this gives exactly-once tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = "stream_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as micro-batch ``batch_id``'s partition of the table at ``path``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def batch_time() -> str:
    """The wall-clock time of a micro-batch, as a timestamp literal string."""
    return dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")


def run(writer, trigger_available_now: bool = True):
    """Start ``writer``; with ``available_now`` it processes what has landed, then stops."""
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
