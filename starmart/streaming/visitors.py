"""Sessions of visitors from a stream of events in id order.

Each micro-batch joins its events to those of the sessions that are still
open.  A session that no event can extend any more is written out and
forgotten; the events of the others are kept as the batch's partition of a
table, which the next batch starts from.  A replayed micro-batch rewrites its
own partitions, so a restart neither loses nor doubles an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.tables import read_table
from starmart.plans.visitor_sessions import GAP, LATE, judge_events, purchases_marked, summarise, with_session
from starmart.session import materialize
from starmart.streaming.common import BATCH, run, write_batch

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def event_stream(spark: SparkSession, landing: str, max_files: int = 1000) -> DataFrame:
    return spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", max_files).parquet(landing)


def _before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    table = read_table(spark, path)
    return None if table is None else table.where(F.col(BATCH) < batch_id)


def _open_events(spark: SparkSession, out: str, batch_id: int) -> tuple[DataFrame | None, object]:
    """The events of the sessions open before ``batch_id``, and the newest time so far."""
    progress = _before(spark, f"{out}/progress", batch_id)
    last, newest = (None, None) if progress is None else progress.agg(F.max(BATCH), F.max("newest")).first()
    table = None if last is None else read_table(spark, f"{out}/open_events")
    return None if table is None else table.where(F.col(BATCH) == last).drop(BATCH), newest


def stream_visitor_sessions(spark: SparkSession, events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the job; under ``out`` it keeps ``sessions``, ``open_events``, ``progress`` and ``set_aside``.

    Late and incomplete events go to ``set_aside`` with their status.
    """

    def load(batch: DataFrame, batch_id: int):
        held, newest = _open_events(spark, out, batch_id)
        judged = materialize(judge_events(batch, F.lit(newest).cast("timestamp_ntz")))
        write_batch(judged.where("status <> 'kept'"), f"{out}/set_aside", batch_id)
        kept = purchases_marked(judged.where("status = 'kept'")).select("user_id", "ts", "event_id", "purchase")
        if held is not None:
            kept = kept.unionByName(held.select(kept.columns))
        rows = materialize(with_session(kept))
        newest = F.greatest(F.lit(newest).cast("timestamp_ntz"), F.lit(judged.agg(F.max("ts")).first()[0]).cast("timestamp_ntz"))
        sessions = summarise(rows)
        over = F.coalesce(F.col("ended_at") < newest - F.expr(f"INTERVAL {LATE}") - F.expr(f"INTERVAL {GAP}"), F.lit(False))
        sessions = materialize(sessions.withColumn("over", over))
        write_batch(sessions.where("over").drop("over"), f"{out}/sessions", batch_id)
        write_batch(rows.join(sessions.where("not over"), ["user_id", "started_at"], "left_semi"), f"{out}/open_events", batch_id)
        write_batch(spark.range(1).select(newest.alias("newest")), f"{out}/progress", batch_id)

    return run(events.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), available_now)


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions so far, those that may still go on included."""
    held, _ = _open_events(spark, out, 2**62)
    closed = read_table(spark, f"{out}/sessions")
    parts = [summarise(held)] if held is not None else []
    parts += [closed.drop(BATCH)] if closed is not None else []
    if not parts:
        return spark.createDataFrame([], "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, purchases bigint")
    return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0]
