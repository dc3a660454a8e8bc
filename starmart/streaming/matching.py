"""Match order headers and order lines that arrive as two streams.

Files land in a folder per arrival time, ``arrived=2026-01-01 10:00:00``.  A
header or line waits a given time for its other half and is then set aside.
Time goes on when files of both streams arrive; :func:`land_clock` lets it go
on where one of them is quiet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.tables import table_exists
from starmart.sources.schemas import ORDER_DETAILS, ORDER_HEADERS, TableSpec
from starmart.streaming.common import BATCH, run, write_batch

WAIT = "7 days"


def arriving(spark: SparkSession, landing: str, spec: TableSpec, max_files: int = 1000) -> DataFrame:
    """The rows of ``spec`` landing in ``landing``, with the time of their folder."""
    schema = spec.schema.add("arrived", "timestamp")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


def land(rows: DataFrame, landing: str, arrived: str) -> None:
    """Add ``rows`` to a landing folder as files that arrived at the given time."""
    rows.write.mode("append").parquet(f"{landing}/arrived={arrived}")


def land_clock(spark: SparkSession, landing: str, spec: TableSpec, arrived: str) -> None:
    """Tell the stream the time by a row without any value, which belongs to no order."""
    land(spark.createDataFrame([(None,) * len(spec.names)], spec.schema).coalesce(1), landing, arrived)


def _last_batch(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """What the micro-batch before ``batch_id`` left in the table at ``path``."""
    folder = f"{path}/{BATCH}={batch_id - 1}"
    return spark.read.schema(schema).parquet(folder) if table_exists(spark, folder) else spark.createDataFrame([], schema)


def stream_match_orders(headers: DataFrame, lines: DataFrame, table: str, aside: str, waiting: str, checkpoint: str, wait: str = WAIT,
                        available_now: bool = True):
    """Write matched lines to ``table``, and headers and lines whose other half did not come in time to ``aside``.

    What waits lies in the table at ``waiting``, one partition per micro-batch,
    so it needs no memory between batches.  Each batch joins it with what has
    arrived.  A row's time is up when both streams are more than twice ``wait``
    past its arrival; it is forgotten one ``wait`` later, as halves that came
    after it still have to find it.  Which of the two comes first makes no
    difference.
    """
    rows = headers.select(F.lit(True).alias("header"), "order_id", "order_date", "customer_id", "arrived").unionByName(
        lines.select(F.lit(False).alias("header"), "order_id", "product_id", "unit_price", "quantity", "discount", "arrived"), True
    )
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    span = F.expr(f"INTERVAL {wait}")

    def load(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        clocks = _last_batch(spark, f"{waiting}/clocks", batch_id, "header boolean, arrived timestamp")
        moved = clocks.unionByName(batch.select("header", "arrived")).groupBy("header").agg(F.max("arrived").alias("arrived"))
        write_batch(moved.coalesce(1), f"{waiting}/clocks", batch_id)
        # Time is that of the slower stream, and unknown until both have begun.
        time = F.when(F.count("arrived") == 2, F.min("arrived"))
        before, after = (F.lit(_last_batch(spark, f"{waiting}/clocks", n, clocks.schema).agg(time).first()[0]) for n in (batch_id, batch_id + 1))
        up = lambda time: F.coalesce(F.col("arrived") + span + span < time, F.lit(False))
        held = _last_batch(spark, f"{waiting}/rows", batch_id, schema).withColumn("fresh", F.lit(False)).withColumn("closed", up(before))
        new = batch.where("order_id is not null").withColumn("fresh", F.lit(True)).withColumn("closed", F.lit(False))
        every = held.unionByName(new).withColumn("leaves", up(after) & ~F.col("closed"))
        h, d = every.where("header").alias("h"), every.where("not header").alias("d")
        near = F.expr(f"d.arrived BETWEEN h.arrived - INTERVAL {wait} AND h.arrived + INTERVAL {wait}")
        # What comes too late does not find a half that was given up.
        open_ = F.expr("NOT (h.fresh AND d.closed) AND NOT (d.fresh AND h.closed)")
        state = F.when(F.col("d.arrived").isNull(), "no_lines").when(F.col("h.arrived").isNull(), "no_header").otherwise("matched")
        found = h.join(d, (F.col("h.order_id") == F.col("d.order_id")) & near & open_, "full_outer").withColumn("state", state)
        found = found.where(F.when(F.col("state") == "matched", F.expr("h.fresh OR d.fresh")).otherwise(F.coalesce("h.leaves", "d.leaves")))
        found = found.select(
            F.coalesce("h.order_id", "d.order_id").alias("order_id"),
            "h.order_date",
            "h.customer_id",
            "d.product_id",
            "d.unit_price",
            "d.quantity",
            "d.discount",
            "state",
        ).persist()
        write_batch(found.where("state = 'matched'"), table, batch_id)
        write_batch(found.where("state <> 'matched'"), aside, batch_id)
        found.unpersist()
        forgotten = F.coalesce(F.col("arrived") + span + span + span < after, F.lit(False))
        write_batch(every.where(~forgotten).select(*rows.columns), f"{waiting}/rows", batch_id)

    return run(rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), available_now)


def match_streams(spark: SparkSession, header_landing: str, line_landing: str, out: str, wait: str = WAIT, max_files: int = 1000):
    """:func:`stream_match_orders` over two landing folders, with its tables and checkpoint under ``out``."""
    headers = arriving(spark, header_landing, ORDER_HEADERS, max_files)
    lines = arriving(spark, line_landing, ORDER_DETAILS, max_files)
    tables = [f"{out}/{name}" for name in ("matched", "unmatched", "waiting", "checkpoint")]
    return stream_match_orders(headers, lines, *tables, wait)


# Reference SQL (DuckDB) over the source tables.

MATCH_ORDERS_SQL = """
SELECT coalesce(h.order_id, l.order_id) AS order_id, h.order_date, h.customer_id, l.product_id, l.unit_price, l.quantity, l.discount,
       CASE WHEN h.order_id IS NULL THEN 'no_header' WHEN l.order_id IS NULL THEN 'no_lines' ELSE 'matched' END AS state
FROM order_headers h FULL JOIN order_details l ON l.order_id = h.order_id
"""
