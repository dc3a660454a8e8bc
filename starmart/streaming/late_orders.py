"""Late-aware daily sales over order headers that arrive in any files.

Each micro-batch adds its orders with their line value as a partition for its
id, which a replay rewrites.  An order is late if an order with a smaller id
has a much newer date; files written in parallel do not arrive in id order, so
this is judged over everything landed when the result is read, with
:func:`starmart.plans.late_orders.judge_orders`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.tables import replace_table
from starmart.plans.late_orders import LATE_DAYS, daily_totals, judge_orders, order_values
from starmart.sources.schemas import ORDER_HEADERS
from starmart.streaming.common import run, write_batch


def header_stream(spark: SparkSession, landing: str, max_files: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(ORDER_HEADERS.schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing)
    )


def stream_daily_sales_late_aware(
    spark: SparkSession,
    headers: DataFrame,
    lines: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the job; each micro-batch adds its orders and their line value to ``out``.

    Only the lines of a micro-batch's own orders are summed.  Whether an order
    is late depends on all orders with a smaller id, which may arrive in any
    later file, so :func:`daily_result` judges the orders when it is read.
    """

    def load(batch: DataFrame, batch_id: int):
        orders = batch.select("order_id", "order_date")
        own = lines.join(orders, "order_id", "left_semi")
        write_batch(orders.join(order_values(own), "order_id", "left"), out, batch_id)

    writer = headers.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return run(writer, available_now)


def daily_result(spark: SparkSession, out: str, aside: str, days: int = LATE_DAYS) -> DataFrame:
    """Per order date: orders and line value over all orders landed so far that are not late.

    Late and undated orders are written to the table at ``aside`` (order_id,
    order_date, newest_before, status), replacing those of an earlier result.
    The same orders give the same result however they were split into files.
    """
    orders = spark.read.parquet(out)
    judged = judge_orders(orders, days=days)
    replace_table(judged.where(F.col("status") != "kept"), aside)
    kept = judged.where(F.col("status") == "kept").select("order_id")
    return daily_totals(orders.join(kept, "order_id", "left_semi")).orderBy("order_date")
