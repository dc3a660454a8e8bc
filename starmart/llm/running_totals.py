"""Positions and running totals over a whole table in a given order.

No task sees more than its own range of the order: ranges are written with
their number, each range's total is summed, and the totals of the ranges
before (one row per range) are added to the running total inside a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tables


def with_running_totals(df: DataFrame, order: list, size: str, folder: str, name: str) -> DataFrame:
    """Add ``before`` (sum of ``size`` over earlier rows) and ``position`` (number of earlier rows)."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id())
    parted = tables.written(parted, folder, name)
    totals = parted.groupBy("range").agg(F.sum(size).alias("total"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "range",
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range").orderBy(*order)
    until = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range, at most spark.sql.shuffle.partitions of them.
    return (
        parted.join(F.broadcast(starts), "range")
        .withColumn("before", F.col("total_before") + F.sum(size).over(until) - F.col(size))
        .withColumn("position", F.col("rows_before") + F.row_number().over(inside) - 1)
        .drop("range", "total_before", "rows_before")
    )
