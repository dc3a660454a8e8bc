"""Daily order counts and line value, setting aside orders entered late.

Orders are entered in ascending ``order_id``.  An order is late when its
order date is more than ``days`` days before the greatest order date among
all orders with a smaller id.  Late and undated orders are left out of the
daily figures and returned separately for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.running import max_before

LATE_DAYS = 30


def judge_orders(headers: DataFrame, carry: Column | None = None, days: int = LATE_DAYS) -> DataFrame:
    """Headers with ``newest_before`` and ``status`` ('kept', 'late' or 'undated')."""
    judged = max_before(
        headers.select("order_id", "order_date"), "order_id", "order_date", "newest_before", carry
    )
    late = F.col("order_date") < F.date_sub(F.col("newest_before"), days)
    status = (
        F.when(F.col("order_date").isNull(), "undated").when(late, "late").otherwise("kept")
    )
    return judged.withColumn("status", status)


def order_values(lines: DataFrame) -> DataFrame:
    """Summed line value per order."""
    return lines.groupBy("order_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("value"))


def daily_totals(valued: DataFrame) -> DataFrame:
    """Per order date of ``valued`` orders: how many there are and their summed value."""
    return valued.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("value").cast("decimal(28,2)").alias("line_value"),
    )


def daily_sales(kept: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily totals of ``kept`` orders; orders without lines still count."""
    return daily_totals(kept.select("order_id", "order_date").join(order_values(lines), "order_id", "left"))


def late_aware_daily_sales(headers: DataFrame, lines: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """The whole history at once: equals the final state of the streaming job."""
    judged = judge_orders(headers, days=days)
    return daily_sales(judged.where(F.col("status") == "kept"), lines).orderBy("order_date")


LATE_AWARE_DAILY_SALES_SQL = """
WITH j AS (
  SELECT order_id, order_date,
         max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS newest_before
  FROM order_headers),
kept AS (SELECT order_id, order_date FROM j
         WHERE order_date IS NOT NULL
           AND NOT (newest_before IS NOT NULL AND order_date < newest_before - INTERVAL 30 DAY)),
per_order AS (SELECT order_id, SUM(unit_price * quantity) AS value FROM order_details GROUP BY order_id)
SELECT k.order_date, COUNT(*) AS orders, CAST(SUM(p.value) AS DECIMAL(28,2)) AS line_value
FROM kept k LEFT JOIN per_order p ON k.order_id = p.order_id
GROUP BY k.order_date ORDER BY k.order_date
"""
