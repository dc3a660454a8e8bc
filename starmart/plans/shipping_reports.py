"""Shipping performance per shipper and month of the order date.

Counts orders, shipped and unshipped orders, shipments after the required
date, and shipments dated before the order (a data problem worth seeing),
with the exact mean days from order to shipment rounded half up to two
places.  Orders are grouped by their own ``ship_via`` value (NULL is one
group) and by the order month; orders without a date drop.  One aggregate
over the headers, partially computed on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import duck_ratio, exact_ratio
from starmart.functions.ordering import asc


def shipping_performance(orders: DataFrame) -> DataFrame:
    shipped = F.col("shipped_date").isNotNull()
    days = F.datediff("shipped_date", "order_date")
    rows = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(
            F.col("ship_via").alias("shipper_id"),
            F.year("order_date").cast("int").alias("year"),
            F.month("order_date").cast("int").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count_if(shipped).cast("bigint").alias("shipped"),
            F.count_if(F.col("shipped_date") > F.col("required_date")).cast("bigint").alias("late"),
            F.count_if(F.col("shipped_date") < F.col("order_date")).cast("bigint").alias("shipped_before_order"),
            F.sum(days).alias("days"),
        )
    )
    return rows.select(
        "shipper_id",
        "year",
        "month",
        "orders",
        "shipped",
        (F.col("orders") - F.col("shipped")).alias("unshipped"),
        "late",
        "shipped_before_order",
        exact_ratio("days", "shipped", 2, scale=0).alias("average_days_to_ship"),
    ).orderBy(asc("shipper_id"), "year", "month")


SHIPPING_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT ship_via AS shipper_id, CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month, COUNT(*) AS orders,
         COUNT(shipped_date) AS shipped,
         COUNT(*) FILTER (WHERE shipped_date > required_date) AS late,
         COUNT(*) FILTER (WHERE shipped_date < order_date) AS shipped_before_order,
         SUM(date_diff('day', order_date, shipped_date)) AS days
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT shipper_id, year, month, orders, shipped, orders - shipped AS unshipped, late,
       shipped_before_order, {duck_ratio("days", "shipped", 2, scale=0)} AS average_days_to_ship
FROM g ORDER BY shipper_id NULLS LAST, year, month
"""
