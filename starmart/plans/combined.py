"""Reports that combine several marts, one row per customer or per supplier.

Each input is summed per key first; the per-key results are then left-joined
to the customer (or supplier) list, so every customer or supplier appears,
with counts of 0 and NULL sums when it has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.ordering import asc
from starmart.operators.facts import (
    FACT_CUSTOMER_SALES_SQL,
    FACT_PRODUCT_SALES_SQL,
    FACT_SALES_SQL,
    FACT_SUPPLIER_PURCHASES_SQL,
)
from starmart.plans.customer_reports import segment_of
from starmart.plans.product_reports import ACTIVE_PRODUCTS_SQL


def _zero():
    return F.lit(0).cast("bigint")


def customer_360(
    orders: DataFrame, customers: DataFrame, customer_fact: DataFrame, sales_fact: DataFrame
) -> DataFrame:
    """Order history, customer-mart spend and segment, and sales-mart spend per customer.

    The two spends differ by design: the customer mart applies the discount
    as a rate, the sales mart subtracts it as an amount and counts active
    products only.
    """
    history = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    net = customer_fact.groupBy("customer_id").agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("net_spent"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    sales = sales_fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.sum("total_amount").cast("decimal(28,2)").alias("sales_total"),
    )
    rows = (
        customers.select("customer_id", "company_name")
        .join(history, "customer_id", "left")
        .join(net, "customer_id", "left")
        .join(sales, "customer_id", "left")
    )
    segment = F.when(F.col("fact_rows").isNotNull(), segment_of(F.col("net_spent")))
    return rows.select(
        "customer_id",
        "company_name",
        F.coalesce(F.col("orders"), _zero()).cast("bigint").alias("orders"),
        "first_order_date",
        "last_order_date",
        "net_spent",
        segment.alias("customer_segment"),
        F.coalesce(F.col("sales_lines"), _zero()).cast("bigint").alias("sales_lines"),
        "sales_total",
    ).orderBy(asc("customer_id"))


def supplier_scorecard(
    suppliers: DataFrame,
    products: DataFrame,
    dim_product: DataFrame,
    purchases: DataFrame,
    product_sales: DataFrame,
) -> DataFrame:
    """Purchase spend, active days, sales of active products and product counts per supplier."""
    bought = purchases.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.sum("total_purchase_amount").cast("decimal(28,2)").alias("total_purchase_value"),
    )
    per_product = product_sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_sold").alias("units"),
        F.sum("total_sales").alias("revenue"),
    )
    sold = per_product.join(dim_product.select("product_id", "supplier_id"), "product_id").groupBy(
        "supplier_id"
    ).agg(
        F.sum("lines").alias("sales_lines"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast("decimal(28,2)").alias("sales_revenue"),
    )
    active = dim_product.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("active_products"))
    retired = (
        products.where(F.col("discontinued") == F.lit(True))
        .groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("discontinued_products"))
    )
    rows = (
        suppliers.select("supplier_id", "company_name")
        .join(bought, "supplier_id", "left")
        .join(sold, "supplier_id", "left")
        .join(active, "supplier_id", "left")
        .join(retired, "supplier_id", "left")
    )
    return rows.select(
        "supplier_id",
        "company_name",
        F.coalesce(F.col("purchase_days"), _zero()).cast("bigint").alias("purchase_days"),
        "total_purchase_value",
        F.coalesce(F.col("sales_lines"), _zero()).cast("bigint").alias("sales_lines"),
        "units_sold",
        "sales_revenue",
        F.coalesce(F.col("active_products"), _zero()).cast("bigint").alias("active_products"),
        F.coalesce(F.col("discontinued_products"), _zero()).cast("bigint").alias("discontinued_products"),
    ).orderBy(asc("supplier_id"))


# Reference SQL (DuckDB) over the source tables.

CUSTOMER_360_SQL = f"""
WITH cf AS ({FACT_CUSTOMER_SALES_SQL}), sf AS ({FACT_SALES_SQL}),
hist AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
                min(order_date) AS first_order_date, max(order_date) AS last_order_date
         FROM order_headers GROUP BY customer_id),
net AS (SELECT customer_id, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS net_spent
        FROM cf GROUP BY customer_id),
sales AS (SELECT customer_id, COUNT(*) AS sales_lines,
                 CAST(SUM(total_amount) AS DECIMAL(28,2)) AS sales_total
          FROM sf GROUP BY customer_id)
SELECT c.customer_id, c.company_name, CAST(COALESCE(h.orders, 0) AS BIGINT) AS orders,
       h.first_order_date, h.last_order_date, n.net_spent,
       CASE WHEN n.customer_id IS NULL THEN NULL
            WHEN n.net_spent > 10000 THEN 'VIP'
            WHEN n.net_spent BETWEEN 5000 AND 10000 THEN 'Premium'
            ELSE 'Standard' END AS customer_segment,
       CAST(COALESCE(s.sales_lines, 0) AS BIGINT) AS sales_lines, s.sales_total
FROM customers c
LEFT JOIN hist h ON c.customer_id = h.customer_id
LEFT JOIN net n ON c.customer_id = n.customer_id
LEFT JOIN sales s ON c.customer_id = s.customer_id
ORDER BY c.customer_id
"""

SUPPLIER_SCORECARD_SQL = f"""
WITH sp AS ({FACT_SUPPLIER_PURCHASES_SQL}), ps AS ({FACT_PRODUCT_SALES_SQL}),
dp AS ({ACTIVE_PRODUCTS_SQL}),
bought AS (SELECT supplier_id, COUNT(*) AS purchase_days,
                  CAST(SUM(total_purchase_amount) AS DECIMAL(28,2)) AS total_purchase_value
           FROM sp GROUP BY supplier_id),
sold AS (SELECT dp.supplier_id, COUNT(*) AS sales_lines,
                CAST(SUM(ps.quantity_sold) AS BIGINT) AS units_sold,
                CAST(SUM(ps.total_sales) AS DECIMAL(28,2)) AS sales_revenue
         FROM ps JOIN dp ON ps.product_id = dp.product_id GROUP BY dp.supplier_id),
active AS (SELECT supplier_id, COUNT(*) AS n FROM dp GROUP BY supplier_id),
retired AS (SELECT supplier_id, COUNT(*) AS n FROM products WHERE discontinued = true
            GROUP BY supplier_id)
SELECT s.supplier_id, s.company_name, CAST(COALESCE(b.purchase_days, 0) AS BIGINT) AS purchase_days,
       b.total_purchase_value, CAST(COALESCE(so.sales_lines, 0) AS BIGINT) AS sales_lines,
       so.units_sold, so.sales_revenue,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS active_products,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS discontinued_products
FROM suppliers s
LEFT JOIN bought b ON s.supplier_id = b.supplier_id
LEFT JOIN sold so ON s.supplier_id = so.supplier_id
LEFT JOIN active a ON s.supplier_id = a.supplier_id
LEFT JOIN retired r ON s.supplier_id = r.supplier_id
ORDER BY s.supplier_id
"""
