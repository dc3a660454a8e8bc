"""Why the four marts' amounts differ, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_sum

REASONS = ("unknown_products", "inactive_products", "unknown_customers", "missing_discounts")
# Which reasons keep a line's value out of a mart.
MARTS = {
    "supplier": REASONS[:1],
    "product": REASONS[:2],
    "customer": REASONS[2:],
    "sales": REASONS,
}


def mart_differences(
    lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, facts: dict[str, DataFrame]
) -> DataFrame:
    """Per month and mart: the value of all lines, what the mart misses by reason, its discounts and its own value.

    ``facts`` holds per mart a table of ``day`` and ``amount``.  A line counts
    under the first reason that applies.  Only lines of dated orders count; a
    line without price or quantity is worth nothing.
    """
    known = products.select("product_id", F.coalesce(~F.col("discontinued"), F.lit(False)).alias("active"))
    buyers = customers.select("customer_id", F.lit(True).alias("known_customer"))
    dated = orders.where(F.col("order_date").isNotNull()).join(buyers, "customer_id", "left")
    worth = F.coalesce(F.col("unit_price") * F.col("quantity"), F.lit(0))
    # Lines are added up per order and product before the products are joined.
    sold = lines.join(dated.select("order_id", F.trunc("order_date", "month").alias("month"), "known_customer"), "order_id")
    sold = sold.groupBy("month", "product_id", "known_customer", F.isnull("discount").alias("missing")).agg(F.sum(worth).alias("gross"))
    sold = sold.join(known, "product_id", "left")
    applies = {
        "unknown_products": F.isnull("active"),
        "inactive_products": ~F.col("active"),
        "unknown_customers": F.isnull("known_customer"),
        "missing_discounts": F.col("missing"),
    }
    tables = []
    for mart, reasons in MARTS.items():
        reason = F.coalesce(*[F.when(applies[r], r) for r in reasons])
        missed = {r: money_sum(F.when(reason == r, F.col("gross")).otherwise(0)) if r in reasons else F.lit(0).cast("decimal(28,2)") for r in REASONS}
        value = facts[mart].groupBy(F.trunc("day", "month").alias("month")).agg(money_sum("amount").alias("mart_value"))
        months = sold.groupBy("month").agg(money_sum("gross").alias("gross_value"), *[missed[r].alias(r) for r in REASONS])
        months = months.join(value, "month", "left").withColumn("mart_value", F.coalesce("mart_value", F.lit(0).cast("decimal(28,2)")))
        rest = reduce(lambda left, r: left - F.col(r), REASONS, F.col("gross_value")) - F.col("mart_value")
        tables.append(
            months.select("month", F.lit(mart).alias("mart"), "gross_value", *REASONS, rest.cast("decimal(28,2)").alias("discounts"), "mart_value")
        )
    return reduce(DataFrame.unionByName, tables)


# Reference SQL (DuckDB) over the source tables.

_VALUES_SQL = """
WITH l AS (SELECT date_trunc('month', h.order_date) AS month, h.order_date, h.customer_id, d.unit_price * d.quantity AS value,
                  CAST(d.discount AS DECIMAL(7,6)) AS rate, p.product_id IS NOT NULL AS known, coalesce(NOT p.discontinued, false) AS active,
                  c.customer_id IS NOT NULL AS buyer
           FROM order_details d JOIN order_headers h ON h.order_id = d.order_id AND h.order_date IS NOT NULL
           LEFT JOIN products p ON p.product_id = d.product_id LEFT JOIN customers c ON c.customer_id = h.customer_id),
days AS (SELECT month, round(SUM(value * (1 - rate)), 2) AS amount FROM l WHERE buyer GROUP BY month, order_date, customer_id),
lines AS (SELECT month, 'supplier' AS mart, value, CASE WHEN NOT known THEN 1 END AS reason, value AS amount FROM l
          UNION ALL SELECT month, 'product', value, CASE WHEN NOT known THEN 1 WHEN NOT active THEN 2 END, value FROM l
          UNION ALL SELECT month, 'customer', value, CASE WHEN NOT buyer THEN 3 WHEN rate IS NULL THEN 4 END, NULL FROM l
          UNION ALL SELECT month, 'sales', value,
                           CASE WHEN NOT known THEN 1 WHEN NOT active THEN 2 WHEN NOT buyer THEN 3 WHEN rate IS NULL THEN 4 END,
                           value - round(rate, 2) FROM l
          UNION ALL SELECT month, 'customer', 0, NULL, amount FROM days),
sums AS (SELECT month, mart, coalesce(SUM(value), 0) AS gross_value, coalesce(SUM(value) FILTER (reason = 1), 0) AS unknown_products,
                coalesce(SUM(value) FILTER (reason = 2), 0) AS inactive_products, coalesce(SUM(value) FILTER (reason = 3), 0) AS unknown_customers,
                coalesce(SUM(value) FILTER (reason = 4), 0) AS missing_discounts, coalesce(SUM(amount) FILTER (reason IS NULL), 0) AS mart_value
         FROM lines GROUP BY month, mart)
"""

_MONEY = "CAST({0} AS DECIMAL(28,2)) AS {0}"

MART_DIFFERENCES_SQL = (
    _VALUES_SQL
    + f"""SELECT CAST(month AS DATE) AS month, mart, {", ".join(_MONEY.format(c) for c in ("gross_value", *REASONS))},
       CAST(gross_value - {" - ".join(REASONS)} - mart_value AS DECIMAL(28,2)) AS discounts, {_MONEY.format("mart_value")}
FROM sums"""
)
