"""Reports that combine marts: baskets, returning customers, reorders and a sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import duck_ratio, exact_ratio
from starmart.operators.facts import FACT_CUSTOMER_SALES_SQL, FACT_PRODUCT_SALES_SQL, FACT_SALES_SQL


def _day(date_id: str):
    return F.to_date(F.col(date_id).cast("string"), "yyyyMMdd")


def bought_together(lines: DataFrame, dim_product: DataFrame, companions: int = 5) -> DataFrame:
    """For each active product, the products most often found in the same order.

    A product counts once per order, and an order needs no header.  ``share``
    is the part of the product's orders that also hold the companion.  Of
    equals the smaller id comes first; a product always bought alone has no
    row.  Each pair is counted once and then read from both sides.
    """
    baskets = (
        lines.select("order_id", "product_id")
        .join(dim_product.select("product_id"), "product_id", "left_semi")
        .distinct()
    )
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    other = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (
        baskets.join(other, "order_id")
        .where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    sides = F.array(
        F.struct("product_id", "companion_id"),
        F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")),
    )
    best = Window.partitionBy("product_id").orderBy(F.col("shared_orders").desc(), "companion_id")
    return (
        pairs.select(F.inline(sides), "shared_orders")
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= companions)
        .join(orders, "product_id")
        .select(
            "product_id",
            "position",
            "companion_id",
            "shared_orders",
            "product_orders",
            exact_ratio("shared_orders", "product_orders", 6, scale=0).alias("share"),
        )
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many return, and what they spend.

    Takes the daily customer fact.  The fact is summed per customer and month
    first, so the windows see one row per customer and month, and then one
    per cohort and month.
    """
    monthly = fact.groupBy("customer_id", F.trunc(_day("date_id"), "month").alias("bought")).agg(
        F.sum("total_amount").alias("spent")
    )
    cohorts = (
        monthly.withColumn("cohort_month", F.min("bought").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_month", F.months_between("bought", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(28,2)").alias("net_spent"))
    )
    # Every customer of a cohort buys in its first month.
    first = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohorts.withColumn("cohort_customers", F.first("active_customers").over(first)).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        "net_spent",
        exact_ratio("active_customers", "cohort_customers", 6, scale=0).alias("retention_rate"),
    )


def restock_plan(products: DataFrame, suppliers: DataFrame, fact: DataFrame, days: int = 90) -> DataFrame:
    """Active products whose stock and open purchase orders are at or below the reorder level.

    ``units_sold`` covers the last ``days`` days of the product sales fact,
    and ``days_left`` is how long the available units last at that pace (NULL
    without sales).  A product without a stock or a reorder level is left out.
    """
    last_day = fact.select(F.date_sub(F.max(_day("date_id")), days)).scalar()
    sold = fact.where(_day("date_id") > last_day).groupBy("product_id").agg(F.sum("quantity_sold").alias("sold"))
    available = F.col("units_in_stock").cast("bigint") + F.coalesce("units_on_order", F.lit(0))
    low = products.where(~F.col("discontinued")).withColumn("units_available", available)
    names = suppliers.select("supplier_id", F.col("company_name").alias("supplier_name"))
    return (
        low.where(F.col("units_available") <= F.col("reorder_level"))
        .join(names, "supplier_id", "left")
        .join(sold, "product_id", "left")
        .withColumn("units_sold", F.coalesce("sold", F.lit(0)).cast("bigint"))
        .select(
            "product_id",
            "product_name",
            "supplier_name",
            "units_available",
            "reorder_level",
            "units_sold",
            F.when(
                F.col("units_sold") > 0, exact_ratio(F.col("units_available") * days, "units_sold", 1, scale=0)
            ).alias("days_left"),
        )
    )


def sales_cube(fact: DataFrame, categories: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by year, category name and customer country, with all subtotals and the grand total.

    ``all_years``, ``all_categories`` and ``all_countries`` tell a subtotal
    from a missing value.  The fact is summed per year, category and customer
    before the names are joined and the eight groupings are made.

    Customers are counted by marks: of a customer's rows, one is marked among
    all, one in each year, in each category and in each year and category.
    So the groupings sum marks and need not hold the customers themselves.
    """
    year = F.call_function("div", F.col("date_id"), F.lit(10000)).cast("int")
    partial = fact.groupBy(year.alias("year"), "category_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_sold").alias("units"),
        F.sum("total_amount").alias("sales"),
    )
    named = partial.join(F.broadcast(categories.select("category_id", "category_name")), "category_id", "left")

    def first(keys: list[str], order: list[str]):
        return F.row_number().over(Window.partitionBy("customer_id", *keys).orderBy(*order)) == 1

    # A customer has at most one row per year and category.
    marked = (
        named.repartition("customer_id")
        .withColumn("in_category", first(["category_name"], ["year", "lines"]))
        .withColumn("in_all", first([], ["year", "category_name", "lines"]))
        .withColumn("in_year", first(["year"], ["category_name", "lines"]))
        .withColumn("in_both", first(["year", "category_name"], ["lines"]))
    )
    # A customer listed more than once counts once in all, and once in each of its countries.
    places = customers.select("customer_id", "country").select(
        "*", first([], ["country"]).alias("place"), first(["country"], ["country"]).alias("country_place")
    )
    placed = marked.join(places, "customer_id", "left")
    known = F.col("customer_id").isNotNull()
    marks = ["in_both", "in_year", "in_category", "in_all"]
    cube = placed.cube("year", "category_name", "country").agg(
        (F.grouping("year") == 1).alias("all_years"),
        (F.grouping("category_name") == 1).alias("all_categories"),
        (F.grouping("country") == 1).alias("all_countries"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
        *[
            F.count_if(known & F.col(mark) & F.coalesce(F.col(place), F.lit(True))).alias(f"{mark}_{place}")
            for mark in marks
            for place in ("place", "country_place")
        ],
    )

    def counted(mark: str):
        return F.when(F.col("all_countries"), F.col(f"{mark}_place")).otherwise(F.col(f"{mark}_country_place"))

    number = (
        F.when(F.col("all_years") & F.col("all_categories"), counted("in_all"))
        .when(F.col("all_years"), counted("in_category"))
        .when(F.col("all_categories"), counted("in_year"))
        .otherwise(counted("in_both"))
    )
    flags = ["all_years", "all_categories", "all_countries"]
    return cube.select(*flags, "year", "category_name", "country", "lines", "units", "total_sales", number.alias("customers"))


# Reference SQL (DuckDB) over the source tables.

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE product_id IN (SELECT product_id FROM products WHERE discontinued = false)),
n AS (SELECT product_id, COUNT(*) AS product_orders FROM b GROUP BY 1),
c AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS shared_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, companion_id) AS p FROM c)
SELECT product_id, CAST(p AS INTEGER) AS position, companion_id, shared_orders, product_orders,
       {duck_ratio("shared_orders", "product_orders", 6, scale=0)} AS share
FROM r JOIN n USING (product_id) WHERE p <= 5
"""

CUSTOMER_RETENTION_SQL = f"""
WITH f AS (SELECT customer_id, total_amount,
                  make_date(date_id // 10000, (date_id // 100) % 100, 1) AS m FROM ({FACT_CUSTOMER_SALES_SQL})),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM f GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_customers FROM c GROUP BY 1),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
             COUNT(DISTINCT customer_id) AS active_customers,
             CAST(SUM(total_amount) AS DECIMAL(28,2)) AS net_spent
      FROM f JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_customers, active_customers, net_spent,
       {duck_ratio("active_customers", "cohort_customers", 6, scale=0)} AS retention_rate
FROM a JOIN s USING (cohort_month)
"""

RESTOCK_PLAN_SQL = f"""
WITH f AS (SELECT product_id, quantity_sold, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d
           FROM ({FACT_PRODUCT_SALES_SQL})),
s AS (SELECT product_id, SUM(quantity_sold) AS sold FROM f
      WHERE d > (SELECT MAX(d) FROM f) - 90 GROUP BY 1),
p AS (SELECT *, CAST(units_in_stock AS BIGINT) + coalesce(units_on_order, 0) AS units_available
      FROM products WHERE discontinued = false),
r AS (SELECT p.product_id, p.product_name, sup.company_name AS supplier_name, p.units_available, p.reorder_level,
             CAST(coalesce(s.sold, 0) AS BIGINT) AS units_sold
      FROM p LEFT JOIN suppliers sup ON p.supplier_id = sup.supplier_id LEFT JOIN s ON p.product_id = s.product_id
      WHERE p.units_available <= p.reorder_level)
SELECT *, CASE WHEN units_sold > 0 THEN {duck_ratio("units_available * 90", "units_sold", 1, scale=0)} END AS days_left
FROM r
"""

SALES_CUBE_SQL = f"""
SELECT GROUPING(year) = 1 AS all_years, GROUPING(category_name) = 1 AS all_categories,
       GROUPING(country) = 1 AS all_countries, year, category_name, country, COUNT(*) AS lines,
       CAST(SUM(quantity_sold) AS BIGINT) AS units, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_sales,
       COUNT(DISTINCT customer_id) AS customers
FROM (SELECT CAST(f.date_id // 10000 AS INTEGER) AS year, c.category_name, k.country, f.*
      FROM ({FACT_SALES_SQL}) f LEFT JOIN categories c ON f.category_id = c.category_id
      LEFT JOIN customers k ON f.customer_id = k.customer_id)
GROUP BY CUBE (year, category_name, country)
"""
