"""Dimension builders.

Dimensions are projections of staged (or source) tables under the source's
own key; no history is kept.  Categories, employees and shippers are fixed
reference lists; the supplier, customer and product dimensions grow with the
business and are never assumed small.  The calendar has one row per day of
the order span, so its size is bounded by the span (about 366 rows a year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns
from starmart.sources.schemas import CUSTOMERS, SMALLINT_RANGE, SUPPLIERS

DIM_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "supplier_id",
    "category_id",
    "quantity_per_unit",
    "unit_price",
    "units_in_stock",
)

DIM_DATE_COLUMNS = ("date_id", "date", "day", "month", "year", "quarter", "week_of_year")


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """The twelve supplier columns, unchanged, without the load stamp."""
    return suppliers.select(*SUPPLIERS.names)


def dim_customer(customers: DataFrame) -> DataFrame:
    """The eleven customer columns, unchanged, without the load stamp."""
    return customers.select(*CUSTOMERS.names)


def dim_category(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name", "description")


def dim_employee(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "first_name", "last_name")


def dim_shipper(shippers: DataFrame) -> DataFrame:
    """Shipper ids only; ids that orders use but the extract lacks get no row."""
    return shippers.select("shipper_id")


def smallint_stock(c: str = "units_in_stock"):
    """Stock narrowed to smallint; a value outside its range becomes NULL."""
    low, high = SMALLINT_RANGE
    stock = F.col(c)
    return F.when(stock.between(low, high), stock.cast("smallint"))


def dim_product(products: DataFrame) -> DataFrame:
    """Active products: the discontinued flag is false (true or NULL drops).

    Stock is narrowed to smallint.  A stock that does not fit becomes NULL
    here; ``type_violations`` counts those values.
    """
    return products.where(F.col("discontinued") == F.lit(False)).select(
        *DIM_PRODUCT_COLUMNS[:-1], smallint_stock().alias("units_in_stock")
    )


def _days(bounds: DataFrame) -> DataFrame:
    """One row per day between the ``start`` and ``end`` of each bounds row."""
    return bounds.where(F.col("start").isNotNull()).select(
        F.explode(F.sequence("start", "end")).alias("d")
    ).select(*calendar_columns("d"))


def dim_date(orders: DataFrame, start=None, end=None) -> DataFrame:
    """One row per calendar day from the first to the last non-NULL order date.

    ``start`` and ``end`` (dates) override the span.  The span is found with
    one global min/max aggregate, which Spark computes partially on every
    task, and the days are generated from that single row.
    """
    if start is not None and end is not None:
        bounds = orders.sparkSession.range(1).select(
            F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end")
        )
    else:
        bounds = orders.agg(
            F.min("order_date").alias("start"), F.max("order_date").alias("end")
        )
        if start is not None:
            bounds = bounds.withColumn("start", F.lit(start).cast("date"))
        if end is not None:
            bounds = bounds.withColumn("end", F.lit(end).cast("date"))
    return _days(bounds)


def extend_dim_date(existing: DataFrame, orders: DataFrame) -> DataFrame:
    """Days of the order span that ``existing`` lacks, in calendar form.

    Appending the result to the existing calendar covers the new orders
    without rewriting or repeating a day; running it again yields nothing.
    Both sides are calendars (bounded by days), so the anti join is cheap.
    """
    wanted = dim_date(orders)
    return wanted.join(F.broadcast(existing.select("date_id")), "date_id", "left_anti")


# Reference SQL (DuckDB) over the source tables.

DIM_SUPPLIER_SQL = f"SELECT {', '.join(SUPPLIERS.names)} FROM suppliers"

DIM_CUSTOMER_SQL = f"SELECT {', '.join(CUSTOMERS.names)} FROM customers"

DIM_CATEGORY_SQL = "SELECT category_id, category_name, description FROM categories"

DIM_EMPLOYEE_SQL = "SELECT employee_id, first_name, last_name FROM employees"

DIM_SHIPPER_SQL = "SELECT shipper_id FROM shippers"

DIM_PRODUCT_SQL = """
SELECT product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
       CAST(CASE WHEN units_in_stock BETWEEN -32768 AND 32767 THEN units_in_stock END
            AS SMALLINT) AS units_in_stock
FROM products WHERE discontinued = false
"""


def calendar_sql(days: str) -> str:
    """Calendar rows for ``days``, a query with one DATE column ``d``."""
    return f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM ({days}) days
"""


DIM_DATE_SQL = calendar_sql(
    "SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)"
    " AS d FROM order_headers"
)
