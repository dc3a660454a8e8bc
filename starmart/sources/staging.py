"""Staging: typed copies of the source extracts plus a load timestamp.

A staging table holds every source row unchanged (no trimming, case folding,
truncation or de-duplication) in the declared column order, followed by
``load_date``, one timestamp for the whole load.  The only change of value is
the order line discount, which is staged as an exact six-place rate
(``decimal(7,6)``, rounded half up from the stored float) so that every later
sum is exact and does not depend on how rows are partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    STAGED_TYPES,
    SUPPLIERS,
    TableSpec,
)


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("date")


def staged_columns(spec: TableSpec) -> list[Column]:
    cols = []
    for name, declared in spec.columns:
        staged = STAGED_TYPES.get((spec.name, name), declared)
        cols.append(F.col(name).cast(staged).alias(name))
    return cols


def stage(source: DataFrame, spec: TableSpec, loaded_at: dt.datetime | str) -> DataFrame:
    """Typed copy of ``source`` under ``spec`` with ``load_date = loaded_at``."""
    return source.select(*staged_columns(spec), timestamp_literal(loaded_at).alias("load_date"))


def stage_suppliers(suppliers: DataFrame, loaded_at) -> DataFrame:
    return stage(suppliers, SUPPLIERS, loaded_at)


def stage_products(products: DataFrame, loaded_at) -> DataFrame:
    return stage(products, PRODUCTS, loaded_at)


def stage_order_details(lines: DataFrame, loaded_at) -> DataFrame:
    return stage(lines, ORDER_DETAILS, loaded_at)


def stage_orders(headers: DataFrame, loaded_at) -> DataFrame:
    return stage(headers, ORDER_HEADERS, loaded_at)


def stage_categories(categories: DataFrame, loaded_at) -> DataFrame:
    return stage(categories, CATEGORIES, loaded_at)


def stage_customers(customers: DataFrame, loaded_at) -> DataFrame:
    return stage(customers, CUSTOMERS, loaded_at)


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each defaulted column that ``df`` lacks; existing columns are kept.

    An explicit NULL in a column the input already has stays NULL: defaults
    only fill columns that are absent, as a table default does on insert.
    """
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


# Reference SQL (DuckDB) over the source tables, for a load at 2026-01-01.


def _stage_sql(spec: TableSpec) -> str:
    cols = []
    for name, declared in spec.columns:
        staged = STAGED_TYPES.get((spec.name, name))
        cols.append(f"CAST({name} AS DECIMAL(7,6)) AS {name}" if staged is not None else name)
    return (
        f"SELECT {', '.join(cols)}, TIMESTAMP '2026-01-01 00:00:00' AS load_date FROM {spec.name}"
    )


STAGE_SUPPLIERS_SQL = _stage_sql(SUPPLIERS)
STAGE_PRODUCTS_SQL = _stage_sql(PRODUCTS)
STAGE_ORDER_DETAILS_SQL = _stage_sql(ORDER_DETAILS)
STAGE_ORDERS_SQL = _stage_sql(ORDER_HEADERS)
STAGE_CATEGORIES_SQL = _stage_sql(CATEGORIES)
STAGE_CUSTOMERS_SQL = _stage_sql(CUSTOMERS)

COLUMN_DEFAULTS_SQL = "SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS load_date FROM suppliers"

LOAD_STAGING_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_staged FROM {name}"
    for name in ("suppliers", "products", "order_details", "order_headers", "categories", "customers")
)
