"""Table rules as distributed checks.

Spark's Parquet tables accept a declared key, reference or NOT NULL rule
without enforcing it, so each rule is a job that returns its violations as a
DataFrame.  Every check aggregates first and compares afterwards: a key
check groups by the key, a reference check groups the referencing column
before the anti join, so a value used on a third of all rows becomes a
single row before any join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.schemas import SMALLINT_RANGE, SOURCES, TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(key: list[str]) -> Column:
    """The key as text: decimal digits, parts joined by '|'; NULL if any part is NULL."""
    parts = [F.col(k).cast("string") for k in key]
    if len(parts) == 1:
        return parts[0]
    joined = [parts[0]]
    for p in parts[1:]:
        joined += [F.lit("|"), p]
    return F.concat(*joined)


def primary_key_violations(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Key values held by more than one row, or with a NULL part.

    Columns: table_name, key_value, row_count.  All NULL keys of the table
    form one row with a NULL key_value.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    bad = counts.where((F.col("row_count") > 1) | any_null)
    return bad.groupBy(key_text(key).alias("key_value")).agg(
        F.sum("row_count").cast("bigint").alias("row_count")
    ).select(F.lit(table_name).alias("table_name"), "key_value", "row_count")


@dataclass(frozen=True)
class Reference:
    """``child.column`` refers to ``parent.parent_column``."""

    name: str
    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str


def foreign_key_violations(references: list[Reference]) -> DataFrame:
    """Non-NULL references that match no parent row, with their row counts.

    Columns: reference, missing_id, row_count.  NULL references pass.
    """
    frames = []
    for ref in references:
        used = (
            ref.child.where(F.col(ref.column).isNotNull())
            .groupBy(F.col(ref.column).alias("missing_id"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        )
        keys = ref.parent.select(F.col(ref.parent_column).alias("missing_id"))
        frames.append(
            used.join(keys, "missing_id", "left_anti").select(
                F.lit(ref.name).alias("reference"),
                F.col("missing_id").cast("bigint").alias("missing_id"),
                "row_count",
            )
        )
    return _union(frames)


def key_column_violations(fact: DataFrame, checks: list[tuple[str, DataFrame, str]], name: str) -> DataFrame:
    """Orphan keys of several fact columns, found in one pass over the fact.

    ``checks`` holds (fact column, dimension, dimension column).  The fact's
    key columns are unpivoted to (column, value) pairs and counted with a
    partial aggregate, then anti-joined once to the union of the dimension
    keys.  Columns: reference ('<name>.<column>'), missing_id, row_count.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing_id"))
            for c, _, _ in checks
        ]
    )
    used = (
        fact.select(F.inline(pairs))
        .where(F.col("missing_id").isNotNull())
        .groupBy("column_name", "missing_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )
    keys = _union(
        [
            dim.select(F.lit(c).alias("column_name"), F.col(dc).cast("bigint").alias("missing_id"))
            for c, dim, dc in checks
        ]
    )
    return used.join(keys, ["column_name", "missing_id"], "left_anti").select(
        F.concat(F.lit(f"{name}."), F.col("column_name")).alias("reference"), "missing_id", "row_count"
    )


def not_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count of each required column, including columns without NULLs.

    One aggregate pass computes every count; the result has one row per
    column: column_name, null_count.
    """
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns]
    )
    return counts.unpivot([], columns, "column_name", "null_count")


def _type_counts(df: DataFrame, spec: TableSpec, ranges: dict[str, tuple[int, int]]):
    checks = []
    for column, limit in spec.lengths.items():
        checks.append((column, "too_long", F.char_length(F.col(column)) > F.lit(limit)))
    for column, (low, high) in ranges.items():
        checks.append((column, "out_of_range", ~F.col(column).between(low, high)))
    if not checks:
        return None
    aggs = [F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"c{i}").alias("violation_count"),
            )
            for i, (column, rule, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.lit(spec.name).alias("table_name"), "column_name", "rule", "violation_count"
    )


# Numeric ranges that a source column must fit to be loaded into its mart.
RANGES = {"products": {"units_in_stock": SMALLINT_RANGE}}


def type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that break a declared length (in characters) or numeric range.

    One aggregate pass per table.  Columns: table_name, column_name, rule
    ('too_long' or 'out_of_range'), violation_count; only rules with at least
    one violation are returned.  NULLs never violate.
    """
    frames = []
    for name, df in tables.items():
        counts = _type_counts(df, SOURCES[name], RANGES.get(name, {}))
        if counts is not None:
            frames.append(counts)
    return _union(frames).where(F.col("violation_count") > 0)


def source_references(sources: dict[str, DataFrame], dim_product: DataFrame | None = None,
                      product_fact: DataFrame | None = None) -> list[Reference]:
    """The declared references between the sources (and, optionally, the fact's)."""
    s = sources
    refs = [
        Reference("order_details.order_id", s["order_details"], "order_id", s["order_headers"], "order_id"),
        Reference("order_details.product_id", s["order_details"], "product_id", s["products"], "product_id"),
        Reference("order_headers.customer_id", s["order_headers"], "customer_id", s["customers"], "customer_id"),
        Reference("order_headers.employee_id", s["order_headers"], "employee_id", s["employees"], "employee_id"),
        Reference("order_headers.ship_via", s["order_headers"], "ship_via", s["shippers"], "shipper_id"),
        Reference("products.supplier_id", s["products"], "supplier_id", s["suppliers"], "supplier_id"),
        Reference("products.category_id", s["products"], "category_id", s["categories"], "category_id"),
    ]
    if dim_product is not None and product_fact is not None:
        refs.append(
            Reference(
                "fact_product_sales_all.product_id", product_fact, "product_id", dim_product, "product_id"
            )
        )
    return refs


def source_key_violations(sources: dict[str, DataFrame]) -> DataFrame:
    """Key violations of every keyed source; order lines are keyed by order and product."""
    return _union(
        [primary_key_violations(df, list(SOURCES[name].key), name) for name, df in sources.items()]
    )


# Reference SQL (DuckDB) over the source tables.


def _pk_sql(spec: TableSpec) -> str:
    parts = [f"CAST({k} AS VARCHAR)" for k in spec.key]
    text = " || '|' || ".join(parts)
    return (
        f"SELECT '{spec.name}' AS table_name, {text} AS key_value, COUNT(*) AS row_count "
        f"FROM {spec.name} GROUP BY 2 HAVING COUNT(*) > 1 OR key_value IS NULL"
    )


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_pk_sql(spec) for spec in SOURCES.values())

_REFERENCES = [
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shippers", "shipper_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("products", "category_id", "categories", "category_id"),
]


def _fk_sql(child: str, column: str, parent: str, parent_column: str, name: str | None = None) -> str:
    return (
        f"SELECT '{name or child + '.' + column}' AS reference, CAST(c.{column} AS BIGINT) AS missing_id, "
        f"COUNT(*) AS row_count FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column}) GROUP BY c.{column}"
    )


def _foreign_key_sql() -> str:
    from starmart.operators.facts import FACT_PRODUCT_SALES_ALL_SQL

    sources = [_fk_sql(*ref) for ref in _REFERENCES]
    fact = (
        f"SELECT 'fact_product_sales_all.product_id' AS reference, f.product_id AS missing_id, "
        f"COUNT(*) AS row_count FROM ({FACT_PRODUCT_SALES_ALL_SQL}) f "
        f"WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = f.product_id "
        f"AND p.discontinued = false) GROUP BY f.product_id"
    )
    return "\nUNION ALL\n".join(sources + [fact])


FOREIGN_KEY_VIOLATIONS_SQL = _foreign_key_sql()

FACT_SALES_KEY_COLUMNS = [
    "date_id",
    "customer_id",
    "product_id",
    "employee_id",
    "category_id",
    "shipper_id",
    "supplier_id",
]


def _not_null_sql() -> str:
    from starmart.operators.facts import FACT_SALES_SQL

    parts = [
        f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM fact"
        for c in FACT_SALES_KEY_COLUMNS
    ]
    return f"WITH fact AS ({FACT_SALES_SQL})\n" + "\nUNION ALL\n".join(parts)


NOT_NULL_VIOLATIONS_SQL = _not_null_sql()


def _type_sql() -> str:
    parts = []
    for spec in SOURCES.values():
        for column, limit in spec.lengths.items():
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{column}' AS column_name, 'too_long' AS rule, "
                f"COUNT(*) AS violation_count FROM {spec.name} WHERE length({column}) > {limit} "
                f"HAVING COUNT(*) > 0"
            )
        for column, (low, high) in RANGES.get(spec.name, {}).items():
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{column}' AS column_name, 'out_of_range' AS rule, "
                f"COUNT(*) AS violation_count FROM {spec.name} "
                f"WHERE {column} NOT BETWEEN {low} AND {high} HAVING COUNT(*) > 0"
            )
    return "\nUNION ALL\n".join(parts)


TYPE_VIOLATIONS_SQL = _type_sql()
