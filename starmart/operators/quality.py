"""Source validation before a mart build, and the order line quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import rules


def _table_profile(name: str, df: DataFrame) -> DataFrame:
    """rows, repeated_rows and null_cells of one table in a single shuffle.

    Rows are grouped by two independent 64-bit hashes of the whole row
    rather than by the row itself, so the shuffle carries 16 bytes per row
    whatever the table's width (two different rows collide with probability
    about 2**-128 per pair).  Partial aggregation on every task collapses
    repeats before the shuffle; NULL cells are summed in the same pass.
    """
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
    # Spark's hash skips NULLs, so which columns are NULL is hashed too.
    whole = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    first = F.xxhash64(*whole)
    second = F.xxhash64(F.lit("second"), *whole)
    distinct = df.groupBy(first.alias("h1"), second.alias("h2")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(nulls).alias("null_cells")
    )
    return distinct.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
    ).select(F.lit(name).alias("table_name"), "*")


def source_quality_report(
    sources: dict[str, DataFrame],
    key_violations: DataFrame | None = None,
    reference_violations: DataFrame | None = None,
    type_violations: DataFrame | None = None,
) -> DataFrame:
    """One row per source table summarising key, reference, length and NULL problems.

    Columns: table_name, rows, repeated_rows, key_problems, orphan_rows,
    too_long_values, out_of_range_values, null_cells.  Already computed
    rule reports (for example tables written by the same build) can be
    passed in instead of being computed again.
    """
    profiles = reduce(
        lambda a, b: a.unionByName(b), [_table_profile(n, df) for n, df in sources.items()]
    )
    if key_violations is None:
        key_violations = rules.source_key_violations(sources)
    if reference_violations is None:
        reference_violations = rules.foreign_key_violations(rules.source_references(sources))
    if type_violations is None:
        type_violations = rules.type_violations(sources)
    keys = key_violations.groupBy("table_name").agg(F.sum("row_count").alias("key_problems"))
    orphans = (
        reference_violations.select(F.split("reference", r"\.")[0].alias("table_name"), "row_count")
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("orphan_rows"))
    )
    types = type_violations.groupBy(
        "table_name"
    ).agg(
        F.sum(F.when(F.col("rule") == "too_long", F.col("violation_count"))).alias("too_long_values"),
        F.sum(F.when(F.col("rule") == "out_of_range", F.col("violation_count"))).alias(
            "out_of_range_values"
        ),
    )
    report = (
        profiles.join(keys, "table_name", "left")
        .join(orphans, "table_name", "left")
        .join(types, "table_name", "left")
    )
    zero = F.lit(0).cast("bigint")
    return report.select(
        "table_name",
        "rows",
        "repeated_rows",
        F.coalesce(F.col("key_problems").cast("bigint"), zero).alias("key_problems"),
        F.coalesce(F.col("orphan_rows").cast("bigint"), zero).alias("orphan_rows"),
        F.coalesce(F.col("too_long_values").cast("bigint"), zero).alias("too_long_values"),
        F.coalesce(F.col("out_of_range_values").cast("bigint"), zero).alias("out_of_range_values"),
        "null_cells",
    ).orderBy("table_name")


def quarantine_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines that cannot be loaded cleanly, each with the first reason that applies.

    Reasons, in order: 'unknown_order', 'unknown_product', 'null_value'
    (price, quantity or discount is NULL).  Each line is judged alone, so
    exact repeats are not rejected.  The source rows are not changed.
    """
    known_orders = orders.select("order_id", F.lit(True).alias("has_order"))
    known_products = products.select("product_id", F.lit(True).alias("has_product"))
    judged = lines.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("has_order").isNull(), "unknown_order")
        .when(F.col("has_product").isNull(), "unknown_product")
        .when(
            F.col("unit_price").isNull() | F.col("quantity").isNull() | F.col("discount").isNull(),
            "null_value",
        )
    )
    return judged.select(
        "order_id", "product_id", "unit_price", "quantity", "discount", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB) over the source tables.

QUARANTINE_ORDER_LINES_SQL = """
SELECT l.order_id, l.product_id, l.unit_price, l.quantity, l.discount,
       CASE WHEN h.order_id IS NULL THEN 'unknown_order'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            ELSE 'null_value' END AS reason
FROM order_details l
LEFT JOIN order_headers h ON l.order_id = h.order_id
LEFT JOIN products p ON l.product_id = p.product_id
WHERE h.order_id IS NULL OR p.product_id IS NULL
   OR l.unit_price IS NULL OR l.quantity IS NULL OR l.discount IS NULL
"""


def _quality_sql() -> str:
    from starmart.sources.schemas import SOURCES

    profiles = []
    for name, spec in SOURCES.items():
        cols = ", ".join(spec.names)
        nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in spec.names)
        profiles.append(
            f"SELECT '{name}' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, "
            f"CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS repeated_rows, "
            f"CAST(COALESCE(SUM(n * ({nulls})), 0) AS BIGINT) AS null_cells "
            f"FROM (SELECT {cols}, COUNT(*) AS n FROM {name} GROUP BY ALL) g"
        )
    fk_sources = "\nUNION ALL\n".join(rules._fk_sql(*ref) for ref in rules._REFERENCES)
    return f"""
WITH prof AS ({" UNION ALL ".join(profiles)}),
pk AS (SELECT table_name, SUM(row_count) AS v FROM ({rules.PRIMARY_KEY_VIOLATIONS_SQL}) GROUP BY 1),
fk AS (SELECT split_part(reference, '.', 1) AS table_name, SUM(row_count) AS v
       FROM ({fk_sources}) GROUP BY 1),
ty AS (SELECT table_name,
              SUM(CASE WHEN rule = 'too_long' THEN violation_count END) AS too_long,
              SUM(CASE WHEN rule = 'out_of_range' THEN violation_count END) AS out_of_range
       FROM ({rules.TYPE_VIOLATIONS_SQL}) GROUP BY 1)
SELECT prof.table_name, prof.rows, prof.repeated_rows,
       CAST(COALESCE(pk.v, 0) AS BIGINT) AS key_problems,
       CAST(COALESCE(fk.v, 0) AS BIGINT) AS orphan_rows,
       CAST(COALESCE(ty.too_long, 0) AS BIGINT) AS too_long_values,
       CAST(COALESCE(ty.out_of_range, 0) AS BIGINT) AS out_of_range_values,
       prof.null_cells
FROM prof LEFT JOIN pk USING (table_name) LEFT JOIN fk USING (table_name)
LEFT JOIN ty USING (table_name)
ORDER BY table_name
"""


SOURCE_QUALITY_REPORT_SQL = _quality_sql()
