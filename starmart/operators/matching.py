"""Find companies that were entered more than once under nearly the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import components


def plain(name: str) -> Column:
    """Lower case, without white space of any kind."""
    return F.lower(F.regexp_replace(name, r"(?U)\s", ""))


def _variants(name: str) -> Column:
    """The name, and the name without each one of its characters, as hashes.

    Two names that differ by one character have a variant in common.
    """
    size = F.length(name)
    without = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(F.left(name, i - 1), F.right(name, size - i)))
    return F.array_distinct(F.transform(F.array_append(without, F.col(name)), lambda v: F.xxhash64("city", "country", v)))


def duplicate_companies(entries: DataFrame, key: str) -> DataFrame:
    """Groups of ``entries`` (key, company_name, city, country) that seem to be one company.

    Two entries are linked if city and country are equal and the names differ
    by at most one inserted, deleted or replaced character; case and white
    space do not count.  An entry without name, city or country is linked to
    none.  Returns key, company_name, group_id (the smallest key of the group)
    and group_size, for groups of two or more.

    Entries that agree in all three are one node, so a name that thousands
    share is compared once; names are only compared if they share a variant.
    """
    rows = entries.select(key, "company_name", plain("company_name").alias("name"), plain("city").alias("city"), plain("country").alias("country"))
    rows = rows.where("name is not null and city is not null and country is not null")
    same = ["name", "city", "country"]
    nodes = rows.groupBy(*same).agg(F.min(key).alias("node"), F.count("*").alias("entries"))
    variants = nodes.select("node", *same, F.explode(_variants("name")).alias("variant"))
    other = variants.select(*[F.col(c).alias(f"other_{c}") for c in ("node", *same)], "variant")
    pairs = variants.join(other, "variant").where(
        (F.col("node") < F.col("other_node"))
        & (F.col("city") == F.col("other_city"))
        & (F.col("country") == F.col("other_country"))
        & F.levenshtein("name", "other_name", 1).between(0, 1)
    )
    joined = components(pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b")))
    grouped = nodes.join(joined, "node", "left").withColumn("group_id", F.coalesce("component", "node"))
    sizes = grouped.groupBy("group_id").agg(F.sum("entries").alias("group_size")).where("group_size > 1")
    return rows.join(grouped.select(*same, "group_id"), same).join(sizes, "group_id").select(key, "company_name", "group_id", "group_size")
