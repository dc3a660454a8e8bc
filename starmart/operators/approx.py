"""Approximate aggregates with bounded, mergeable state.

Each estimate is a sketch that Spark builds partially on every task and
merges after the shuffle, so a group holding a third of all rows costs no
more memory than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: str, column: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``column`` values per ``by`` value, as a double.

    Uses an HLL sketch with ``2**lg_k`` buckets (relative standard error
    about ``1.04 / 2**(lg_k/2)``, 0.8% at the default).  While a group has
    few distinct values the sketch keeps them as an exact list of hash
    coupons, so small groups are counted exactly.
    """
    sketches = df.groupBy(by).agg(F.hll_sketch_agg(F.col(column), lg_k).alias("sketch"))
    return sketches.select(by, F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers"))


def approx_quantiles(
    df: DataFrame, by: str, value: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``by`` group (rank error about 1/accuracy).

    Output columns are ``p50``, ``p90``, ``p99`` for the default quantiles.
    """
    names = [f"p{round(q * 100)}" for q in quantiles]
    sketch = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    rows = df.where(F.col(value).isNotNull()).groupBy(by).agg(sketch.alias("q"))
    return rows.select(by, *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values of ``column`` on at least ``support`` of all rows, with their counts.

    Pass one finds candidates with Spark's frequent-items sketch at half the
    support (every value above it is guaranteed to be found; at most
    ``2/support`` candidates come back).  Pass two counts the candidates and
    all rows in one aggregate, so ``est_lines`` is exact for the candidates.
    Columns: the value, est_lines (double) and share of all rows.
    """
    found = df.stat.freqItems([column], support / 2).first()[0]
    candidates = [v for v in found if v is not None]
    tagged = df.select(
        F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    ) if candidates else df.select(F.lit(None).cast(df.schema[column].dataType).alias(column))
    counts = tagged.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_everything())
    return (
        counts.withColumn("total", total)
        .where(F.col(column).isNotNull() & (F.col("n") >= F.lit(support) * F.col("total")))
        .select(
            column,
            F.col("n").cast("double").alias("est_lines"),
            (F.col("n") / F.col("total")).cast("double").alias("share"),
        )
    )


def _everything():
    from pyspark.sql import Window

    # The window runs over the candidate counts: at most 2/support + 1 rows.
    return Window.partitionBy()
