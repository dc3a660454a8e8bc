"""Running values over a whole table, or over large groups, without a window per group.

:func:`max_before` gives a running maximum in key order: for each row, the largest ``value`` among rows with a smaller ``key``.  Rows
are bucketed by equal-width key ranges; one aggregate gives each bucket's
maximum, a running maximum over that table (one row per bucket) gives what
precedes each bucket, and a window inside each bucket finishes the job.

:func:`before_in_group` does the same per group for sums and last values, so
that a group with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

_BUCKET = "__bucket"


def max_before(
    df: DataFrame, key: str, value: str, name: str, carry: Column | None = None, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows with a smaller ``key`` (and ``carry``).

    ``carry`` is a literal that also precedes every row (the maximum seen in
    earlier data).  NULL values are ignored; ``name`` is NULL when nothing
    precedes a row.  ``key`` must be numeric and unique.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return df.withColumn(name, F.lit(None).cast(df.schema[value].dataType))
    bucket = F.call_function(
        "width_bucket", F.col(key).cast("double"), F.lit(float(low)), F.lit(float(high) + 1.0), F.lit(buckets)
    )
    # One bucket a task: by their hash, several would share one and its memory.
    parted = df.withColumn(_BUCKET, bucket.cast("int")).repartitionById(buckets, _BUCKET)
    per_bucket = parted.groupBy(_BUCKET).agg(F.max(value).alias("__bucket_max"))
    # One row per bucket: bounded by ``buckets``.
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(_BUCKET, F.max("__bucket_max").over(earlier).alias("__prefix"))
    inside = Window.partitionBy(_BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    result = parted.withColumn("__inside", F.max(value).over(inside)).join(
        F.broadcast(prefix), _BUCKET
    )
    parts = [F.col("__prefix"), F.col("__inside")] + ([carry] if carry is not None else [])
    return result.withColumn(name, F.greatest(*parts)).drop(_BUCKET, "__prefix", "__inside")


def before_in_group(
    df: DataFrame, group: str, order: list[str], sums: dict[str, str] | None = None, lasts: dict[str, str] | None = None
) -> DataFrame:
    """Add what came before each row in its ``group``, in ``order`` (ascending, NULL last).

    ``sums`` and ``lasts`` map new columns to the columns they are made of: the
    sum of the rows before (0 for none), and the last value before that is not
    NULL.  ``group`` is never NULL and ``order`` tells its rows apart.

    Rows are cut into ranges of group and order, so a large group lies in many
    ranges.  Only the last group of a range can go on in the next one; its
    values so far (one row per range) are carried over.
    """
    sums, lasts = sums or {}, lasts or {}
    sort = [F.col(group), *[F.col(c).asc_nulls_last() for c in order]]
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that a lost executor cannot draw the ranges differently.
    ranged = materialize(df.repartitionByRange(ranges, *sort).withColumn(_BUCKET, F.spark_partition_id()))
    inside = Window.partitionBy(_BUCKET, group).orderBy(*sort[1:]).rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy(_BUCKET).agg(F.max(group).alias(group))
    # The latest row with a value: NULLs in the order sort last, so they count as later than any value.
    place = F.struct(*[part for c in order for part in (F.isnull(c), F.col(c))])
    held = ranged.join(F.broadcast(ends), [_BUCKET, group]).groupBy(_BUCKET, group).agg(
        *[F.sum(c).alias(name) for name, c in sums.items()],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(name) for name, c in lasts.items()],
    )
    until = Window.partitionBy(group).orderBy(_BUCKET)
    carried = held.select(
        group,
        F.lead(_BUCKET).over(Window.orderBy(_BUCKET)).alias(_BUCKET),
        *[F.sum(name).over(until).alias(f"__{name}") for name in sums],
        *[F.last(name, ignorenulls=True).over(until).alias(f"__{name}") for name in lasts],
    )
    # One range a task, whatever groups it holds: by their hash, several parts of a large group would share one.
    result = ranged.repartitionById(ranges, _BUCKET).withColumns(
        {name: F.sum(c).over(inside) for name, c in sums.items()} | {name: F.last(c, ignorenulls=True).over(inside) for name, c in lasts.items()}
    ).join(F.broadcast(carried), [_BUCKET, group], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return result.select(
        *df.columns,
        *[(zero(name) + zero(f"__{name}")).alias(name) for name in sums],
        *[F.coalesce(name, f"__{name}").alias(name) for name in lasts],
    )
