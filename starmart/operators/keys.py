"""Surrogate keys 1..n that do not depend on partitioning.

A global ``row_number`` would send every row to one task, and
``monotonically_increasing_id`` changes with the partitioning (and so with a
task retry after a lost executor).  Both builders here instead:

1. put each row in a bucket computed from the row itself,
2. count the rows of every bucket and take a running sum over those counts,
   a table of one row per bucket, to get each bucket's first key,
3. number the rows inside each bucket by sorting on every column.

The input is shuffled once (by bucket); the bucket sizes are the largest row
number of each bucket, so the count and the numbering both read that one
shuffle.  Rows that tie on every column are identical, so which of
them gets which key does not matter: the set of (key, row) pairs is fixed.

Rows that are already written need no shuffle at all: :func:`with_file_keys`
numbers them by their file and their place in it, which no longer change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

_BUCKET = "__bucket"
_OFFSET = "__offset"
_ROW = "__row"


def _default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _number(df: DataFrame, bucket: Column, sort: list[Column], name: str, start: int, buckets: int):
    data_columns = df.columns
    # A non-nullable bucket keeps the optimizer from inferring an IS NOT NULL
    # filter for one branch only, which would stop the two uses sharing a shuffle.
    bucket = F.coalesce(bucket, F.lit(0))
    parted = df.withColumn(_BUCKET, bucket).repartition(buckets, _BUCKET)
    numbered = parted.withColumn(
        _ROW, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*sort))
    )
    # The bucket sizes come from the numbered rows themselves, so both uses
    # read the same shuffle instead of computing the input twice.
    counts = numbered.groupBy(_BUCKET).agg(F.max(_ROW).cast("bigint").alias("n"))
    # One row per bucket: the window over it is bounded by ``buckets``.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _BUCKET, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET)
    )
    key = (F.lit(start - 1) + F.col(_OFFSET) + F.col(_ROW)).cast("bigint")
    return numbered.join(F.broadcast(offsets), _BUCKET).select(
        key.alias(name), *data_columns
    )


def with_row_keys(df: DataFrame, name: str, start: int = 1, buckets: int | None = None) -> DataFrame:
    """Prepend ``name`` holding distinct keys ``start .. start+n-1``.

    The order of keys is not meaningful, but it is a pure function of the
    rows: buckets are a hash of all columns, so they are balanced unless one
    exact row repeats very often.  Inside a bucket rows sort by a second
    64-bit hash first, which the sorter compares as a single long prefix; the
    columns themselves only break ties.
    """
    buckets = buckets or _default_buckets(df)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    sort = [F.hash(*df.columns).cast("bigint")] + [F.col(c).asc_nulls_last() for c in df.columns]
    return _number(df, bucket, sort, name, start, buckets)


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: list[str],
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Prepend ``name`` = ``start - 1 +`` the row's position in ``order_by``.

    Every column of ``order_by`` sorts ascending with NULLs last, and the
    remaining columns break ties, so keys are exactly ``start .. start+n-1``.

    Rows are range-partitioned on the whole sort key (Spark samples the
    boundaries), so a first-column value holding a large share of rows is
    split across partitions by the later columns; only exact repeats of one
    row stay together.  Each partition is sorted and its rows are numbered in
    order; the numbered rows are checkpointed to the shared checkpoint folder
    so that the per-partition counts and the positions come from the same
    materialised partitioning, and a lost executor cannot reshuffle them.
    """
    buckets = buckets or _default_buckets(df)
    rest = [c for c in df.columns if c not in order_by]
    sort = [F.col(c).asc_nulls_last() for c in list(order_by) + rest]
    ranged = df.repartitionByRange(buckets, *sort).sortWithinPartitions(*sort)
    positioned = materialize(
        ranged.select(
            "*",
            F.spark_partition_id().cast("bigint").alias(_BUCKET),
            F.monotonically_increasing_id().alias(_ROW),
        )
    )
    counts = positioned.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition: the window over it is bounded by ``buckets``.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _BUCKET, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's index within its partition in the lower 33.
    index = F.col(_ROW) - F.shiftleft(F.col(_BUCKET), 33)
    key = (F.lit(start) + F.col(_OFFSET) + index).cast("bigint")
    return positioned.join(F.broadcast(offsets), _BUCKET).select(key.alias(name), *df.columns)


def with_file_keys(table: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Prepend ``name`` holding distinct keys ``start .. start+n-1`` to a written Parquet ``table``.

    The keys follow the files and the rows in each file, so no row is moved or
    sorted, and a task that is run again gives the same keys; the same rows
    written anew may get others.  ``table`` is the table as read, with all rows
    of its files.
    """
    file = F.col("_metadata.file_path").alias(_BUCKET)
    counts = table.select(file).groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("n"))
    # One row per file: the window over it is bounded by the number of files.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    placed = table.select("*", file, F.col("_metadata.row_index").alias(_ROW))
    key = (F.lit(start) + F.col(_OFFSET) + F.col(_ROW)).cast("bigint")
    return placed.join(F.broadcast(offsets), _BUCKET).select(key.alias(name), *table.columns)


def next_key(existing: DataFrame, name: str) -> int:
    """One more than the largest key in ``existing`` (1 when it is empty)."""
    top = existing.agg(F.max(name)).first()[0]
    return 1 if top is None else int(top) + 1
