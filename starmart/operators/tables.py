"""Writing mart tables: replace, checked append and keyed merge.

Tables are Parquet folders.  A build replaces its tables, so a stopped build
is restarted by running it again.  Replacing writes a new folder and renames
it into place; the old folder is moved aside, never deleted.  An append checks the batch's keys against
the batch itself and against the rows already written, and refuses the whole
batch before writing anything if a key repeats.  A merge writes the merged
table to a new folder and then swaps it in with one rename.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.rules import primary_key_violations


class KeyViolation(ValueError):
    """A batch repeats a key, or holds a key that the table already has."""


class ReferenceViolation(ValueError):
    """A fact holds a key that its dimension does not have."""


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (checked on the file system, no read)."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in the folder at ``path``, empty when there is no such folder."""
    fs, hadoop_path = _filesystem(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when no table has been written there."""
    if not table_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the table at ``path``, replacing what was there.

    The new table is written to a fresh sibling folder and renamed into
    place; an earlier table is moved aside (``<path>.replaced-<id>``), never
    deleted.  Readers see the old table or the new one, never a mix.
    """
    staged = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    swap_in(df.sparkSession, staged, path.rstrip("/"))


def write_checked(df: DataFrame, path: str, references, partition_by=None) -> None:
    """Replace the table at ``path`` with ``df`` unless a reference is broken.

    ``references`` are :class:`starmart.operators.rules.Reference` checks
    over ``df``; any orphan refuses the write before anything is written.
    """
    from starmart.operators.rules import foreign_key_violations

    orphans = foreign_key_violations(references).limit(5).collect()
    if orphans:
        raise ReferenceViolation(f"orphan keys, nothing written: {[tuple(r) for r in orphans]}")
    replace_table(df, path, partition_by)


def check_keys(batch: DataFrame, key: list[str], existing: DataFrame | None = None) -> None:
    """Raise :class:`KeyViolation` if ``batch`` repeats a key or reuses an existing one."""
    repeated = primary_key_violations(batch, key, "batch").limit(1).collect()
    if repeated:
        raise KeyViolation(f"batch repeats key {repeated[0]['key_value']!r}")
    if existing is not None:
        clash = batch.select(*key).join(existing.select(*key), key, "left_semi").limit(1).collect()
        if clash:
            raise KeyViolation(f"key {tuple(clash[0])!r} is already in the table")


def append_table(batch: DataFrame, path: str, key: list[str]) -> None:
    """Append ``batch`` to the table at ``path``, creating it when absent.

    Columns are matched by name, whatever their order in the batch.  The
    whole batch is refused (nothing is written) when a key repeats within it
    or already exists in the table.
    """
    spark = batch.sparkSession
    existing = read_table(spark, path)
    check_keys(batch, key, existing)
    if existing is not None:
        batch = batch.select(*[F.col(c).cast(t) for c, t in existing.dtypes])
    batch.write.mode("append").parquet(path)


def swap_in(spark: SparkSession, source: str, target: str) -> None:
    """Rename the finished table ``source`` to ``target``, moving an old one aside."""
    jvm = spark.sparkContext._jvm
    fs, src = _filesystem(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        old = jvm.org.apache.hadoop.fs.Path(f"{target}.replaced-{uuid.uuid4().hex}")
        if not fs.rename(dst, old):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def publish_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename the finished folder ``source`` to ``target``, which must not exist yet."""
    fs, dst = _filesystem(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(_filesystem(spark, source)[1], dst):
        raise OSError(f"could not rename {source} to {target}")


def restore_table(spark: SparkSession, path: str) -> None:
    """Put the last copy set aside back in place if a replacement stopped between its two renames."""
    fs, target = _filesystem(spark, path)
    if fs.exists(target):
        return
    aside = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.replaced-*"))
    if aside:
        fs.rename(max(aside, key=lambda status: status.getModificationTime()).getPath(), target)


def merge_table(extract: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Merge ``extract`` into the table at ``path`` by ``key``.

    A key in the extract takes the extract's row in every column; a key only
    in the table keeps its row; new keys are inserted.  An extract that
    repeats a key is refused before anything is written.  The merged table is
    written to a new folder and renamed into place, so readers see either
    the old or the new table.  Running the same merge again changes nothing,
    also after a run that stopped halfway.
    """
    spark = extract.sparkSession
    restore_table(spark, path)
    check_keys(extract, key)
    existing = read_table(spark, path)
    if existing is None:
        merged = extract
    else:
        extract = extract.select(*[F.col(c).cast(t) for c, t in existing.dtypes])
        kept = existing.join(extract.select(*key), key, "left_anti")
        merged = extract.unionByName(kept)
    replace_table(merged, path)
    return spark.read.parquet(path)
