"""Read source extracts with their declared schemas.

A source is read as Parquet and every declared column is cast to its declared
type.  The file's own types are checked first, from the Parquet footer only:
a column that is missing, or whose stored type cannot be widened to the
declared one without loss, stops the read before any data is touched.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.schemas import ORDER_EXTRACTS, SOURCES, TableSpec


class SchemaMismatch(ValueError):
    """A source column cannot be read as its declared type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _widens(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if isinstance(stored, T.StringType) and isinstance(declared, T.StringType):
        return True
    if isinstance(stored, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    return False


def check_schema(stored: T.StructType, spec: TableSpec) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column can be read."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for name, declared in spec.columns:
        if name not in fields:
            problems.append(f"{spec.name}.{name} is missing")
        elif not _widens(fields[name], declared):
            problems.append(
                f"{spec.name}.{name} is {fields[name].simpleString()}, "
                f"declared {declared.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns of ``df`` in order, cast to their types."""
    check_schema(df.schema, spec)
    return df.select([F.col(n).cast(t).alias(n) for n, t in spec.columns])


def source_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


# Stored schemas by application, path and time of change, so that planning a report does not read footers again.
_stored: dict[tuple[str, str, int], T.StructType] = {}
FOOTER_THREADS = 16


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    changed = fs.getFileStatus(hadoop_path).getModificationTime() if fs.exists(hadoop_path) else 0
    key = (spark.sparkContext.applicationId, path, changed)
    if key not in _stored:
        _stored[key] = spark.read.parquet(path).schema
    return _stored[key]


def read_source(spark: SparkSession, root: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read source ``name`` from folder ``root`` with its declared schema, or that of ``spec``.

    The stored columns are checked first, from a Parquet footer: Spark would
    read a column that is missing from the file as NULL.
    """
    path, spec = source_path(root, name), spec or (ORDER_EXTRACTS if name == ORDER_EXTRACTS.name else SOURCES[name])
    return conform(spark.read.schema(_stored_schema(spark, path)).parquet(path), spec)


def check_files(spark: SparkSession, root: str, specs: dict[str, TableSpec]) -> None:
    """Raise :class:`SchemaMismatch` unless every file of every source in ``specs`` has the declared columns.

    Spark checks one file of a table; a later one that lacks a column, or holds
    another type, would be noticed while rows are written, or not at all.  Each
    footer is read by a task of its own, a few at a time.
    """

    def problem(name: str, path: str) -> str | None:
        try:
            check_schema(spark.read.parquet(path).schema, specs[name])
        except SchemaMismatch as error:
            return f"{path}: {error}"
        return None

    files = [(n, path) for n, spec in specs.items() for path in read_source(spark, root, n, spec).inputFiles()]
    with ThreadPoolExecutor(max_workers=FOOTER_THREADS) as pool:
        problems = [p for p in pool.map(lambda file: problem(*file), files) if p]
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_sources(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several sources (all eight by default) into a dict by name."""
    return {n: read_source(spark, root, n) for n in (names or SOURCES)}
