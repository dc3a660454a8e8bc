"""Ingest landed order files into the staging tables as they arrive.

The stream is a stream of new file paths (the ``binaryFile`` source without
its content column, so no data is read to list them); the checkpoint records
which files each micro-batch took.  For each micro-batch the file footers are
checked against the declared schema: a file that does not match is rejected
whole and recorded in a reject table, never partly loaded.  Matching files
are read with the declared schema, staged (discount as an exact rate, load
time of the micro-batch) and written as the micro-batch's partition.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from starmart.sources.readers import SchemaMismatch, check_schema, conform
from starmart.sources.schemas import TableSpec
from starmart.sources.staging import stage
from starmart.streaming.common import batch_time, run, write_batch


FOOTER_THREADS = 16


def landed_files(spark: SparkSession, landing: str, max_files: int = 1000):
    """Streaming DataFrame of the paths of Parquet files landing in ``landing``."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", max_files)
        .load(landing)
        .select("path")
    )


def ingest_files(
    spark: SparkSession,
    landing: str,
    spec: TableSpec,
    table: str,
    rejects: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start ingesting files of ``spec`` from ``landing`` into the table at ``table``."""

    def footer(path):
        try:
            schema = spark.read.parquet(path).schema
            check_schema(schema, spec)
            return path, schema.json(), None
        except (SchemaMismatch, PySparkException, Py4JJavaError) as error:
            return path, None, str(error)

    def load(paths_df, batch_id):
        # The paths of one micro-batch: at most ``max_files`` names.  Their
        # footers are read concurrently, a few files per thread.
        paths = [row.path for row in paths_df.collect()]
        by_schema, bad = defaultdict(list), []
        with ThreadPoolExecutor(max_workers=FOOTER_THREADS) as pool:
            for path, schema, problem in pool.map(footer, paths):
                if problem is None:
                    by_schema[schema].append(path)
                else:
                    bad.append((path, problem))
        stamp = batch_time()
        groups = [stage(conform(spark.read.parquet(*g), spec), spec, stamp) for g in by_schema.values()]
        if groups:
            write_batch(reduce(lambda a, b: a.unionByName(b), groups), table, batch_id)
        if bad:
            rejected = spark.createDataFrame(bad, "path string, reason string")
            write_batch(rejected, rejects, batch_id)

    writer = (
        landed_files(spark, landing)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, available_now)


def read_ingested(spark: SparkSession, table: str, spec: TableSpec):
    """The ingested staging table without its micro-batch column."""
    return spark.read.parquet(table).select(*spec.names, "load_date")
