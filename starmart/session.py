"""Session settings and shared storage locations.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder must be visible to every executor.  It
is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the marts rely on: adaptive execution (runtime broadcast choice,
# partition coalescing and skewed-join splitting) and ANSI arithmetic, so a
# decimal overflow raises instead of turning into NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Target bytes per shuffle partition when sizing from the input volume.
PARTITION_BYTES = 256 * 1024 * 1024


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the recommended settings; size shuffles from ``input_bytes`` when given.

    With the input volume known, ``spark.sql.shuffle.partitions`` (also the
    number of surrogate-key buckets) is set so that a shuffle partition holds
    about 256 MB of input, and adaptive
    execution starts from that many partitions and coalesces small ones.  Scans read up to 256 MB per task.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if input_bytes:
        partitions = max(200, -(-input_bytes // PARTITION_BYTES))
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES))
    return spark


def source_bytes(spark: SparkSession, root: str) -> int:
    """Total bytes under the source folder ``root`` (one file-system summary call)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def configure_for_sources(spark: SparkSession, root: str) -> SparkSession:
    """:func:`configure`, with shuffles sized from the bytes of the sources in ``root``."""
    return configure(spark, source_bytes(spark, root))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/starmart/{job}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For intermediates that a job reads several times (monthly totals,
    per-customer features): later reads scan the checkpoint instead of
    recomputing the facts, and a lost executor does not reach back past it.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
