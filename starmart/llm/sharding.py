"""Contiguous shards of nearly equal size in bytes.

Rows keep the order of their ids.  The running total of their sizes over the
whole table is cut at equal targets, so a shard is off its target by at most
about one row, whatever the distribution of ids, sources or sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables
from starmart.llm.running_totals import with_running_totals


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign ``docs`` (doc_id, text) to shards 0 to ``shards`` - 1 by rising doc_id.

    A row's size is the UTF-8 bytes of its text plus 1 (a separator); a NULL
    text has none.  Returns doc_id, size, text_crc32, shard and slot, the row's
    place in its shard from 0.  Rows without an id come last; an empty table
    gives an empty result.
    """
    folder = tables.work_folder(docs, "sharding")
    rows = docs.select(
        tables.id_of().alias("id"),
        (F.octet_length(tables.text_bytes()) + 1).cast("long").alias("size"),
        F.crc32(tables.text_bytes()).alias("text_crc32"),
    )
    rows = with_running_totals(rows, ["id", "text_crc32"], "size", folder, "ranges")
    rows = tables.written(rows, folder, "totals")
    total = rows.agg(F.sum("size")).first()[0] or 1
    # A row belongs to the shard that holds its middle byte.
    middle = (F.col("before") * 2 + F.col("size")).cast("decimal(38,0)")
    rows = rows.withColumn("shard", F.floor(middle * shards / F.lit(2 * total)).cast("int"))
    first = rows.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return rows.join(F.broadcast(first), "shard").select(
        tables.given_id("id").alias("doc_id"), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the rows of ``docs`` to ``path`` with one folder per shard, in shard order.

    Every row is written once, repeated ones too.  A column named ``shard`` gives way to the shard.
    """
    placed = shard(docs, shards).select(tables.id_of().alias("id"), "text_crc32", "shard", "slot")
    placed = placed.dropDuplicates(["id", "text_crc32"])
    # The row travels as one struct, so that no column's name can clash.
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "shard"]).alias("doc"),
        tables.id_of().alias("id"),
        F.crc32(tables.text_bytes()).alias("text_crc32"),
    )
    rows = rows.join(placed, ["id", "text_crc32"]).sort("shard", "slot")
    rows.select("doc.*", "shard").write.partitionBy("shard").parquet(path)
