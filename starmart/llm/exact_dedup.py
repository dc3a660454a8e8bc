"""Exact deduplication of batches against immutable snapshots of what was kept.

Texts are equal when they are identical after each run of white space is
replaced by one space.  A batch is handled in three steps:

1. Its own repeats are grouped by digest, so later steps see one row per text
   however often it occurs.
2. Each snapshot's static filters (one per digest bucket, about nine bits a
   text) screen those digests; most new texts stop here.
3. What a filter lets through is joined to the snapshot's exact bucket table,
   and the bytes of the two texts are compared.

Texts found in no snapshot form the batch's own snapshot, which later batches
are screened against.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tables
from starmart.llm.fuse_filter import FuseFilter

# Digests per filter: small enough for one task to build and probe in memory.
BUCKET_SIZE = 32_768


@dataclass
class Snapshot:
    """Kept texts: ``exact`` (digest, keep_id) and ``filters``, one per bucket."""

    exact: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: str = "text") -> Column:
    """The text with each run of white space as one space, empty for NULL."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), tables.SPACE, " ")


def _key(buckets: int) -> list[Column]:
    key = F.xxhash64("digest")
    return [F.pmod(key, F.lit(buckets)).alias("bucket"), key.alias("key")]


def take_snapshot(kept: DataFrame, folder: str, name: str) -> Snapshot:
    """Write ``kept`` (digest, keep_id; one row per digest) with its filters."""
    exact = tables.written(kept.select("digest", "keep_id"), folder, f"{name}-exact")
    buckets = max(1, exact.count() // BUCKET_SIZE)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame(
            {
                "bucket": rows["bucket"].iloc[:1],
                "seed": made.seed,
                "segment": made.segment,
                "segments": made.segments,
                "slots": [made.slots.tobytes()],
            }
        )

    filters = exact.select(*_key(buckets)).groupBy("bucket").applyInPandas(
        build, "bucket long, seed long, segment long, segments long, slots binary"
    )
    return Snapshot(exact, tables.written(filters, folder, f"{name}-filters"), buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of ``groups`` (digest, first_id) that the snapshot's filters let through."""

    def probe(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        if new.empty or old.empty:
            return new.iloc[:0][["digest", "first_id"]]
        f = old.iloc[0]
        made = FuseFilter(int(f.seed), int(f.segment), int(f.segments), np.frombuffer(f.slots, np.uint8))
        return new[made.contains(new["key"].to_numpy().view(np.uint64))][["digest", "first_id"]]

    return (
        groups.select("digest", "first_id", *_key(snapshot.buckets))
        .groupBy("bucket")
        .cogroup(snapshot.filters.groupBy("bucket"))
        .applyInPandas(probe, "digest binary, first_id long")
    )


def same_bytes(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the ``matches`` (digest, first_id, keep_id) whose two texts agree byte for byte."""
    asked = matches.select(F.explode(F.array("first_id", "keep_id")).alias("id"), "digest").distinct()
    found = (
        texts.join(asked, "id")
        .where(F.unhex(F.sha2(normalised(), 256)) == F.col("digest"))
        .groupBy("id", "digest")
        .agg(F.min(normalised()).alias("text"))
    )
    new = found.select(F.col("id").alias("first_id"), "digest", F.col("text").alias("new_text"))
    old = found.select(F.col("id").alias("keep_id"), "digest", F.col("text").alias("old_text"))
    return (
        matches.join(new, ["first_id", "digest"])
        .join(old, ["keep_id", "digest"])
        .where("new_text = old_text")
        .select("digest", "keep_id")
    )


def deduplicate(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Load ``docs`` (doc_id, text) in ``batches`` by rising doc_id, keeping the first of equal texts.

    Returns one row per input row: doc_id, keep_id (the smallest doc_id with
    an equal text), group_size, kept, text_sha256.  Of rows that repeat both
    doc_id and text, every one is marked kept.  Other columns are ignored.
    """
    folder = tables.work_folder(docs, "exact-dedup")
    texts = docs.select(tables.id_of().alias("id"), F.col("text").cast("string").alias("text"))
    rows = tables.written(texts.select("id", F.unhex(F.sha2(normalised(), 256)).alias("digest")), folder, "digests")
    cuts = rows.agg(F.percentile_approx("id", [k / batches for k in range(1, batches)], 10_000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    snapshots: list[Snapshot] = []
    loaded: list[DataFrame] = []
    for k, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        batch = rows
        if low is not None:
            batch = batch.where(F.col("id") > low)
        if high is not None:
            batch = batch.where(F.col("id") <= high)
        groups = batch.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        groups = tables.written(groups, folder, f"batch{k}")
        old = None
        for number, snapshot in enumerate(snapshots):
            matches = screen(groups, snapshot).join(snapshot.exact, "digest")
            found = same_bytes(tables.written(matches, folder, f"matches{k}-{number}"), texts)
            old = found if old is None else old.union(found)
        if old is None:
            resolved = groups.withColumn("keep_id", F.col("first_id")).withColumn("new", F.lit(True))
        else:
            resolved = groups.join(old, "digest", "left").select(
                "digest", "first_id", "n", F.coalesce("keep_id", "first_id").alias("keep_id"), F.isnull("keep_id").alias("new")
            )
        resolved = tables.written(resolved, folder, f"resolved{k}")
        if k + 2 < len(bounds):
            snapshots.append(take_snapshot(resolved.where("new"), folder, f"snapshot{k}"))
        loaded.append(resolved.select("digest", "keep_id", "n", F.lit(k).alias("batch")))
    groups = functools.reduce(DataFrame.union, loaded)
    # What a batch found in the snapshots decides which texts are one group; there is one row per text and batch.
    size = F.sum("n").over(Window.partitionBy("digest", "keep_id"))
    groups = groups.withColumn("group_size", size).drop("n")
    batch = functools.reduce(lambda b, low: b + (F.col("id") > low).cast("int"), bounds[1:-1], F.lit(0))
    return rows.withColumn("batch", batch).join(groups, ["digest", "batch"]).select(
        tables.given_id("id").alias("doc_id"),
        tables.given_id("keep_id").alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
