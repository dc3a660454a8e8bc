"""Mix sources so that each contributes its target share of the words.

Every source's texts are laid end to end and cut into blocks of a fixed number
of words.  Each output shard draws how many blocks it takes from every source,
in proportion to what the source still owes.  The draws number the source's
slots, a pseudorandom permutation maps slots to block numbers, and a join by
block number finds the words.  A source that must give more than it has is
passed over again with another permutation, so no block is used more than once
more than any other of its source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables
from starmart.llm.running_totals import with_running_totals

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = 3.0) -> np.ndarray:
    """Share out the sum of ``sizes`` by weight, with no target above ``most`` times its size."""
    result, free, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while free.any():
        share = np.where(free, left * weights / weights[free].sum(), 0.0)
        over = free & (share > most * sizes)
        if not over.any():
            return np.where(free, share, result)
        result[over] = most * sizes[over]
        left -= result[over].sum()
        free &= ~over
    return result


def draw(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Multinomial counts per shard and source that add up to ``slots`` per source."""
    rng = np.random.default_rng(seed)
    left, counts = slots.astype(np.int64), []
    for k in range(shards, 0, -1):
        if k == 1 or not left.sum():
            counts.append(left)
            left = np.zeros_like(left)
        else:
            counts.append(np.minimum(rng.multinomial(left.sum() // k, left / left.sum()), left))
            left = left - counts[-1]
    return np.array(counts)


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The images of ``index`` under a pseudorandom permutation of 0 to ``size`` - 1.

    A four-round Feistel network permutes the next power of four; values that
    fall outside are permuted again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    value, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        v, h, m, s = value[outside], half[outside], low[outside], seed[outside].astype(np.uint64)
        left, right = v >> h, v & m
        for turn in range(4):
            key = right + (s << np.uint64(34)) + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (tables.mix(key) & m)
        value[outside] = (left << h) | right
        outside = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def _block(slot: pd.Series, blocks: pd.Series, source: pd.Series) -> pd.Series:
    slot, blocks = slot.to_numpy(), blocks.to_numpy()
    turn = slot // blocks
    return pd.Series(permuted(slot % blocks, blocks, source.to_numpy() * 8 + turn))


def _sizes(within: str = "") -> list[Column]:
    """A text's source and its number of words."""
    size = F.coalesce(F.regexp_count(F.col(f"{within}text").cast("string"), F.lit(WORD)), F.lit(0))
    return [F.col(f"{within}source").cast("string").alias("source"), size.cast("long").alias("size")]


def _plan(rows: DataFrame, weights: Sequence[float]) -> pd.DataFrame:
    """Per source of ``rows`` (source, size), in code-point order: source_size, start (of its words) and target."""
    plan = rows.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    plan["key"] = plan["source"].map(lambda s: (s is None, (s or "").encode()))
    plan = plan.sort_values("key").drop(columns="key").reset_index(drop=True)
    plan["start"] = plan["source_size"].cumsum() - plan["source_size"]
    plan["target"] = targets(plan["source_size"].to_numpy(np.int64), np.resize(np.array(weights, float), len(plan)))
    return plan


@dataclass
class Mix:
    """A planned mix: the ``documents`` with their sizes and targets, and the ``blocks`` of words each shard takes.

    ``blocks`` has a row per document in a block: shard, source number, slot
    (the block's place among its source's), position (of the document), start
    (of its words in the document) and words.
    """

    documents: DataFrame
    blocks: DataFrame


def mix_blocks(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = 64, shards: int = 16, seed: int = 7
) -> Mix:
    """Draw the blocks of words that each output shard takes from ``docs`` (doc_id, text, source).

    ``weights`` repeat over the sources in code-point order, NULL last.  The
    mix has as many words as the input; no source gives more than three times
    what it has, nor does any text.  The sources (one row each) and their draws
    are planned on the driver.
    """
    folder = tables.work_folder(docs, "mixing")
    rows = docs.select(tables.id_of().alias("id"), *_sizes())
    order = [F.col("source").isNull(), F.col("source"), F.col("id"), F.col("size")]
    rows = tables.written(with_running_totals(rows, order, "size", folder, "ranges"), folder, "places")
    plan = _plan(rows, weights)
    sizes = plan["source_size"].to_numpy(np.int64)
    plan["blocks"] = -(-sizes // block_words)
    slots = np.rint(plan["target"].to_numpy() * plan["blocks"].to_numpy() / np.maximum(sizes, 1)).astype(np.int64)
    counts = draw(slots, shards, seed)
    firsts = np.cumsum(counts, axis=0) - counts
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(plan[["source", "source_size", "start", "target", "blocks"]].itertuples(index=False))],
        "number long, source string, source_size long, start long, target double, blocks long",
    )
    draws = spark.createDataFrame(
        [(s, k, int(plan["blocks"][s]), int(firsts[k, s]), int(n)) for k in range(shards) for s, n in enumerate(counts[k]) if n],
        "number long, shard int, blocks long, first long, n long",
    )
    # Long runs of slots are cut up before they are listed, so no row lists more than 65,536.
    run = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / 65536)))
    runs = draws.withColumn("run", run).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "number", "shard", "run")
    begin = F.col("first") + F.col("run") * 65536
    end = F.least(begin + 65535, F.col("first") + F.col("n") - 1)
    block_of = F.pandas_udf(_block, "long")
    uses = (
        runs.select("number", "shard", "blocks", F.explode(F.sequence(begin, end)).alias("slot"))
        .select("number", "shard", "slot", block_of("slot", "blocks", "number").alias("block"))
    )
    # One row per source, like the weights themselves.
    rows = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).drop(rows["source"])
    at = F.col("before") - F.col("start")
    block = F.explode(F.sequence(F.floor(at / block_words), F.floor((at + F.col("size") - 1) / block_words)))
    parts = rows.where("size > 0").select("position", "number", at.alias("at"), "size", block.alias("block"))
    begins = F.greatest(F.col("at"), F.col("block") * block_words)
    words = F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words) - begins
    blocks = parts.hint("merge").join(uses, ["number", "block"]).select(
        "shard", F.col("number").alias("source"), "slot", "position", (begins - F.col("at")).alias("start"), words.alias("words")
    )
    return Mix(rows, blocks)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), **options) -> DataFrame:
    """How many words of each of ``docs`` the blocks of :func:`mix_blocks` take.

    Returns one row per input row: doc_id, size, source_size, target (both of
    its source) and taken, with repeats.  A text without words has size 0 and
    gives nothing.
    """
    mix = mix_blocks(docs, weights, **options)
    taken = mix.blocks.groupBy("position").agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, "position", "left").select(
        tables.given_id("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
    )


def repeat_to_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = 64, shards: int = 16, seed: int = 7
) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source), repeated or left out so that each source gives its target of words.

    Targets and draws are those of ``mix_blocks``: each output shard draws how
    many blocks of words it takes from every source.  So that texts stay whole,
    a source's texts are permuted instead of its blocks, laid end to end, and
    permuted anew for each further pass.  A shard's blocks follow those of the
    shard before, and a text goes to the shard in whose blocks it begins.  Only
    the text in which a source's target ends is cut after its last word taken.

    Each shard has the same number of consecutive partitions of the result.
    """
    folder = tables.work_folder(docs, "repeat-to-mix")
    columns = docs.columns
    rows = tables.numbered(docs)
    source, size = _sizes("doc.")
    rows = tables.written(rows.select("row", "doc", "doc.doc_id", source, size).where("size > 0"), folder, "rows")
    plan = _plan(rows, weights)
    target = np.rint(plan["target"].to_numpy()).astype(np.int64)
    sizes = plan["source_size"].to_numpy(np.int64)
    passes = -(-target // np.maximum(sizes, 1))
    starts = np.cumsum(passes * sizes) - passes * sizes
    # Where in a source's words each shard's blocks end; the last block ends with the target.
    ends = np.minimum(np.cumsum(draw(-(-target // block_words), shards, seed), axis=0) * block_words, target)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(s, int(n), (starts[i] + ends[:, i]).tolist()) for i, (s, n) in enumerate(zip(plan["source"], passes, strict=True))],
        "source string, passes int, ends array<long>",
    )

    def in_passes(table: DataFrame, given: DataFrame) -> DataFrame:
        """Each text once per pass, with its place among the source's texts in that pass."""
        # One row per source, like the weights themselves.
        table = table.join(F.broadcast(given.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
        table = table.withColumn("pass", F.explode(F.sequence(F.lit(1), "passes"))).drop("_source", "passes")
        return table.withColumn("place", F.struct("pass", F.xxhash64("doc_id", "pass", F.lit(seed)).alias("order"), "row"))

    used = sources.where("passes > 0")
    places = in_passes(rows.select("row", "doc_id", "source", "size"), used).select("source", "place", "size", "ends")
    order = [F.col("source").isNull(), F.col("source"), F.col("place")]
    places = with_running_totals(places, order, "size", folder, "ranges")
    # The last text that begins in each shard's blocks: at most one row per source and shard.
    end = F.explode(F.array_distinct(F.filter("ends", lambda e: (e > F.col("before")) & (e <= F.col("before") + F.col("size")))))
    last = places.select("source", "place", "before", end.alias("end")).select("source", "end", "place", (F.col("end") - F.col("before")).alias("words"))
    found = {(r["source"], r["end"]): (r["place"], r["words"]) for r in last.collect()}
    lasts = []
    for s, n, at in used.collect():
        # A shard that draws nothing before any other has ends at the start of the source.
        bounds = [found.get((s, e), ((0, 0, 0), 0)) for e in at]
        lasts.append((s, n, [tuple(place) for place, _ in bounds], bounds[-1][1]))
    bounds = spark.createDataFrame(
        lasts, "source string, passes int, bounds array<struct<pass:int,order:long,row:long>>, last_words long"
    )
    taken = in_passes(rows, bounds).withColumn("shard", F.size(F.filter("bounds", lambda b: b < F.col("place"))))
    # Cut after each word, so that the white space between words stays.
    words = F.split(F.col("doc.text").cast("string"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, F.lit(1), F.col("last_words").cast("int")), "")
    ends_here = (F.col("place") == F.element_at("bounds", -1)) & (F.col("last_words") < F.col("size"))
    text = F.when(ends_here, cut).otherwise(F.col("doc.text")).alias("text")
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    part = F.col("shard") * parts + F.pmod("place.order", F.lit(parts)).cast("int")
    return (
        taken.where(F.col("shard") < shards)
        .select(part.alias("part"), F.struct([text if c == "text" else F.col("doc").getField(c).alias(c) for c in columns]).alias("doc"))
        .repartitionById(shards * parts, "part")
        .select("doc.*")
    )
