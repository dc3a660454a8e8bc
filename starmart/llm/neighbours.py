"""Nearest vectors by multi-index hashing.

Vectors become short binary codes: principal directions are rotated so that
their signs lose as little as possible, and each sign is a bit.  A code is
split into substrings, each with its own index.  If two codes differ in at
most ``radius`` bits, some substring differs in only a few, so looking up all
substrings that close finds every code within the radius.  Those candidates
are ranked by their exact distance (Norouzi et al., "Fast Exact Search in
Hamming Space with Multi-Index Hashing", 2014).

The rotation and the radius are fitted on a bounded sample; every vector is
indexed.  Queries travel to the index in blocks of bounded size, and each task
returns only its own nearest rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tables

SUBSTRING = 8  # bits
QUERY_BLOCK = 4096


@dataclass
class Codes:
    """``bits`` signs of rotated principal directions, and the radius to search."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector, one byte per substring."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def exact_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def fit(sample: np.ndarray, neighbours: int, coverage: float = 0.98, turns: int = 30) -> Codes:
    """Learn codes from ``sample`` and a radius that covers most true neighbours within it."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    bits = min(64, sample.shape[1])
    projected = centred @ directions[:, ::-1][:, :bits]
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
    for _ in range(turns):
        u, _, v = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    codes = Codes(mean, directions[:, ::-1][:, :bits] @ rotation, bits)
    encoded, apart = codes.encode(sample), []
    for i in range(0, len(sample), max(1, len(sample) // 400)):
        distance = exact_distances(sample, sample[i])
        distance[i] = np.inf
        near = np.argsort(distance, kind="stable")[: min(neighbours, len(sample) - 1)]
        apart.append(np.bitwise_count(encoded[near] ^ encoded[i]).sum(axis=1))
    if len(sample) > 1:
        codes.radius = int(np.quantile(np.concatenate(apart), coverage))
    return codes


class SubstringIndex:
    """For every substring position, the rows sorted by their byte there."""

    _NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))

    def __init__(self, encoded: np.ndarray):
        self.encoded = encoded
        self._rows = np.argsort(encoded, axis=0, kind="stable")
        self._ends = [np.cumsum(np.bincount(column, minlength=256)) for column in encoded.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        each, over = divmod(radius, len(code))
        found = np.zeros(len(self.encoded), bool)
        for j, byte in enumerate(code):
            # Only over + 1 substrings can all be as far as ``each``; the others must be nearer.
            reach = each if j <= over else each - 1
            for near in np.flatnonzero(self._NEAR[byte] <= reach) if reach >= 0 else ():
                start = self._ends[j][near - 1] if near else 0
                found[self._rows[start : self._ends[j][near], j]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.encoded[rows] ^ code).sum(axis=1) <= radius]


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has the right length, only finite components and not only zeros."""
    v = F.col(vector)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(v) == dimensions) & F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))


def _search(index: DataFrame, queries: pa.Table, codes: Codes, neighbours: int, radius: int) -> DataFrame:
    """The ``neighbours`` nearest rows of every batch of the index for each query."""
    asked = queries["id"].to_numpy(), _matrix(queries["vector"])
    shared = index.sparkSession.sparkContext.broadcast((codes, *asked))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, query_ids, query_vectors = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch["id"].to_numpy(), _matrix(batch["vector"])
            lookup = SubstringIndex(codes.encode(vectors))
            found = []
            for query, vector, code in zip(query_ids, query_vectors, codes.encode(query_vectors), strict=True):
                rows = lookup.within(code, radius)
                rows = rows[ids[rows] != query]
                score = exact_distances(vectors[rows], vector)
                best = np.lexsort((ids[rows], score))[:neighbours]
                found.append((np.full(len(best), query), ids[rows[best]], score[best]))
            query, row, score = map(np.concatenate, zip(*found, strict=True))
            yield pa.record_batch({"query_id": query, "vec_id": row, "score": score})

    return index.mapInArrow(search, "query_id long, vec_id long, score double")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: Column, neighbours: int = 10, sample: int = 20_000) -> DataFrame:
    """The nearest rows of ``vectors`` (vec_id, embedding) for each row where ``queries`` holds.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance of
    the original vectors; ties go to the smaller vec_id.  A row is not its own
    neighbour.  Vectors that are NULL, all zero, of another length than most,
    or with a NULL or non-finite component take no part, nor do rows without
    an id; of rows that repeat an id, one counts.  A query with fewer results
    than asked for is searched again over all rows.
    """
    spark, folder = vectors.sparkSession, tables.work_folder(vectors, "neighbours")
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("d")).count()
    common = sizes.orderBy(F.desc("count"), "d").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], result)
    index = vectors.where(usable("embedding", common["d"]) & F.col("vec_id").isNotNull())
    index = index.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), queries.alias("asked"))
    index = tables.written(index.dropDuplicates(["id"]), folder, "index")
    rows, asked = index.agg(F.count("*"), F.count_if("asked")).first()
    if not asked or rows < 2:
        return spark.createDataFrame([], result)
    share = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_003)) < min(1.0, sample / rows) * 1_000_003
    chosen = index.where(share).select("vector").limit(2 * sample).toArrow()
    if chosen.num_rows < 2:
        chosen = index.select("vector").limit(sample).toArrow()
    codes = fit(_matrix(chosen["vector"]), neighbours)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    index, blocks, found = index.select("id", "vector", "asked"), -(-asked // QUERY_BLOCK), None
    for block in range(blocks):
        own = index.where("asked").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "vector")
        near = _search(index.select("id", "vector"), own.toArrow(), codes, neighbours, codes.radius)
        near = tables.written(near.withColumn("rank", rank).where(F.col("rank") <= neighbours), folder, f"block{block}")
        full = near.groupBy("query_id").count().where(F.col("count") >= min(neighbours, rows - 1))
        few = own.join(full, own["id"] == full["query_id"], "left_anti").toArrow()  # at most one block
        if few.num_rows:
            again = _search(index.select("id", "vector"), few, codes, neighbours, codes.bits)
            again = again.withColumn("rank", rank).where(F.col("rank") <= neighbours)
            near = near.join(full, "query_id", "left_semi").unionByName(again)
        found = near if found is None else found.union(near)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
