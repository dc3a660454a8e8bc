"""Ranked full-text search: the best documents for every query, by term weight and frequency.

Documents are cut into blocks.  A block has a posting list per query term with
the impact of the term on each document, and range-maximum tables over those
lists.  A query's search in a block is best first over intervals of documents:

1. The maximum of each term's list in an interval, weighted and summed, bounds
   the score of every document in it.
2. The interval with the highest bound is split at its document of maximum
   impact, which gets its exact score.
3. The search ends when no bound reaches the lowest score among the best found.

All scores are whole numbers, so results do not depend on the order of sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from starmart.llm import tables

# Postings that one task indexes at a time, and bytes of query texts handled in one pass over the documents.
BLOCK_POSTINGS = 1 << 20
BATCH_BYTES = 32 << 20
# Intervals that are split in one step.
STEP = 256

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return text.translate(_TERM_BYTES).split()


def _batches(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries (item_id, texts) in groups of about ``BATCH_BYTES``; rows that share an id are one query."""
    texts = F.collect_set(tables.text_bytes()).alias("texts")
    batch, size = [], 0
    for row in queries.groupBy("item_id").agg(texts).toLocalIterator():
        batch.append(row)
        size += sum(map(len, row.texts))
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: id, its number of terms, and which of the ``vocabulary`` it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                known = np.fromiter((number(w, -1) for w in words), np.int32, len(words))
                own, counts = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                found.append(own)
                times.append(counts.astype(np.int32))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n": pa.array(sizes, pa.int64()),
                    "terms": pa.array(found, pa.list_(pa.int32())),
                    "times": pa.array(times, pa.list_(pa.int32())),
                }
            )

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<int>")


class BlockIndex:
    """Posting lists of one block of documents with their range-maximum tables.

    The lists lie one after another, ordered by term and document.  A range
    never leaves its list, so the tables of all lists are built together:
    ``levels[k][i]`` is the maximum of the 2**k entries from i on.  An entry
    holds the impact in its upper half and the document in its lower half.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((doc, term))
        doc, term = doc[order], term[order]
        self.keys = (term << 32) | doc
        self.starts = np.searchsorted(term, np.arange(terms + 1))
        level = (impact[order] << 32) | doc
        self.levels, width = [level], 1
        while 2 * width <= np.diff(self.starts).max(initial=0):
            level = level.copy()
            np.maximum(level[:-width], self.levels[-1][width:], out=level[:-width])
            self.levels.append(level)
            width *= 2
        self.levels = np.array(self.levels)

    def maxima(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest entry in each range of positions; 0 for an empty one."""
        width = high - low
        some = width > 0
        level = np.frexp(np.maximum(width, 1))[1] - 1
        first = self.levels[level, np.where(some, low, 0)]
        last = self.levels[level, np.where(some, high - (1 << level), 0)]
        return np.where(some, np.maximum(first, last), 0)

    def best(
        self, query: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: int, known: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``top`` documents for ``query``, among those of this block and the ``known`` ones."""
        weights, query = weights[:, None], query[:, None]

        def bounds(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Per interval, a bound of its scores and the document to split it at."""
            most = self.maxima(low, high)
            parts = (most >> 32) * weights
            return parts.sum(axis=0), most[parts.argmax(axis=0), np.arange(parts.shape[1])] & 0xFFFFFFFF

        scores, found = known
        least = scores[-1] if len(scores) == top else 1
        low, high = self.starts[query], self.starts[query + 1]
        bound, split = bounds(low, high)
        while (alive := np.flatnonzero(bound >= least)).size:
            if len(alive) > STEP:
                alive = alive[np.argpartition(-bound[alive], STEP)]
            now, later = alive[:STEP], alive[STEP:]
            key = (query << 32) | split[now]
            at = np.searchsorted(self.keys, key)
            inside = np.minimum(at, len(self.keys) - 1)
            has = self.keys[inside] == key
            exact = (np.where(has, self.levels[0][inside] >> 32, 0) * weights).sum(axis=0)
            good = exact >= least
            scores, found = np.append(scores, exact[good]), np.append(found, ids[split[now][good]])
            order = np.lexsort((found, -scores))[:top]
            scores, found = scores[order], found[order]
            least = scores[-1] if len(scores) == top else 1
            # Both sides of the split document.
            new_low, new_high = np.hstack([low[:, now], at + has]), np.hstack([at, high[:, now]])
            new_bound, new_split = bounds(new_low, new_high)
            low, high = np.hstack([low[:, later], new_low]), np.hstack([high[:, later], new_high])
            bound, split = np.append(bound[later], new_bound), np.append(split[later], new_split)
        return scores, found


def _best_in_task(
    postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, top: int
) -> DataFrame:
    """Per task and query number, the ``top`` documents (query, id, score) of the task's own."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                size += len(held[-1]["terms"].flatten())
                if size >= BLOCK_POSTINGS:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if size:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries)
        for block in blocks(batches):
            block = block.combine_chunks()
            lists, n = block["terms"].chunk(0), block["n"].to_numpy()
            doc = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
            times = block["times"].chunk(0).flatten().to_numpy().astype(np.int64)
            length = 50 + (50 * n * documents) // total
            impact = (1_000_000_000 * times) // (1000 * times + 20 * length[doc])
            index = BlockIndex(doc, lists.flatten().to_numpy().astype(np.int64), impact, len(weights))
            ids = block["id"].to_numpy()
            best = [index.best(q, weights[q], ids, top, known) if len(q) else known for q, known in zip(queries, best, strict=True)]
        for number, (scores, found) in enumerate(best):
            if len(scores):
                yield pa.record_batch({"query": pa.array(np.full(len(scores), number)), "id": pa.array(found), "score": pa.array(scores)})

    return postings.mapInArrow(search, "query long, id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    A term found in few documents weighs more, and so do its repeats, less in
    long documents.  Returns item_id, rank from 1, doc_id and score; equal
    scores are ranked by doc_id, NULL last.  Documents without a term of the
    query are not returned, nor are queries without results.  Queries that
    share an id count as one with the terms of all; repeated documents are
    ranked one by one.  A NULL text has no terms.  Other columns are ignored.

    Only the queries' terms are indexed.  Queries are held on the driver and
    sent to all tasks some ``BATCH_BYTES`` of text at a time.
    """
    spark, folder = docs.sparkSession, tables.work_folder(docs, "ranked-search")
    docs = docs.select(tables.id_of().alias("id"), tables.text_bytes().alias("text"))
    kind = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, id long, score long")
    for number, batch in enumerate(_batches(queries)):
        wanted = [set().union(*map(terms, row.texts)) for row in batch]
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*wanted)))}
        postings = tables.written(_postings(docs, vocabulary), folder, f"postings{number}")
        documents, total = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not documents:
            break
        holders = np.zeros(len(vocabulary), np.int64)
        # One row per term of the queries.
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
        numbers = [np.array(sorted(vocabulary[t] for t in own), np.int64) for own in wanted]
        found = tables.written(_best_in_task(postings, numbers, weights, documents, total, top), folder, f"found{number}")
        items = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(batch)], f"query long, item_id {kind}")
        result = result.union(found.join(F.broadcast(items), "query").select("item_id", "id", "score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "id"))
    return result.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "item_id", "rank", tables.given_id("id").alias("doc_id"), "score"
    )
