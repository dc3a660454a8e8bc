"""Language-model scores from a probabilistic suffix tree over letters.

A text is read as its words in lower case (ASCII letters), one blank between
them and an end mark.  The tree holds contexts of up to ``DEPTH`` symbols; a
context stays only where the distribution of the next symbol diverges from
that of the next shorter context (Ron, Singer and Tishby, "The Power of
Amnesia", 1996).  Distributions are smoothed towards the shorter context, so
no text has probability zero, new words included.

Contexts need a minimum share of all symbols, which bounds the tree whatever
the size of the corpus.  Scoring walks the tree as an automaton whose state is
the longest suffix read that the tree knows.

The word counts behind the comparison score have no such bound: the most
frequent words are sent to the tasks, and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables

DEPTH = 6
END = b"\n"  # cannot occur inside a word
FREQUENT = 2**22  # a word is frequent from one token in so many on
_CHUNK = 2**19  # symbols handled, and counts held, at once
_STRIP = 256


class Tally:
    """Counts of 64-bit keys in bounded memory: compacted whenever many have gathered, and taken out when many differ."""

    def __init__(self):
        self._keys, self._counts, self._held = [], [], 0
        self.full = False

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self._keys.append(keys)
        self._counts.append(np.ones(len(keys), np.int64) if counts is None else counts)
        self._held += len(keys)
        if self._held > 2 * _CHUNK:
            keys, counts = self._compact()
            self._keys, self._counts, self._held = [keys], [counts], len(keys)
            self.full = len(keys) > _CHUNK

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """The counts gathered since the last call; a key may come again in a later one."""
        result = self._compact()
        self.__init__()
        return result

    def _compact(self) -> tuple[np.ndarray, np.ndarray]:
        if not self._keys:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        keys, where = np.unique(np.concatenate(self._keys), return_inverse=True)
        return keys, np.bincount(where, np.concatenate(self._counts), len(keys)).astype(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of the batch's texts, some texts at a time, with the first text's row."""
    first, held, size = 0, [], 0
    for row, value in enumerate(batch["text"]):
        text = value.as_py()
        held.append(text.lower().split())
        size += len(text) + DEPTH + 1
        if size > _CHUNK:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


def _symbols(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each after ``DEPTH`` end marks, and the place of each first symbol."""
    parts = [END * DEPTH + b" ".join(words) + END for words in texts]
    sizes = np.array([len(p) for p in parts])
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes + DEPTH


def _counted(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each symbol belongs to a text (not to the marks before it)."""
    own = np.ones(len(symbols), bool)
    for k in range(1, DEPTH + 1):
        own[starts - k] = False
    return own


def corpus_counts(docs: DataFrame, folder: str) -> DataFrame:
    """Counts over all ``docs``: words (kind 0, by hash) and runs of DEPTH + 1 symbols (kind 1, packed)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = Tally(), Tally()

        def taken(kind: int, tally: Tally) -> Iterator[pa.RecordBatch]:
            keys, counts = tally.take()
            for at in range(0, len(keys), 100_000):
                part = keys[at : at + 100_000].view(np.int64)
                yield pa.record_batch({"kind": np.full(len(part), kind, np.int32), "key": part, "n": counts[at : at + 100_000]})

        for batch in batches:
            for _, texts in _chunks(batch):
                for some in texts:
                    words.add(tables.word_hashes([*some, END]))
                symbols, starts = _symbols(texts)
                packed = np.zeros(len(symbols), np.uint64)
                for k in range(DEPTH + 1):
                    packed[DEPTH:] |= symbols[DEPTH - k : len(symbols) - k].astype(np.uint64) << np.uint64(8 * k)
                runs.add(*np.unique(packed[_counted(symbols, starts)], return_counts=True))
                for kind, tally in enumerate((words, runs)):
                    if tally.full:
                        yield from taken(kind, tally)
        for kind, tally in enumerate((words, runs)):
            yield from taken(kind, tally)

    counts = docs.select("text").mapInArrow(count, "kind int, key long, n long")
    return tables.written(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), folder, "counts")


@dataclass
class SuffixTree:
    """The tree as an automaton: per state and column, the next state and the log10 probability.

    Every symbol of the training texts has a column; all others share column 0.
    """

    column: np.ndarray
    move: np.ndarray
    log_p: np.ndarray

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """The log10 probability of each text."""
        symbols, starts = _symbols(texts)
        own = _counted(symbols, starts)
        strips = -(-len(symbols) // _STRIP)
        padded = np.full(DEPTH + strips * _STRIP, self.column[END[0]], np.uint8)
        padded[DEPTH : DEPTH + len(symbols)] = self.column[symbols]
        # Strips are read side by side; DEPTH symbols before a strip fix its first state.
        view = np.lib.stride_tricks.sliding_window_view(padded, DEPTH + _STRIP)[::_STRIP].T
        state, found = np.zeros(strips, np.int64), np.zeros((_STRIP, strips), np.float32)
        move, log_p, columns = self.move.ravel(), self.log_p.ravel(), self.move.shape[1]
        for k, symbol in enumerate(np.ascontiguousarray(view)):
            step = state * columns + symbol
            if k >= DEPTH:
                found[k - DEPTH] = log_p[step]
            state = move[step]
        each = np.where(own, found.T.ravel()[: len(symbols)], 0.0)
        return np.add.reduceat(each, starts, dtype=np.float64)


def grow(counts: DataFrame, least_share: float = 5e-6, divergence: float = 0.03) -> SuffixTree:
    """Build the tree from the runs in ``counts``.

    Contexts with at least ``least_share`` of all symbols are tested; one stays
    if its Kullback-Leibler divergence from the shorter context is at least
    ``divergence`` nats.
    """
    runs = counts.where("kind = 1")
    total = runs.agg(F.sum("n")).first()[0] or 0
    size = F.explode(F.array(*[F.lit(k) for k in range(DEPTH + 1)]))
    keep = F.expr("shiftleft(1L, 8 * (size + 1)) - 1")
    nexts = (
        runs.select("n", "key", size.alias("size"))
        .groupBy("size", F.col("key").bitwiseAND(keep).alias("run"))
        .agg(F.sum("n").alias("n"))
        .groupBy("size", F.shiftright("run", 8).alias("context"))
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct((F.col("run") % 256).alias("symbol"), "n")).alias("next"))
        .where(F.col("total") >= least_share * total)
        .toArrow()  # at most 1 / least_share contexts of each size
        .sort_by([("size", "ascending")])
        .combine_chunks()
    )
    found = nexts["next"].combine_chunks()
    ends, symbols, times = found.offsets.to_numpy(), found.values.field("symbol").to_numpy(), found.values.field("n").to_numpy()
    kept: dict[bytes, np.ndarray] = {b"": np.full(256, 1 / 256)}
    for i, (length, packed) in enumerate(zip(nexts["size"].to_pylist(), nexts["context"].to_pylist(), strict=True)):
        context, own = packed.to_bytes(DEPTH, "big")[DEPTH - length :], slice(ends[i], ends[i + 1])
        shorter = next(kept[context[k:]] for k in range(min(1, length), length + 1) if context[k:] in kept)
        kinds, total, at = own.stop - own.start, times[own].sum(), symbols[own]
        p = (times[own] + kinds * shorter[at]) / (total + kinds)
        others = kinds / (total + kinds)  # what is left of the shorter context's probabilities
        if not context or p @ np.log(p / shorter[at]) + (1 - p.sum()) * np.log(others) >= divergence:
            kept[context] = others * shorter
            kept[context][at] = p
    return _automaton(kept)


def _automaton(kept: dict[bytes, np.ndarray]) -> SuffixTree:
    """States are all beginnings of kept contexts, so that longer ones can be reached."""
    states = sorted({c[:k] for c in kept for k in range(len(c) + 1)}, key=lambda s: (len(s), s))
    number = {s: i for i, s in enumerate(states)}
    longer: dict[bytes, list[int]] = {}
    for s in states[1:]:
        longer.setdefault(s[:-1], []).append(number[s])
    seen = np.flatnonzero(kept[b""] > kept[b""].min())  # symbols that never occurred are all equally likely
    column = np.zeros(256, np.uint8)
    column[seen] = np.arange(1, len(seen) + 1)
    symbols = np.append((column == 0).argmax(), seen)
    move, log_p = np.zeros((len(states), len(symbols)), np.int32), np.zeros((len(states), len(symbols)), np.float32)
    for i, s in enumerate(states):
        if s:
            shorter = next(number[s[k:]] for k in range(1, len(s) + 1) if s[k:] in number)
            move[i], log_p[i] = move[shorter], log_p[shorter]
        if s in kept:
            log_p[i] = np.log10(kept[s][symbols])
        for j in longer.get(s, ()):
            move[i, column[states[j][-1]]] = j
    return SuffixTree(column, move, log_p)


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the rows where ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    the training texts), train_tokens, base_score (log10 probability under
    smoothed word frequencies) and score (under the suffix tree).  A NULL text
    is empty and has only its end.
    """
    folder = tables.work_folder(docs, "suffix-tree")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tables.text_bytes().alias("text"), training.alias("training"))
    counts = corpus_counts(rows.where("training"), folder)
    words = counts.where("kind = 0").select("key", "n")
    n_words, n_kinds = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    frequent = words.where(F.col("n") > n_words / FREQUENT).orderBy("key").toArrow()  # at most FREQUENT words
    room = n_words + 0.1 * (n_kinds + 1)
    shared = docs.sparkSession.sparkContext.broadcast((grow(counts), frequent["key"].to_numpy(), frequent["n"].to_numpy()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, keys, known = shared.value
        value = np.log10((known + 0.1) / room)
        for batch in batches:
            for first, texts in _chunks(batch):
                sizes = np.array([len(t) + 1 for t in texts])
                starts = np.cumsum(sizes) - sizes
                hashes = tables.word_hashes([w for t in texts for w in (*t, END)]).view(np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                rare, rare_sizes = hashes[~hit], np.add.reduceat(~hit, starts, dtype=np.int64)
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(rare_sizes)).astype(np.int32), rare)
                yield pa.record_batch(
                    {
                        "row": batch["row"].slice(first, len(texts)),
                        "doc_id": batch["doc_id"].slice(first, len(texts)),
                        "n_tokens": sizes,
                        "n_known": sizes - rare_sizes,
                        "base": np.add.reduceat(np.where(hit, value[at] if len(keys) else 0.0, 0.0), starts),
                        "score": tree.score(texts),
                        "rare": lists,
                    }
                )

    schema = "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"
    scored = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(apply, schema)
    scored = tables.written(scored, folder, "scored")
    tokens = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    seen = F.coalesce("n", F.lit(0))
    rest = (
        tokens.join(words, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10((seen + 0.1) / room)).alias("rare_base"),
        )
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
