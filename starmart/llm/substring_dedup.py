"""Remove passages that already stand in an earlier text.

A window is a fixed number of consecutive words.  Two passes find the windows
that also start in a text with a smaller id:

1. Every window is represented by the smallest hash among its short word runs,
   so equal windows have equal representatives, and neighbouring windows share
   one.  Each partition sketches how many texts have a representative, in two
   rows of counters; the merged sketches never count too few.
2. Only windows whose representative is estimated in two or more texts are
   grouped exactly.  Within a task, all but the first text of each window are
   settled at once, so a passage that a third of all texts share leaves one row
   per task.

The sketch has a fixed size (``SKETCH_BITS``).  Counters that two passages
share cost time in the second pass and never a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables

# Counters in each of the two rows of the sketch; one bit each is sent to the tasks (2 x 16 MB).
SKETCH_BITS = 27
RUN = 16


def _representatives(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest run hash inside every window."""
    least, width, reach = tables.run_hashes(hashes, RUN), 1, window - RUN + 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (reach - width)], least[reach - width :]) if reach > width else least


def _cells(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - SKETCH_BITS)
    return (tables.mix(values) >> shift).astype(np.int64), (
        (tables.mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> shift) + np.uint64(1 << SKETCH_BITS)
    ).astype(np.int64)


def _repeated_cells(docs: DataFrame, window: int) -> np.ndarray:
    """One bit per counter of the merged sketch: whether it reached two."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch["text"].to_pylist():
                words = text.split()
                if len(words) >= window:
                    found.append(np.unique(_representatives(tables.word_hashes(words), window)))
            cells, n = np.unique(np.concatenate(_cells(np.concatenate(found))), return_counts=True)
            yield pa.record_batch({"cell": cells, "n": np.minimum(n, 2).astype(np.int32)})

    merged = docs.select("text").mapInArrow(sketch, "cell long, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    number = F.col("cell") + 1  # Spark's bitmaps count from 1
    bits = (
        merged.where("n > 1")
        .groupBy(F.bitmap_bucket_number(number).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
        .toArrow()  # at most 2 * 2**SKETCH_BITS bits
    )
    result = np.zeros((2 << SKETCH_BITS) // 8 + 4096, np.uint8)
    for part, value in zip(bits["part"].to_pylist(), bits["bits"].to_pylist(), strict=True):
        at = (part - 1) * 4096
        result[at : at + 4096] = np.frombuffer(value, np.uint8)
    return result


def _spans(row: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows (sorted by row and place) that overlap into spans of words: row, start, end."""
    if not len(at):
        return row, at, at
    new = np.ones(len(at), bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] > at[:-1] + window)
    last = np.append(np.flatnonzero(new)[1:], len(at)) - 1
    return row[new], at[new], at[last] + window


def _later(hashes, marks, ids, rows, at) -> tuple[np.ndarray, np.ndarray]:
    """Order windows by content and id; which of them have a smaller id with the same content before them."""
    order = np.lexsort((at, rows, ids, marks, hashes))
    h, m, d = hashes[order], marks[order], ids[order]
    head = np.ones(len(order), bool)
    head[1:] = (h[1:] != h[:-1]) | (m[1:] != m[:-1])
    return order, d > d[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]


_SCHEMA = "id long, mark long, text_key long, start long, finish long, windows binary"


def _output(id_, mark, key, start, finish, windows) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.binary()]
    names = ["id", "mark", "text_key", "start", "finish", "windows"]
    return pa.record_batch([pa.array(c, k) for c, k in zip((id_, mark, key, start, finish, windows), kinds, strict=True)], names)


def _find(docs: DataFrame, window: int, cells: np.ndarray) -> DataFrame:
    """Settled spans (windows is NULL) and runs of windows that other tasks may have earlier."""
    shared = docs.sparkSession.sparkContext.broadcast(cells)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in batches:
            ids, keys = batch["id"].to_numpy(), batch["text_key"].to_numpy()
            found = [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2]
            for row, text in enumerate(batch["text"].to_pylist()):
                words = text.split()
                if len(words) < window:
                    continue
                hashes = tables.word_hashes(words)
                marks = _representatives(hashes, window)
                likely = np.ones(len(marks), bool)
                for cell in _cells(marks):
                    likely &= (repeated[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(likely)
                if len(at):
                    found.append((tables.run_hashes(hashes, window)[at], marks[at], np.full(len(at), row), at))
            hashes, marks, rows, at = map(np.concatenate, zip(*found, strict=True))
            order, later = _later(hashes, marks, ids[rows], rows, at)
            settled = np.sort(order[later])
            row, start, end = _spans(rows[settled], at[settled], window)
            yield _output(ids[row], np.zeros(len(row), np.int64), keys[row], start, end, [None] * len(row))
            open_ = np.sort(order[~later])
            hashes, marks, rows, at = hashes[open_], marks[open_], rows[open_], at[open_]
            new = np.ones(len(at), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (marks[1:] != marks[:-1]) | (at[1:] != at[:-1] + 1)
            edge = np.append(np.flatnonzero(new), len(at))
            runs = [hashes[a:b].tobytes() for a, b in zip(edge, edge[1:], strict=False)]
            row = rows[new]
            yield _output(ids[row], marks[new].view(np.int64), keys[row], at[new], at[new], runs)

    return docs.mapInArrow(find, _SCHEMA)


def _settle(runs: DataFrame, window: int) -> DataFrame:
    """Spans of the ``runs`` whose windows start in a text with a smaller id; equal windows meet in one task."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids, marks, keys, start = (table[c].to_numpy() for c in ("id", "mark", "text_key", "start"))
        windows = table["windows"].to_pylist()
        sizes = np.array([len(w) // 8 for w in windows])
        rows = np.repeat(np.arange(len(ids)), sizes)
        at = start[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order, later = _later(np.frombuffer(b"".join(windows), np.uint64), marks[rows], ids[rows], rows, at)
        chosen = np.sort(order[later])
        row, start, end = _spans(rows[chosen], at[chosen], window)
        yield _output(ids[row], marks[row], keys[row], start, end, [None] * len(row))

    return runs.repartition("mark").mapInArrow(settle, _SCHEMA)


def repeated_spans(docs: DataFrame, window: int, folder: str) -> DataFrame:
    """Per text with repeats: id, text_key and its spans [start, finish) of words to remove."""
    found = tables.written(_find(docs, window, _repeated_cells(docs, window)), folder, "windows")
    spans = found.where("windows is null").union(_settle(found.where("windows is not null"), window))
    return spans.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "finish")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word of ``docs`` (doc_id, text) inside a ``window`` that starts in an earlier text too.

    Earlier means a smaller doc_id; all windows are judged on the input.
    Returns one row per input row: doc_id, n_words, n_removed, kept_sha256 (of
    the kept words joined by one space) and text (those words).  A NULL text
    has no words; rows with equal doc_id do not remove each other's words.
    """
    folder = tables.work_folder(docs, "substring-dedup")
    docs = docs.select(
        tables.id_of().alias("id"), tables.text_bytes().alias("text"), F.xxhash64(tables.text_bytes()).alias("text_key")
    )
    spans = repeated_spans(docs, window, folder)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, digest, texts = [], [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words = text.split()
                n.append(len(words))
                kept, at = [], 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    kept += words[at : span["start"]]
                    at = max(at, span["finish"])
                kept += words[at:]
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
                digest.append(hashlib.sha256(texts[-1]).hexdigest())
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_words": pa.array(n, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "kept_sha256": pa.array(digest, pa.string()),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                }
            )

    joined = docs.join(spans, ["id", "text_key"], "left").select("id", "text", "spans")
    cleaned = joined.mapInArrow(remove, "id long, n_words long, n_removed long, kept_sha256 string, text string")
    return cleaned.withColumn("id", tables.given_id("id")).withColumnRenamed("id", "doc_id")
