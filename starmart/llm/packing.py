"""Pack token sequences of bounded length with as little padding as possible.

Texts are tokenised once; from then on only lengths move.  Partitions of the
pieces are packed best-fit decreasing, and each compares its number of
sequences with a lower bound from dual feasible functions.  A partition that
meets its bound is optimal and stays as it is.  The others free the pieces of
their loosest sequences, which are exchanged between partitions and packed
again, until no sequence is saved.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables

# Pieces packed by one task, words a task remembers the tokens of, and new words it encodes at once.
PARTITION_SIZE = 65_536
REMEMBERED_WORDS = 800_000
ENCODED_WORDS = 2_000

# A full stop or comma that ends a word is a token of its own.
_ENDING = re.compile(rb"(?<=[a-z0-9])(?=[.,][ \n])")

_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}


def _is_plain(word: str) -> bool:
    return word.isalpha() and word.islower() and (word.isascii() or unicodedata.is_normalized("NFC", word))


class WordTokenizer:
    """Tokenises white-space separated words and remembers their ids.

    Only for tokenizers that ignore case, drop white space, split off
    punctuation and never merge across either: a text's ids are then those of
    its words in a row.
    """

    def __init__(self, definition: str):
        # A task has one core; further threads would only hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # Lower-case words of letters alone need no normalising and no splitting.
        plain = json.loads(definition) | {"normalizer": None, "pre_tokenizer": _BYTES}
        self._letters = Tokenizer.from_str(json.dumps(plain))
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        # Special tokens are told from text by their case, so texts with one stay as they are.
        split = [_ENDING.sub(b" ", t.lower() if b"<|" not in t else t).split() for t in texts]
        new = list(set().union(*split) - self._ids.keys())
        if len(self._ids) + len(new) > REMEMBERED_WORDS:
            self._ids = {}
            new = list(set().union(*split))
        letters, others = [], []
        for word in map(bytes.decode, new):
            (letters if _is_plain(word) else others).append(word)
        for tokenizer, words in ((self._letters, letters), (self._tokenizer, others)):
            for part in itertools.batched(words, ENCODED_WORDS):
                found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self._ids.update((w.encode(), array("I", e.ids).tobytes()) for w, e in zip(part, found, strict=True))
        for words in split:
            yield b"".join(map(self._ids.__getitem__, words))


@functools.lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker: the words one task met are known to the next."""
    return WordTokenizer(definition)


def tokenised(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut each text of ``docs`` (doc_id, text) into pieces of at most ``capacity`` tokens.

    Every text ends with ``end_id``, so an empty or NULL text is one piece of
    one token.  Returns doc_id, piece, start, length and ids_crc32, written to
    the shared folder so that no text is tokenised twice.  The tokenizer's
    definition is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(definition.value)
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for doc, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tables.text_bytes().alias("text"))
    pieces = rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return tables.written(pieces, tables.work_folder(docs, "tokens"), "pieces")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that ``lengths`` need at least, by dual feasible functions.

    For each limit e up to half the capacity, lengths above capacity - e need
    a sequence of their own and those below e may count as nothing; the rest
    fill sequences at best completely.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    e = np.arange(capacity // 2 + 1)
    alone = number[capacity] - number[capacity - e]
    filled = volume[capacity - e] - np.where(e > 0, volume[e - 1], 0)
    return int((alone + -(-filled // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length (sorted from long to short) by best fit."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, bins = 0, 0  # open_rooms: bit r is set while some bin has r tokens of room
    bin_of, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, chosen, bins = capacity, bins, bins + 1
        bin_of[i], offset[i] = chosen, capacity - left
        left -= length
        if left:
            room[left].append(chosen)
            open_rooms |= 1 << left
    return bin_of, offset


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place ``pieces`` (doc_id, piece, length from 1 to ``capacity``) into sequences.

    Returns the given columns with sequence_id and offset; the pieces of a
    sequence lie side by side from offset 0.  Repeated rows are packed as
    often as they occur.
    """
    folder = tables.work_folder(pieces, "packing")
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", sequence_id long, offset long, freed boolean"

    def spread(df: DataFrame, number: int, rows: int) -> DataFrame:
        parts = -(-rows // PARTITION_SIZE)
        part = F.pmod(F.xxhash64(*columns, F.monotonically_increasing_id(), F.lit(number)), F.lit(max(1, parts)))
        return df.withColumn("part", part + number * 2**32)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        used = int(bins.max()) + 1
        freed = np.zeros(used, bool)
        if used > lower_bound(lengths, capacity):
            space = capacity - np.bincount(bins, lengths, used)
            loosest = np.argsort(-space, kind="stable")
            freed[loosest[: 1 + int(np.searchsorted(np.cumsum(space[loosest]), 0.9 * space.sum()))]] = True
        part = int(rows["part"].iloc[0])
        return rows[columns].assign(sequence_id=(part << 24) + bins, offset=offsets, freed=freed[bins])

    rows = pieces.count()
    done, waiting, before = [], pieces, None
    for number in itertools.count():
        packed = spread(waiting, number, rows).groupBy("part").applyInPandas(place, schema)
        packed = tables.written(packed, folder, f"round{number}")
        used, open_rows, open_bins = packed.agg(
            F.count_if(F.col("offset") == 0),
            F.count_if("freed"),
            F.count_if(F.col("freed") & (F.col("offset") == 0)),
        ).first()
        if before is not None and used >= before[1]:
            done.append(before[0])
            break
        if not open_rows or rows <= PARTITION_SIZE:
            done.append(packed)
            break
        done.append(packed.where("not freed"))
        before = (packed.where("freed"), open_bins)
        waiting, rows = packed.where("freed").select(columns), open_rows
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.drop("freed")
