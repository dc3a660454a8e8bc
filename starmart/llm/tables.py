"""Shared helpers: written intermediate tables, row identities, words and hashes.

Rows without an id count as one id larger than any other (``NO_ID`` inside an
operator, NULL again in its result), so no join or ordering loses them.  A
NULL text counts as empty.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import session

NO_ID = 2**63 - 1
SPACE = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared ``folder`` and read it back.

    Cuts the lineage: a lost executor costs at most the tasks after this table.
    """
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def growing(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the corpus, so that a join sorts it instead of sending it whole to every machine.

    Spark judges a table by the size of its files, and compressed hashes and
    texts are several times larger in memory.
    """
    return df.hint("merge")


def work_folder(df: DataFrame, job: str) -> str:
    """A fresh folder for one run under the folder all executors share."""
    return session.run_dir(df.sparkSession, job)


def numbered(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as a struct ``doc`` with a number ``row``, so that no column's name can clash.

    The numbers are settled once the result is written.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))


def id_of(name: str = "doc_id") -> Column:
    """The row id as a long, with ``NO_ID`` for NULL."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def given_id(column: Column | str) -> Column:
    """Turn ``NO_ID`` back into NULL."""
    return F.nullif(F.col(column) if isinstance(column, str) else column, F.lit(NO_ID))


def text_bytes(name: str = "text") -> Column:
    """The text's UTF-8 bytes, empty for NULL."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words."""
    if len(hashes) < length:
        return hashes[:0]
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - length + 1 + k]
    return mix(total)
