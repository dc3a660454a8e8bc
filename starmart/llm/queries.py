"""The corpus operators over the tables of a folder, with production parameters.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``embeddings`` and ``benchmark`` as Parquet, reads the whole table and returns
one row per document (per piece, per query and neighbour where stated).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    exact_dedup,
    jaccard_join,
    mixing,
    neighbours,
    packing,
    ranked_search,
    sharding,
    substring_dedup,
    suffix_tree,
    toxicity,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(of: int):
    """A fixed fold of the documents, by the checksum of doc_id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document each one repeats up to white space, and which one of a group stays."""
    return exact_dedup.deduplicate(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 50 or more words that stand in an earlier one."""
    return substring_dedup.remove_repeats(_documents(spark, folder), window=50).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 over three-word runs."""
    return jaccard_join.link(_documents(spark, folder), length=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix with source weights 5, 2, 1 takes."""
    return mixing.mix_sources(_documents(spark, folder), weights=(5, 2, 1))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0, neighbours=10)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a model trained on nine tenths of them."""
    docs = _documents(spark, folder)
    scored = suffix_tree.score(docs, training=_fold(10) != 0)
    return scored.withColumn("held_out", _fold(10) == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' tokens packed into sequences of at most 4096, one row per piece."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenised(_documents(spark, folder), file, capacity=4096), capacity=4096)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 16 contiguous shards of nearly equal bytes."""
    placed = sharding.shard(_documents(spark, folder), shards=16)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score per document, learned from two of three folds of the labelled ones."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs.where(_fold(3) != 1), labels.where(_fold(3) != 1), "toxic"))
    return toxicity.score(docs, model).withColumn("held_out", _fold(3) == 1)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find items that leaked into the corpus."""
    return ranked_search.search(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), top=50)
