"""Turn a raw document table into packed training sequences.

``STAGES`` run in order; each takes the documents the one before it kept, and
its result is written as Parquet and read again, so a failure repeats one stage:

1. toxicity: documents that the classifier rejects go.
2. exact duplicates: one document of each group of equal texts stays.
3. near duplicates: one document of each group of similar texts stays.
4. source mix: sources are down- or upweighted to their target shares.
5. packing: the tokens of what is left, packed into sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import session
from starmart.llm import exact_dedup, jaccard_join, mixing, packing, tables, toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7; the classifier learns from ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, "toxic"))
    return toxicity.reject(docs, model)


def keep_first(docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The row with the smallest doc_id of each group of ``docs``.

    ``group`` gets the documents with a row number as their doc_id, since ids
    may repeat or be missing, and returns that number and its group.
    """
    numbered = tables.written(tables.numbered(docs), tables.work_folder(docs, "keep-first"), "rows")
    groups = group(numbered.select(F.col("row").alias("doc_id"), "doc.text")).toDF("row", "group")
    rank = F.struct(tables.id_of("doc.doc_id").alias("id"), F.col("row"))
    first = numbered.select("row", rank.alias("rank")).join(tables.growing(groups), "row").groupBy("group").agg(F.min("rank").alias("rank"))
    return numbered.join(tables.growing(first.select("rank.row")), "row", "left_semi").select("doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose texts differ at most in white space."""
    return keep_first(docs, lambda rows: exact_dedup.deduplicate(rows).select("doc_id", "keep_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by a similarity of 0.8 over five-word runs."""
    return keep_first(docs, lambda rows: jaccard_join.link(rows, length=5, percent=80).select("doc_id", "component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for: left out, once, or up to three times."""
    return mixing.repeat_to_mix(docs, weights=(5, 2, 1))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most 4096 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenised(docs, file, capacity=4096), capacity=4096)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), session.run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.written(stage(spark, docs, sf_dir), folder, f"stage{number}")
    return docs
