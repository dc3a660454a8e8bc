"""Stages of the corpus pipeline on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import mixing


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
def test_one_row_of_each_group_stays_whatever_its_id(spark, stage):
    # Invented texts: a batch loaded twice, copies without an id, and two texts that share an id.
    rng = random.Random(6)
    a, b, c, d = (" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, d)]
    # Columns named like the stages' own stay as they are.
    table = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, row int, _row int")
    kept = stage(spark, table, "").collect()
    assert all((r.row, r._row) == (7, 8) for r in kept)
    kept = [(r.doc_id, r.text) for r in kept]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (2, c), (3, d)], key=str)


def test_mix_meets_the_targets_with_very_long_documents(spark):
    # Invented texts: each source has one document that outweighs all others.
    rows = [(k, " \n".join(f"{s}{k}_{i}" for i in range(3000 if k == 0 else 7)), s, k) for s in "abc" for k in range(20)]
    table = spark.createDataFrame([*rows, (None, None, "a", 1), (4, " ", None, 1)], "doc_id long, text string, source string, size int")
    mixed = corpus_pipeline.mix_to_weights(spark, table, "")
    assert mixed.columns == table.columns
    texts = {(r.doc_id, r.source): r.text for r in table.collect()}
    words, cut = dict.fromkeys("abc", 0), 0
    for r in mixed.collect():
        assert texts[r.doc_id, r.source].startswith(r.text)
        words[r.source] += len(r.text.split())
        cut += r.text != texts[r.doc_id, r.source]
    total = 3 * (3000 + 19 * 7)
    assert all(abs(words[s] - total * w / 8) <= 1 for s, w in zip("abc", (5, 2, 1), strict=True))
    assert cut <= 3


def test_each_shard_of_the_mix_takes_what_it_drew_from_each_source(spark, monkeypatch):
    # Invented texts of ten words each.
    rows = [(k, " ".join(f"{s}{k}_{i}" for i in range(10)), s) for s in "abc" for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = []
    monkeypatch.setattr(mixing, "draw", lambda *a, draw=mixing.draw: drawn.append(draw(*a)) or drawn[-1])
    for seed in (1, 2):
        mixed = mixing.repeat_to_mix(table, block_words=20, shards=4, seed=seed)
        parts = mixed.rdd.getNumPartitions() // 4
        words = [[0] * 3 for _ in range(4)]
        for r in mixed.withColumn("part", F.spark_partition_id()).collect():
            words[r.part // parts]["abc".index(r.source)] += len(r.text.split())
        assert all(abs(w - 20 * n) < 20 for own, counts in zip(words, drawn[-1], strict=True) for w, n in zip(own, counts, strict=True))
    assert (drawn[0] != drawn[1]).any()
