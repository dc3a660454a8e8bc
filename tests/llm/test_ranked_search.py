"""Ranked search against scores computed for every document one by one."""

import math
import random
import re
from collections import Counter

from starmart.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(texts, query):
    """Score of each text for a set of terms, straight from the formula."""
    counts = [Counter(words_of(t)) for t in texts]
    documents, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in c for c in counts) + 1))) for t in query}
    scores = []
    for c in counts:
        m = 50 + 50 * c.total() * documents // total
        scores.append(sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in query if t in c))
    return scores


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "STEP", 4)
    # Invented texts: common and rare words, copies with equal scores, odd characters, NULL and empty ones.
    rng = random.Random(12)
    words = ["the", "The", "of", *(f"w{int(rng.paretovariate(0.5)) % 900}" for _ in range(500)), "Ünï", "ünï", "x_y", "a-b", "É\x7f\x80z"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))) for _ in range(400)]
    texts += [texts[0]] * 30 + [None, "", " ,;", "the " * 5000]
    docs = [(None if i == 7 else i, t, i, "z") for i, t in enumerate(texts)]
    queries = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([1, 3, 12, 60])]
    queries += [(8, texts[0]), (9, None), (10, "unknown"), (None, "the of"), (11, "the"), (11, "Ünï"), (11, "the")]
    found = ranked_search.search(
        spark.createDataFrame(docs, "doc_id long, text string, n int, id string").repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"),
        top=20,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    found = found.collect()
    for item in {k for k, _ in queries}:
        query = set().union(*(words_of(t) for k, t in queries if k == item))
        ranked = sorted((-s, d[0] is None, d[0]) for s, d in zip(all_scores(texts, query), docs, strict=True) if s)[:20]
        own = sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item)
        assert own == [(k, d, -s) for k, (s, _, d) in enumerate(ranked, 1)]


def test_queries_in_several_batches_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red fox"), (2, "red red dog"), (3, "cat")], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "red"), ("b", "cat fox")], "item_id string, text string")
    whole = ranked_search.search(docs, queries).collect()
    monkeypatch.setattr(ranked_search, "BATCH_BYTES", 1)
    key = lambda r: (r.item_id, r["rank"])
    assert sorted(ranked_search.search(docs, queries).collect(), key=key) == sorted(whole, key=key)
    assert [(r.item_id, r.doc_id) for r in sorted(whole, key=key)] == [("a", 2), ("a", 1), ("b", 3), ("b", 1)]
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
