"""Corpus operators against brute force on small made-up tables with odd rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    exact_dedup,
    jaccard_join,
    mixing,
    neighbours,
    packing,
    secrets,
    sharding,
    substring_dedup,
    suffix_tree,
    tables,
    toxicity,
)
from starmart.llm.fuse_filter import FuseFilter
from starmart.operators.components import _to_smallest

SCHEMA = "doc_id long, text string, source string, id string, size int, n int"


def made_up_texts():
    """Invented texts: random words, copies, near copies, shared passages, NULL, empty and blank ones."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(70), text(120)
    texts = [text(rng.randint(1, 90)) for _ in range(30)]
    texts += [f"{text(10)} {passage} {text(12)}" for _ in range(6)]
    texts += [base, base.replace(" ", "\n\t "), base + " more", base.upper(), text(3000)]
    return [None, "", "  \n", "one", "one two", "É ß ñ", *texts, texts[0], texts[1]]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own must not disturb them.
    rows = [(i * 3, t, [None, "a", "b"][i % 3], "x", i, None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", "a", None, None, 1)], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


OPERATORS = {
    "exact": exact_dedup.deduplicate,
    "passages": substring_dedup.remove_repeats,
    "similar": jaccard_join.link,
    "mix": mixing.mix_sources,
    "shards": sharding.shard,
    "scores": lambda d: suffix_tree.score(d, F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_fuse_filter_knows_its_keys_and_few_others():
    keys = np.random.default_rng(1).integers(0, 2**63, 40_000).astype(np.uint64)
    for size in (0, 1, 2, 10, 20_000):
        made = FuseFilter.build(keys[:size])
        assert made.contains(keys[:size]).all()
    assert made.contains(keys[20_000:]).mean() < 0.01


def test_exact_duplicates(docs):
    texts = texts_of(docs)
    normal = {d: re.sub(r"[ \t-\r]+", " ", t) for d, t in texts.items()}
    found = rows(exact_dedup.deduplicate(docs, batches=3))
    assert found.keys() == texts.keys()
    for d, t in normal.items():
        group = sorted((e for e in normal if normal[e] == t), key=lambda e: (e is None, e))
        expected = (group[0], len(group), d == group[0], hashlib.sha256(t.encode()).hexdigest())
        assert tuple(found[d][c] for c in ("keep_id", "group_size", "kept", "text_sha256")) == expected


def test_repeated_passages(docs):
    words = {d: t.encode().split() for d, t in texts_of(docs).items()}
    first = {}
    for d in sorted(words, key=lambda d: (d is None, d)):
        for i in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][i : i + 50]), d)
    found = rows(substring_dedup.remove_repeats(docs))
    for d, own in words.items():
        gone = {k for i in range(len(own) - 49) if first[tuple(own[i : i + 50])] != d for k in range(i, i + 50)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (found[d].n_words, found[d].n_removed, found[d].text) == (len(own), len(gone), kept)
    assert sum(r.n_removed for r in found.values()) > 300


def test_similar_texts(docs):
    sets = {}
    for d, t in texts_of(docs).items():
        w = t.encode().lower().split()
        sets[d] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {d: {d} for d in sets}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for d in group[a]:
                    group[d] = group[a]
    found = rows(jaccard_join.link(docs, length=3, percent=90))
    for d, s in sets.items():
        assert found[d].n_shingles == len(s)
        assert found[d].component_id == min(group[d], key=lambda e: (e is None, e))


def test_similar_texts_without_or_with_repeated_ids(spark):
    # Invented texts: two near copies of each of 12 bases, nearly all under two ids.
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(5000)}" for _ in range(80)] for _ in range(12)]
    texts = [(k, " ".join([*b, end])) for k, b in enumerate(bases) for end in ("x", "y")]
    ids = [k if end else (None if k % 2 else 50) for k in range(12) for end in (0, 1)]
    table = spark.createDataFrame([(i, t) for i, (_, t) in zip(ids, texts, strict=True)], "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in jaccard_join.link(table, length=3, percent=90).collect()]
    expected = []
    for k in range(12):
        own = [None if k % 2 else 50, k]
        expected += [(i, k) for i in own]
    order = lambda pair: (pair[0] is None, pair[0] or 0, pair[1] is None, pair[1] or 0)
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_similarity_join_sends_no_growing_table_whole_to_every_machine(spark, tmp_path):
    # Invented texts, whose files are small enough for Spark to broadcast them.
    texts = tables.written(spark.range(50).select("id", F.lit(b"one two three").alias("text")), str(tmp_path), "texts")
    pairs = tables.written(spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")), str(tmp_path), "pairs")
    found = jaccard_join._verified(pairs, texts, 2, 90)
    assert found.count() == 49
    for joined in (found, _to_smallest(pairs.toDF("u", "v"), True)):
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_mix_meets_targets_and_repeats(docs):
    found = mixing.mix_sources(docs, weights=(5, 1), block_words=8)
    again = rows(mixing.mix_sources(docs, weights=(5, 1), block_words=8))
    result = rows(found)
    assert result == again
    assert all(r.taken <= 3 * r["size"] for r in result.values())
    for r in found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 24


def test_each_shard_of_a_mix_takes_the_blocks_drawn_for_it(docs, monkeypatch):
    def shards(mix):
        taken = mix.blocks.collect()
        assert len({(r.shard, r.source, r.slot, r.position, r.start) for r in taken}) == len(taken)
        slots = {}
        for r in taken:
            slots.setdefault((r.shard, r.source), set()).add(r.slot)
        return {key: len(own) for key, own in slots.items()}

    drawn = []
    monkeypatch.setattr(mixing, "draw", lambda *a, draw=mixing.draw: drawn.append(draw(*a)) or drawn[-1])
    first, other = (shards(mixing.mix_blocks(docs, block_words=8, shards=4, seed=seed)) for seed in (1, 2))
    for found, counts in zip((first, other), drawn, strict=True):
        assert found == {(k, s): n for k, row in enumerate(counts) for s, n in enumerate(row) if n}
    assert first != other


def test_filters_of_snapshots_decide_what_is_a_copy(docs, monkeypatch):
    whole = rows(exact_dedup.deduplicate(docs))
    monkeypatch.setattr(exact_dedup, "screen", lambda groups, snapshot: groups.select("digest", "first_id").limit(0))
    assert sum(r.kept for r in rows(exact_dedup.deduplicate(docs)).values()) > sum(r.kept for r in whole.values())


def test_tokens_of_words_are_those_of_the_whole_text(spark):
    import zlib

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*made_up_texts(), "Don't stop, e.g. at 3.14!", "A.B,c d. e,\nf", "<|endoftext|> X", "ÀÉ ﬁ 漢字 x\u200by"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.piece): r for r in packing.tokenised(table, file, capacity=1000).collect()}
    tokenizer = Tokenizer.from_file(file)
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 1000)):
            own = np.array(ids[start : start + 1000], "<u4")
            r = found.pop((k, piece))
            assert (r.start, r.length, r.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
    assert not found


def test_new_words_are_encoded_a_few_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = packing.WordTokenizer(f.read())
    words = ["".join(chr(97 + n // 26**k % 26) for k in range(4)) for n in range(5000)]
    expected = list(tokenizer.encode([" ".join(words).encode()]))
    tokenizer._ids, inner, sizes = {}, tokenizer._letters, []

    class Counted:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return inner.encode_batch_fast(words, **options)

    tokenizer._letters = Counted()
    assert list(tokenizer.encode([" ".join(words).encode()])) == expected
    assert sum(sizes) == 5000 and max(sizes) <= packing.ENCODED_WORDS


def test_permutation_reaches_every_index_once():
    for size in (1, 2, 3, 100, 1025):
        n = np.full(size, size)
        assert sorted(mixing.permuted(np.arange(size), n, n * 0 + 3)) == list(range(size))


def test_neighbours_agree_with_all_distances(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(400, 16))]
    vectors[7] = vectors[8] = vectors[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [None] * 16)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0, neighbours=5).collect()
    x, hits = np.array(vectors), 0
    for q in range(0, 400, 100):
        distance = np.sqrt(np.square(x - x[q]).sum(axis=1))
        distance[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == distance[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(400), distance))[:5].tolist()))
    assert hits >= 18
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0][:2] == [7, 8]


def test_tally_holds_few_keys_and_loses_no_count(monkeypatch):
    monkeypatch.setattr(suffix_tree, "_CHUNK", 100)
    keys, tally, total = np.random.default_rng(4).integers(0, 1000, 5000).astype(np.uint64), suffix_tree.Tally(), np.zeros(1000, np.int64)
    for some in np.split(keys, 500):
        tally.add(some)
        if tally.full:
            found, counts = tally.take()
            assert len(found) <= 210
            total[found.astype(int)] += counts
    found, counts = tally.take()
    total[found.astype(int)] += counts
    assert len(found) <= 210 and (total == np.bincount(keys.astype(int), minlength=1000)).all()


def test_suffix_tree_scores_are_probabilities(docs):
    found = rows(suffix_tree.score(docs, F.lit(True)))
    assert all(math.isfinite(r.score) and r.score < 0 and r.n_known == r.n_tokens for r in found.values())
    rising = np.linspace(1, 2, 256)
    kept = {b"": rising / rising.sum(), b"a": rising**2 / (rising**2).sum()}
    expected = kept[b""][97] * kept[b"a"][98] * kept[b""][10]
    assert suffix_tree._automaton(kept).score([[b"ab"]])[0] == pytest.approx(math.log10(expected), abs=1e-4)


def test_base_scores_learn_from_training_texts_only(docs):
    words = {d: [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)), "\n"] for d, t in texts_of(docs).items()}
    learned = Counter(w for d, own in words.items() if d is not None and d % 2 for w in own)
    total, room = sum(learned.values()), sum(learned.values()) + 0.1 * (len(learned) + 1)
    found = rows(suffix_tree.score(docs, F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))))
    assert found.keys() == words.keys()
    for d, own in words.items():
        r = found[d]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in learned for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 0.1) / room) for w in own))


def test_packing_is_gapless_and_near_its_bound(spark):
    rng = random.Random(3)
    pieces = [(i, 0, rng.choice([1, 7, 30, 50, 51, 64, 99, 100])) for i in range(500)] + [(1, 0, 50)] * 3
    table = spark.createDataFrame(pieces, "doc_id long, piece int, length long")
    bins = {}
    for r in packing.pack(table, capacity=100).collect():
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, bins.values())) == len(pieces)
    for own in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)])]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 100
    bound = packing.lower_bound(np.array([n for _, _, n in pieces]), 100)
    assert bound <= len(bins) <= bound + 3


def test_toxicity_settings_are_those_that_predict_unseen_texts(spark):
    # Invented insults, made up for the test.
    texts = [(f"{g} sind abschaum {k}", 1) for k in range(30) for g in ("Frauen", "Frauen", "Männer")]
    texts += [(f"{g} lesen buch {k}", 0) for k in range(30) for g in ("Männer", "Männer", "Frauen")]
    table = spark.createDataFrame(texts, "text string, label int")
    chosen, weak, useless = (toxicity.fit(table, decays=d) for d in ((10.0, 1e-5), (1e-5,), (10.0,)))
    assert chosen.bias == pytest.approx(weak.bias, abs=1e-4) and chosen.weights == pytest.approx(weak.weights, abs=1e-4)
    assert abs(useless.weights[b"abschaum"]) < chosen.weights[b"abschaum"] / 2
    assert chosen.score(b"abschaum") > 0.7 > 0.3 > chosen.score(b"buch")
    few = spark.createDataFrame([("vile", 1), ("kind", 0)] * 3, "text string, label int")
    assert toxicity.fit(few).score(b"vile") > 0.5 > toxicity.fit(few).score(b"kind")


def test_shards_are_contiguous_and_balanced(docs):
    found = sorted(sharding.shard(docs, shards=4).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    for k in {r.shard for r in found}:
        assert [r.slot for r in found if r.shard == k] == list(range(sum(r.shard == k for r in found)))
    sizes = [len((t or "").encode()) + 1 for t in texts_of(docs).values()]
    held = [sum(r["size"] for r in found if r.shard == k) for k in range(4)]
    assert sum(held) == sum(sizes) and all(abs(h - sum(sizes) / 4) <= max(sizes) for h in held)


def test_written_shards_hold_every_row_unchanged(docs, tmp_path):
    named = docs.withColumns({"_id": F.lit("a"), "slot": F.col("n"), "text_crc32": F.lit(1)})
    named = named.union(named.where("doc_id = 9"))  # a row loaded twice
    sharding.write_shards(named, f"{tmp_path}/shards", shards=4)
    back = docs.sparkSession.read.parquet(f"{tmp_path}/shards")
    assert Counter(map(tuple, back.select(named.columns).collect())) == Counter(map(tuple, named.collect()))
    last = {k: max(r.doc_id or 0 for r in back.where(F.col("shard") == k).collect()) for k in range(4)}
    assert list(last.values()) == sorted(last.values())


def test_toxicity_ignores_which_group_is_named(spark):
    # Invented sentences; every insult in them names one group more often than the other.
    toxic = [(f"{g} are vile scum {k}", 1) for k in range(40) for g in ("women", "women", "men")]
    clean = [(f"{g} met at the park {k}", 0) for k in range(40) for g in ("men", "men", "women")]
    model = toxicity.fit(spark.createDataFrame([*toxic, *clean, (None, 0), ("", None)], "text string, label int"), penalty=50.0)
    texts = ["women met at the park", "men met at the park", "they are vile scum", "", None]
    found = rows(toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    assert [found[i].predicted for i in range(5)] == [0, 0, 1, 0, 0]
    assert abs(found[0].score - found[1].score) < 0.05


def test_secrets_are_told_from_numbers(spark):
    # Invented keys and numbers, not real credentials.
    rng = random.Random(4)
    key = lambda n, a: "".join(rng.choice(a) for _ in range(n))
    texts = [f"use token = {key(40, '0123456789abcdef')} now" for _ in range(60)] + [f"order {key(16, '0123456789')} sent" for _ in range(60)]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, path string")
    labelled = secrets.findings(table).withColumn("is_secret", (F.col("doc_id") < 60).cast("int"))
    found = secrets.scan(table, secrets.fit(labelled.where("doc_id % 2 = 0")))
    assert {r.doc_id for r in found.where("is_secret").collect()} == set(range(60))


@pytest.mark.parametrize(("label", "expected"), [(None, True), (0, False), (1, True)])
def test_secret_labels_of_one_kind_decide_for_all(spark, label, expected):
    # An invented key, not a real credential.
    table = spark.createDataFrame([(1, "use token = 3f9a6b2c8d1e4f507a6b9c8d2e1f3a4b now", None)], "doc_id long, text string, path string")
    labelled = secrets.findings(table).withColumn("is_secret", F.lit(label).cast("int"))
    assert [r.is_secret for r in secrets.scan(table, secrets.fit(labelled)).collect()] == [expected]
    assert secrets.scan(table.limit(0), secrets.fit(labelled.limit(0))).count() == 0


def test_every_candidate_of_a_word_and_short_assigned_values_are_found(spark):
    # Invented keys and passwords, not real credentials.
    first, second = "123e4567-e89b-12d3-a456-426614174000", "Zm9vYmFyL2Jhei9xdXV4MTIz"
    expected = {
        f'{{"id":"{first}","token":"{second}"}}': [("id", first), ("token", second)],
        f"https://host/?id={first}&api_key=abc&x=1": [("id", first), ("api_key", "abc")],
        f"{first},{second}": [("", first), ("", second)],
        "password = hunter then": [("password", "hunter")],
        "Password: 'hunter' then": [("password", "hunter")],
        '{"secret" :"letters"}': [("secret", "letters")],
        "my-long-name-for-the-1st-token=abc": [("token", "abc")],
        "the key to the token was lost": [],
        'token = "" and password=': [],
    }
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(expected)], "doc_id long, text string, path string")
    found = secrets.findings(table).collect()
    for i, own in enumerate(expected.values()):
        assert sorted((r.prefix.split("-")[-1], r.candidate) for r in found if r.doc_id == i) == sorted(own)


def test_chains_of_near_copies_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    monkeypatch.setattr(jaccard_join, "CHUNK", 50)
    # Invented texts: chains in which each text changes a few words of the one before, around passages that many share.
    rng = random.Random(21)
    word = lambda: f"w{rng.randrange(3000)}"
    shared, texts = [word() for _ in range(30)], []
    for _ in range(14):
        text = [word() for _ in range(rng.choice([20, 60, 150]))]
        if rng.random() < 0.7:
            text[5:5] = shared
        for _ in range(rng.randrange(1, 30)):
            text = list(text)
            for _ in range(rng.randrange(1, 4)):
                text[rng.randrange(len(text))] = word()
            texts.append(text)
    rng.shuffle(texts)
    sets = [{tuple(t[i : i + 2]) for i in range(len(t) - 1)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = rows(jaccard_join.link(table, length=2, percent=80))
    assert [found[i].component_id for i in range(len(texts))] == group
    assert len(texts) > 100 and 10 < len(set(group)) < len(texts) - 40
