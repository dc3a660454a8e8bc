"""Similarity join of texts on their word n-grams, and the groups it links.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Texts with the same set are one class from the start.
Between classes the join goes through these filters, none of which loses a
link:

* Prefix: n-grams are ordered rarest first, and two similar sets share one of
  the first few n-grams of that order.  Only those are joined on.
* Length and position: at a shared n-gram, the positions before it cannot be
  shared, which bounds the intersection from above and the union from below.
* Suffix: each set's n-grams fall in buckets, a few times as many as similar
  sets may differ by, and the buckets with an odd number differ between two
  sets at most where the sets do.

A pair that passes is verified once, on the whole texts.  Groups of near
copies would still give every pair, so verification runs in two steps: first
each candidate against one centre per group, then only the pairs between
classes that are not yet connected, after a suffix filter of more buckets.  The groups are the same as if every pair
had been verified.

The order comes from a count of all n-grams in a fixed number of cells
(``CELLS``), so the table every task needs does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables
from starmart.operators.components import components

CELLS = 1 << 18
# Members of one n-gram's list that are compared in one task.
BLOCK = 4096
# Buckets of the suffix filter: so many for each n-gram that similar sets may differ by, up to a limit.
COARSE, FINE, WIDEST = 3, 8, 8192
# Pairs handed on at a time.
PAIRS = 1_000_000
# Rows whose lists are searched together.
CHUNK = 100_000


def shingles(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words (one run if there are fewer words)."""
    words = tables.word_hashes(text.lower().split())
    return np.unique(tables.run_hashes(words, min(length, len(words)))) if len(words) else words


def _set_hash(grams: np.ndarray) -> bytes:
    return tables.xxhash.xxh3_128_digest(grams.tobytes())


def _parity(grams: np.ndarray, percent: int, buckets: int) -> bytes:
    """One bit per bucket: whether an odd number of ``grams`` fall in it.

    The number of buckets is a power of two, so sets of different size are
    compared by folding the longer bits.  With ``COARSE`` buckets unrelated sets
    differ in more of them than similar sets may; with ``FINE`` ones, sets that
    are a little less similar than asked do too.
    """
    apart = 2 * len(grams) * (100 - percent) // (100 + percent)
    width = min(WIDEST, max(64, 1 << (buckets * apart).bit_length()))
    odd = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(46)).astype(np.int64)


def _count_cells(docs: DataFrame, length: int) -> np.ndarray:
    """How many texts' n-grams fall in each of ``CELLS`` cells, as 16-bit ranks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(total, _cells(shingles(text, length)), 1)
        for block, part in enumerate(total.reshape(-1, 4096)):
            if part.any():
                yield pa.record_batch({"block": pa.array([block], pa.int32()), "n": pa.array([part.tolist()], pa.list_(pa.int64()))})

    parts = docs.select("text").mapInArrow(count, "block int, n array<long>")
    sums = parts.select("block", F.posexplode("n").alias("cell", "n")).groupBy("block", "cell").agg(F.sum("n").alias("n"))
    found = sums.where("n > 0").toArrow()  # at most CELLS rows
    counts = np.zeros(CELLS, np.int64)
    counts[found["block"].to_numpy() * 4096 + found["cell"].to_numpy()] = found["n"].to_numpy()
    return np.minimum(np.log2(counts + 1.0) * 1500, 65535).astype(np.uint16)


def _profile(docs: DataFrame, length: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Per text: id, set size and hash, two sets of parity bits, and its rarest n-grams in order."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            sizes, sets, coarse, fine, firsts = [], [], [], [], []
            for text in batch["text"].to_pylist():
                grams = shingles(text, length)
                n = len(grams)
                first = n - -(-percent * n // 100) + 1 if n else 0
                rarest = grams[np.argsort(order[_cells(grams)], kind="stable")[:first]]
                sizes.append(n)
                sets.append(_set_hash(grams))
                coarse.append(_parity(grams, percent, COARSE))
                fine.append(_parity(grams, percent, FINE))
                firsts.append(rarest.view(np.int64))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n": pa.array(sizes, pa.int64()),
                    "set": pa.array(sets, pa.binary()),
                    "coarse": pa.array(coarse, pa.binary()),
                    "fine": pa.array(fine, pa.binary()),
                    "grams": pa.array(firsts, pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(profile, "id long, n long, set binary, coarse binary, fine binary, grams array<long>")


def _shared_grams(heads: DataFrame) -> DataFrame:
    """The lists of the n-grams that several ``heads`` (id, grams) have: gram, id, at and size."""
    lists = heads.select("id", F.posexplode("grams").alias("at", "gram"))
    # Counted first, by n-gram alone: most have one member, and nothing else of theirs is moved.
    counts = lists.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1")
    return lists.join(tables.growing(counts), "gram")


def _only(docs: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Drop nearly all ``docs`` whose ``key`` no member has, so that few texts are shuffled to join them.

    Keys are compared by a short hash; its distinct values are at most ``CELLS`` rows.
    """
    short = F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("short")
    return docs.withColumn("short", short).join(F.broadcast(members.select(short).distinct()), "short", "left_semi").drop("short")


def _one_text_each(docs: DataFrame, members: DataFrame, length: int) -> DataFrame:
    """A text (class, text) for each of ``members`` (class, set, id), found by its set, as ids may repeat."""

    def add_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_set_hash(shingles(text, length)) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"set": pa.array(sets, pa.binary()), "text": batch["text"]})

    texts = _only(docs, members, "id").select("text").mapInArrow(add_set, "set binary, text binary")
    return _only(texts, members, "set").dropDuplicates(["set"]).join(tables.growing(members), "set").select(F.col("class").alias("id"), "text")


class _Lists:
    """Rows of several lists, to be compared in pairs."""

    def __init__(self, x: dict[str, np.ndarray], percent: int):
        self.n, self.at, self.percent = x["n"], x["at"], percent
        self.width = np.array([len(bits) for bits in x["parity"]], np.int64)
        self.row, self.bits = np.empty(len(self.width), np.int64), {}
        for width in np.unique(self.width):
            own = np.flatnonzero(self.width == width)
            self.row[own] = np.arange(len(own))
            self.bits[width] = np.frombuffer(b"".join(x["parity"][own]), np.uint64).reshape(len(own), width // 8)

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of rows pass the length, position and suffix filters."""
        both = np.minimum(self.n[a] - self.at[a], self.n[b] - self.at[b])
        either = np.maximum(self.n[a] + self.at[b], self.n[b] + self.at[a])
        near = 100 * both >= self.percent * either
        left = np.flatnonzero(near)
        a, b = a[left], b[left]
        total, apart = self.n[a] + self.n[b], self._apart(a, b)
        # |A and B| = (|A| + |B| - apart) / 2 at most, |A or B| = (|A| + |B| + apart) / 2 at least.
        near[left] = 100 * (total - apart) >= self.percent * (total + apart)
        return near

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The least number of n-grams that the sets of each pair do not share."""
        swap = self.width[a] < self.width[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        apart, pairs = np.zeros(len(a), np.int64), self.width[a] * 2 * WIDEST + self.width[b]
        for pair in np.unique(pairs):
            own = np.flatnonzero(pairs == pair)
            wide, narrow = self.bits[self.width[a[own[0]]]], self.bits[self.width[b[own[0]]]]
            folded = np.bitwise_xor.reduce(wide[self.row[a[own]]].reshape(len(own), -1, narrow.shape[1]), axis=1)
            apart[own] = np.bitwise_count(folded ^ narrow[self.row[b[own]]]).sum(axis=1)
        return apart


def _with_centres(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may link, and the n-gram they met in: each member of a list with the first centre it may link to.

    A member that no centre may link to is a centre itself.  Long lists are cut
    into blocks, differently for each n-gram, so groups of near copies still
    hang together.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _whole_groups(batches, ["gram", "block"], CHUNK):
            rows = _Lists(x, percent)
            alive = np.lexsort((x["id"], x["at"], x["group"]))
            first, second = [], []
            while len(alive):
                group = x["group"][alive]
                leads = np.append(True, group[1:] != group[:-1])
                centre, others = alive[leads][np.cumsum(leads) - 1][~leads], alive[~leads]
                near = rows.may_link(centre, others)
                first.append(centre[near])
                second.append(others[near])
                alive = others[~near]
            a, b = np.concatenate(first), np.concatenate(second)
            gram, a, b = x["gram"][a], x["id"][a], x["id"][b]
            yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b), "gram": gram})

    blocks = F.ceil(F.col("size") / BLOCK)
    lists = lists.withColumn("block", F.pmod(F.xxhash64("id", "gram"), blocks))
    keys = ["gram", "block"]
    return lists.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long, gram long")


def _between_components(lists: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of ``lists`` that may link and lie in two components; ``sizes`` has each id's n and parity.

    Most lists that still have two components are a large group and a few other
    members.  Only the others are copied to every block of the group, so the
    rows grow with the lists and not with the square of the group.
    """
    groups = lists.groupBy("gram", "component").agg(F.count("*").alias("members"))
    groups = groups.groupBy("gram").agg(
        F.max_by("component", F.struct("members", "component")).alias("main"),
        F.max("members").alias("inside"),
        (F.sum("members") - F.max("members")).alias("outside"),
    )
    rows = lists.join(tables.growing(groups.where("outside > 0")), "gram")
    of = lambda number: F.ceil(F.col(number) / BLOCK).cast("int")
    mine = lambda number: F.pmod(F.xxhash64("id"), of(number)).cast("int")
    every = lambda number: F.sequence(F.lit(0), of(number) - 1)
    place = lambda low, high, side: F.struct(low.alias("low"), high.alias("high"), side.alias("side"))
    own = mine("outside")
    # Blocks of the others meet each other as (-1 - low, high), and those of the main group as (block, own).
    among = F.transform(
        every("outside"), lambda o: place(-1 - F.least(own, o), F.greatest(own, o), F.when(own == o, 2).when(own < o, 0).otherwise(1))
    )
    with_main = F.transform(every("inside"), lambda b: place(b, own, F.lit(0)))
    main = F.transform(every("outside"), lambda o: place(mine("inside"), o, F.lit(1)))
    places = F.when(F.col("component") == F.col("main"), main).otherwise(F.concat(among, with_main))
    rows = rows.select("gram", "id", "at", "component", F.inline(places)).join(tables.growing(sizes), "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _whole_groups(batches, ["gram", "low", "high"], 1):
            rows, side = _Lists(x, percent), x["side"]
            right = np.flatnonzero(side > 0)
            held: list[tuple[np.ndarray, np.ndarray]] = []
            lefts = np.flatnonzero(side != 1)
            for i in lefts:
                others = right[x["component"][right] != x["component"][i]]
                if side[i] == 2:
                    others = others[others > i]
                others = others[rows.may_link(np.full(len(others), i), others)]
                if len(others):
                    held.append((np.full(len(others), x["id"][i]), x["id"][others]))
                if held and (i == lefts[-1] or sum(len(a) for a, _ in held) >= PAIRS):
                    a, b = (np.concatenate(part) for part in zip(*held, strict=True))
                    held = []
                    yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    keys = ["gram", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least: int) -> Iterator[dict[str, np.ndarray]]:
    """Columns of at least ``least`` rows at a time (the last may be fewer), from sorted batches.

    Rows with equal ``keys`` stay together and have the same ``group`` number;
    single rows are left out.
    """
    held: list[pd.DataFrame] = []

    def grouped(rows: pd.DataFrame) -> Iterator[dict[str, np.ndarray]]:
        columns = {c: rows[c].to_numpy() for c in rows.columns}
        new = np.zeros(len(rows), bool)
        for k in keys:
            new[1:] |= columns[k][1:] != columns[k][:-1]
        group = np.cumsum(new)
        several = np.bincount(group)[group] > 1
        columns, group = {c: v[several] for c, v in columns.items()}, group[several]
        edges = np.flatnonzero(np.diff(group)) + 1
        start = 0
        for end in [*edges.tolist(), len(group)]:
            if end - start >= least or (end == len(group) and end > start):
                yield {c: v[start:end] for c, v in columns.items()} | {"group": group[start:end]}
                start = end

    for batch in batches:
        held.append(batch.to_pandas())
        if sum(map(len, held)) < least or held[-1].empty:
            continue
        rows = pd.concat(held, ignore_index=True)
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = 0 if last.all() else len(rows) - int(np.argmin(last[::-1]))
        if cut:
            yield from grouped(rows.iloc[:cut])
        held = [rows.iloc[cut:]]
    if held:
        yield from grouped(pd.concat(held, ignore_index=True))


def _verified(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The ``pairs`` whose texts reach the threshold, each compared once on its whole sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, known = None, None
        for batch in batches:
            kept = []
            for a, b, left, right in zip(*(batch[c].to_pylist() for c in ("a", "b", "left", "right")), strict=True):
                if a != centre:
                    centre, known = a, shingles(left, length)
                other = shingles(right, length)
                both = len(np.intersect1d(known, other, assume_unique=True))
                kept.append(100 * both >= percent * (len(known) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    return pairs.join(tables.growing(right), "b").join(tables.growing(left), "a").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _texts_of(pairs: DataFrame, classes: DataFrame, docs: DataFrame, length: int, folder: str, name: str) -> DataFrame:
    """A text (id, text) for each class in ``pairs``."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    wanted = tables.written(classes.join(tables.growing(members), "class", "left_semi"), folder, f"{name}-members")
    return tables.written(_one_text_each(docs, wanted, length), folder, f"{name}-texts")


def link(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similarity of at least ``percent`` over runs of ``length`` words.

    ASCII letters are lower-cased.  Returns one row per input row: doc_id,
    n_shingles (size of its set) and component_id, the smallest doc_id it
    reaches by links.  A text without words is linked with nothing, a NULL
    text counts as one.  Other columns are ignored.
    """
    folder = tables.work_folder(docs, "jaccard-join")
    docs = docs.select(tables.id_of().alias("id"), tables.text_bytes().alias("text"))
    profiles = tables.written(_profile(docs, length, percent, _count_cells(docs, length)), folder, "profiles")
    # Texts with the same set are one class.  Ids may repeat or be missing, so classes have numbers of their own.
    first = [F.first(c).alias(c) for c in ("n", "coarse", "fine", "grams")]
    heads = profiles.where("n > 0").groupBy("set").agg(F.min("id").alias("first_id"), *first)
    heads = tables.written(heads.withColumn("id", F.monotonically_increasing_id()), folder, "heads")
    classes = heads.select("set", F.col("first_id").alias("id"), F.col("id").alias("class"))
    sizes = lambda parity: heads.select("id", "n", F.col(parity).alias("parity"))
    lists = tables.written(_shared_grams(heads), folder, "lists")
    met = tables.written(_with_centres(lists.join(tables.growing(sizes("coarse")), "id"), percent), folder, "met")
    pairs = met.select("a", "b").distinct()
    links = tables.written(_verified(pairs, _texts_of(pairs, classes, docs, length, folder, "first"), length, percent), folder, "links")
    joined = components(links)
    # Where no member met a centre, or all members of a block were centres, every pair has been tried.
    grams = met.select("gram").union(lists.where(F.col("size") > BLOCK).select("gram")).distinct()
    open_lists = lists.join(tables.growing(grams), "gram", "left_semi")
    open_lists = open_lists.join(tables.growing(joined.withColumnRenamed("node", "id")), "id", "left")
    open_lists = open_lists.withColumn("component", F.coalesce("component", "id"))
    open_lists = tables.written(open_lists, folder, "open-lists")
    more = _between_components(open_lists, sizes("fine"), percent).join(tables.growing(pairs), ["a", "b"], "left_anti")
    more = tables.written(more, folder, "more")
    if not more.isEmpty():
        found = _verified(more, _texts_of(more, classes, docs, length, folder, "second"), length, percent)
        joined = components(links.union(tables.written(found, folder, "more-links")))
    named = classes.join(tables.growing(joined), F.col("class") == F.col("node"), "left").select(
        "set", "id", F.coalesce("component", "class").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("id").alias("component"))
    named = named.join(tables.growing(smallest), "group").select("set", "component")
    return profiles.join(tables.growing(named), "set", "left").select(
        tables.given_id("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        tables.given_id(F.coalesce("component", "id")).alias("component_id"),
    )
