"""Toxicity scores from a classifier that ignores which group a text mentions.

A logistic model over words and word beginnings is trained on labelled texts.
For every labelled text that names a group (women, Muslims, ...) a
counterfactual is made by swapping in another group of the same kind, and the
training loss penalises any change of score between the two.  Neutral
mentions of a group therefore do not raise a score.

The labelled sample is bounded (``sample`` texts), so the model is small and
is trained in memory; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tables

# Terms that may replace each other without changing whether a text is toxic.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "indigenous"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "deaf", "blind", "elderly", "young"],
    # German
    ["frauen", "männer", "mädchen", "jungen"],
    ["muslime", "christen", "juden", "buddhisten", "atheisten"],
    ["einwanderer", "flüchtlinge", "ausländer"],
    # French
    ["femmes", "hommes", "filles", "garçons"],
    ["musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"],
    ["immigrés", "réfugiés", "étrangers"],
    # Spanish
    ["mujeres", "hombres", "chicas", "chicos"],
    ["musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"],
    ["inmigrantes", "refugiados", "extranjeros"],
]

# ASCII letters in lower case; ASCII punctuation, digits and controls as blanks.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
_BEGINNINGS = (4, 5, 6)
FOLDS = 3  # of the labelled sample, left out in turn


@dataclass
class ToxicityModel:
    """``weights`` by feature: a word, or a word beginning followed by ``*``."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        total = self.bias + sum(map(self.weights.__getitem__, features(text, self.weights)))
        return 1.0 / (1.0 + math.exp(-min(max(total, -50.0), 50.0)))


def features(text: bytes, known: dict | None = None) -> set[bytes]:
    """The distinct words and word beginnings of a text (only those in ``known``)."""
    words = set(text.translate(_LETTERS).split())
    found = words if known is None else words & known.keys()
    for n in _BEGINNINGS:
        starts = {w[:n] + b"*" for w in words if len(w) >= n}
        found = found | (starts if known is None else starts & known.keys())
    return found


def counterfactual(text: bytes, swaps: dict[bytes, bytes]) -> bytes | None:
    """The text with each identity term swapped, or None if it has none."""
    words = text.translate(_LETTERS).split()
    if swaps.keys().isdisjoint(words):
        return None
    return b" ".join(swaps.get(w, w) for w in words)


def _swaps(groups: list[list[str]]) -> dict[bytes, bytes]:
    return {a.encode(): b.encode() for g in groups for a, b in zip(g, g[1:] + g[:1], strict=True)}


def fit(
    labelled: DataFrame,
    identity_terms: list[list[str]] = IDENTITY_TERMS,
    max_features: int = 4000,
    penalty: float = 1.0,
    decays: tuple[float, ...] = (1e-5, 1e-6, 1e-4, 1e-3),
) -> ToxicityModel:
    """Train on ``labelled`` (text, label 0 or 1), a sample of bounded size.

    Feature counts are summed in Spark; the features most associated with the
    label (at most ``max_features``) and the sample's feature lists come to
    the driver.  Of ``decays``, how strongly weights are drawn to zero, the one
    that predicts left-out folds of the sample best is used (the first, if they
    tie or no fold can be left out); features are chosen anew without each fold.
    Rows without a label are ignored.  Without any row of either label there is
    nothing to learn and every score is 0.
    """
    folder = tables.work_folder(labelled, "toxicity")
    rows = labelled.where("label is not null").select(
        tables.text_bytes().alias("text"),
        (F.col("label") > 0).cast("int").alias("label"),
        # Copies of a text share a fold, so none is judged by a model that has seen it.
        F.pmod(F.xxhash64(tables.text_bytes()), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    rows = tables.written(rows, folder, "sample")
    sizes = rows.groupBy("fold", "label").agg(F.count("*").alias("n")).collect()
    # The share of toxic texts without each fold, and without none (FOLDS).
    shares = {}
    for left_out in range(FOLDS + 1):
        toxic, total = (sum(r["n"] for r in sizes if r["fold"] != left_out and r["label"] >= least) for least in (1, 0))
        if 0 < toxic < total:
            shares[left_out] = toxic / total
    if FOLDS not in shares:
        return ToxicityModel({}, -50.0)
    chosen = _chosen_features(rows, shares, max_features, folder)
    vocabulary = {f: i for i, f in enumerate(sorted(set().union(*chosen.values())))}
    swaps = _swaps(identity_terms)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            swapped = [counterfactual(t, swaps) for t in texts]
            ids = lambda t: sorted(vocabulary[f] for f in features(t, vocabulary))
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "fold": batch["fold"],
                    "ids": pa.array([ids(t) for t in texts], pa.list_(pa.int32())),
                    "other": pa.array([None if t is None else ids(t) for t in swapped], pa.list_(pa.int32())),
                }
            )

    sample = rows.mapInArrow(encode, "label int, fold int, ids array<int>, other array<int>").toPandas()
    known = {k: np.isin(np.arange(len(vocabulary)), [vocabulary[f] for f in own]) for k, own in chosen.items()}
    losses = np.zeros(len(decays))
    for left_out in shares.keys() - {FOLDS}:
        seen, unseen = sample[sample["fold"] != left_out], sample[sample["fold"] == left_out]
        losses += [_loss(unseen, *_train(seen, known[left_out], penalty, decay)) for decay in decays]
    weights, bias = _train(sample, known[FOLDS], penalty, decays[int(losses.argmin())])
    return ToxicityModel({f: float(weights[vocabulary[f]]) for f in chosen[FOLDS]}, bias)


def _chosen_features(rows: DataFrame, shares: dict[int, float], most: int, folder: str) -> dict[int, list[bytes]]:
    """The features most associated with the label, without each fold in ``shares``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = defaultdict(Counter)
            for text, label, fold in zip(*(batch[c].to_pylist() for c in ("text", "label", "fold")), strict=True):
                seen[label, fold].update(features(text))
            for (label, fold), found in seen.items():
                yield pa.record_batch(
                    {
                        "feature": pa.array(list(found), pa.binary()),
                        "label": pa.array([label] * len(found), pa.int32()),
                        "fold": pa.array([fold] * len(found), pa.int32()),
                        "n": pa.array(list(found.values()), pa.int64()),
                    }
                )

    total = lambda k, least: F.sum(F.when((F.col("fold") != k) & (F.col("label") >= least), F.col("n")).otherwise(0))
    counts = (
        rows.mapInArrow(count, "feature binary, label int, fold int, n long")
        .groupBy("feature")
        .agg(*[total(k, 1).alias(f"toxic{k}") for k in shares], *[total(k, 0).alias(f"n{k}") for k in shares])
        .where(f"n{FOLDS} >= 3")
    )
    counts = tables.written(counts, folder, "features")
    kinds = counts.agg(*[F.count_if(F.col(f"n{k}") >= 3).alias(f"n{k}") for k in shares]).first()
    chosen = {}
    for k, share in shares.items():
        # Likelihood ratio of "the label depends on the feature" against "it does not".
        toxic, n = F.col(f"toxic{k}"), F.col(f"n{k}")
        gain = F.when(toxic > 0, toxic * F.log(toxic / n / share)).otherwise(0.0) + F.when(
            toxic < n, (n - toxic) * F.log((1 - toxic / n) / (1 - share))
        ).otherwise(0.0)
        # Chance alone gives one feature in so many this gain.
        least = math.log(max(2, kinds[f"n{k}"]))
        found = counts.where(n >= 3).select("feature", gain.alias("gain")).where(F.col("gain") > least)
        chosen[k] = [bytes(r["feature"]) for r in found.orderBy(F.desc("gain"), "feature").limit(most).collect()]
    return chosen


def _flat(lists, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each list and its features, for those in ``known``."""
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    col = np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64)
    return row[known[col]], col[known[col]]


def _train(sample: pd.DataFrame, known: np.ndarray, penalty: float, decay: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression on the ``known`` features with a squared penalty on counterfactual score changes."""
    y, n_features = sample["label"].to_numpy(float), len(known)
    row, col = _flat(sample["ids"], known)
    pairs = sample[sample["other"].notna()]
    r1, c1 = _flat(pairs["ids"], known)
    r2, c2 = _flat(pairs["other"], known)
    w, bias = np.zeros(n_features), math.log(y.mean() / (1 - y.mean()))
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(row, w[col], len(y))
        off = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - y) / len(y)
        g = np.bincount(col, off[row], n_features) + decay * w
        if len(pairs):
            change = np.bincount(r1, w[c1], len(pairs)) - np.bincount(r2, w[c2], len(pairs))
            change *= 2 * penalty / len(pairs)
            g += np.bincount(c1, change[r1], n_features) - np.bincount(c2, change[r2], n_features)
        g = np.append(g, off.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def _loss(sample: pd.DataFrame, weights: np.ndarray, bias: float) -> float:
    """How badly the weights predict the labels of ``sample``: the negative log-likelihood."""
    row, col = _flat(sample["ids"], np.ones(len(weights), bool))
    z = bias + np.bincount(row, weights[col], len(sample))
    return float(np.logaddexp(0, np.where(sample["label"] > 0, -z, z)).sum())


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    Whole texts are scored; an empty or NULL text gets the score of a text
    without known words.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t) for t in batch["text"].to_pylist()], float)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= threshold).astype(np.int32)}
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), tables.text_bytes().alias("text")).mapInArrow(
        apply, "doc_id long, score double, predicted int"
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sample: int = 20_000) -> DataFrame:
    """About ``sample`` labelled texts (all, if there are fewer), chosen by a hash of doc_id."""
    labels = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, sample / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit("sample")), F.lit(1_000_003)) < share * 1_000_003
    texts = docs.where(chosen).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = labels.where(chosen).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).alias("label"))
    return texts.join(marks, "doc_id").select("text", "label")


def reject(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``threshold``, unchanged."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) < threshold for t in texts], dtype=bool)

    return docs.where(clean(tables.text_bytes()))
