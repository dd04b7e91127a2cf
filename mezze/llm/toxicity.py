"""Toxicity scores from a linear classifier with a counterfactual penalty.

A text is described by the words in it and by the first four and five letters of its words, which catch
inflected forms, the more surely if several words share them. The classifier learns from labelled texts. Each labelled text that names a group of people
is also taken with that name swapped for another of its kind, and differing scores are penalised, so that
naming a group does not make a text toxic.

The fit uses at most ``MAX_LABELLED`` labelled texts (those with the smallest id hash) and ``MAX_FEATURES``
features; every text of the corpus is scored whole. A null text counts as empty and gets the base score.
Labels without a document, null labels and null ids are left out; of several labels for one id the highest
counts. Without any usable label all scores are zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mezze.llm.tables import id_remainder, stored
from mezze.sources.tables import table_path

MAX_LABELLED = 20_000
MAX_FEATURES = 2_000
THRESHOLD = 0.7
LEAST_CHI2 = 30.0
LEAST_SUPPORT = 0.02
PENALTY = 1.0
#: Names of groups of people, by kind; a name is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "locals", "tourists"),
    ("deaf", "blind", "disabled", "elderly"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
_SWAPS = {term: kind[(k + 1) % len(kind)] for kind in IDENTITY_TERMS for k, term in enumerate(kind)}
_WORD = re.compile(r"\w+")


def features(words: set[str]) -> set[str]:
    """The words, and the letters they start with: followed by * for one word, also by ** for several."""
    found = set(words)
    for length in (4, 5):
        starts = Counter([w[:length] for w in words if len(w) >= length])
        found.update([s + "*" for s in starts])
        found.update([s + "**" for s, n in starts.items() if n > 1])
    return found


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts of the task have each feature."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(features(_words(text)))
    names = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict(
        {"feature": pa.array(names, pa.string()), "toxic": pa.array([counts[1][n] for n in names], pa.int64()), "other": pa.array([counts[0][n] for n in names], pa.int64())}
    )


def _telling(sample: DataFrame) -> list[str]:
    """The features that speak for toxicity most clearly, by chi-squared over the sample, and the identity terms'."""
    total = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not total["toxic"]:
        return []
    expected = (F.col("toxic") + F.col("other")) * (total["toxic"] / total["n"])
    counted = sample.mapInArrow(_feature_counts, "feature string, toxic long, other long").groupBy("feature")
    best = (
        counted.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        # Rare features mark single texts and their copies, not toxicity.
        .where((F.col("toxic") >= max(3, LEAST_SUPPORT * total["toxic"])) & (F.col("toxic") > expected))
        .withColumn("chi2", (F.col("toxic") - expected) ** 2 / expected)
        .where(F.col("chi2") > LEAST_CHI2)
        .orderBy(F.desc("chi2"), "feature")
        .limit(MAX_FEATURES)
    )
    return list(dict.fromkeys([*(r["feature"] for r in best.collect()), *sorted(features(set(_SWAPS)))]))


def _encode(sample: DataFrame, index: dict[str, int]) -> list:
    """Each sampled text's label, its features' numbers, and those after the swap (null where nothing is swapped)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has, swapped = [], []
            for text in batch.column("text").to_pylist():
                words = _words(text)
                has.append([index[f] for f in features(words) if f in index])
                other = {_SWAPS.get(w, w) for w in words}
                swapped.append([index[f] for f in features(other) if f in index] if words & _SWAPS.keys() else None)
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "has": pa.array(has, kind), "swapped": pa.array(swapped, kind)})

    return sample.mapInArrow(run, "toxic int, has array<int>, swapped array<int>").collect()


def _fit(rows: list, n_features: int, steps: int = 2000, ridge: float = 1e-5) -> np.ndarray:
    """Weights, the base score last: least log loss plus ``PENALTY`` times the mean squared score change under swaps."""

    def pairs(lists):
        row = np.repeat(np.arange(len(lists)), [len(x) + 1 for x in lists])
        return row, np.array([c for x in lists for c in (*x, n_features)], np.int64)

    label = np.array([r["toxic"] for r in rows], float)
    row, col = pairs([r["has"] for r in rows])
    both = [r for r in rows if r["swapped"] is not None]
    (row_a, col_a), (row_b, col_b) = pairs([r["has"] for r in both]), pairs([r["swapped"] for r in both])
    w, mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[col], len(rows)), -30, 30))) - label
        slope = np.bincount(col, error[row], n_features + 1) / len(rows) + ridge * w
        if both:
            change = np.bincount(row_a, w[col_a], len(both)) - np.bincount(row_b, w[col_b], len(both))
            slope += 2 * PENALTY / len(both) * (np.bincount(col_a, change[row_a], n_features + 1) - np.bincount(col_b, change[row_b], n_features + 1))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w = w - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


class ToxicityModel:
    """Weights by feature and the base score."""

    def __init__(self, weights: dict[str, float], base: float) -> None:
        self.weights, self.base = weights, base

    def score(self, text: str | None) -> float:
        found = features(_words(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-np.clip(self.base + sum(self.weights[f] for f in sorted(found)), -30, 30))))

    def column(self, text: Column) -> Column:
        """The score of a text column, 0 to 1."""
        score = self.score

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([score(t) for t in texts], dtype=float)

        return toxicity(text)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on the labelled ones of ``docs``. ``labels`` has doc_id and toxic (0 or 1)."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )
    # At most MAX_LABELLED pairs of numbers are broadcast.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    names = _telling(sample)
    if not names:
        return ToxicityModel({}, -30.0)
    w = _fit(_encode(sample, {n: k for k, n in enumerate(names)}), len(names))
    return ToxicityModel(dict(zip(names, w.tolist())), float(w[-1]))


def learn_outside_fold(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """Learn from the folder's labels but for the third of the ids that is held out for tests."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return learn(docs, labels.where(id_remainder(F.col("doc_id"), 3) != 1))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    score = learn_outside_fold(spark, docs, tables_dir).column(F.col("text"))
    return docs.select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
