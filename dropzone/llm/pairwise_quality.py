"""A quality classifier learned from preferences between pairs of documents.

Bradley-Terry model: a document with features x beats one with features y with
probability sigmoid(w.(x - y)).  The weights w minimise the logistic loss over
pairs of a good and a bad document; a quantile of the scores becomes the
threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, materialized, text_function
from dropzone.llm.labelled import fold, labelled_sample
from dropzone.llm.wording import repeated_lines, repeated_words, word_hashes
from dropzone.sources.tables import read_table

#: Labelled documents that a model is fitted on, at most.
SAMPLE_SIZE = 20_000
PAIRS_PER_DOCUMENT = 8
RIDGE = 1e-3
#: Groups of bytes whose share of a text is a feature.
BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"#$%&*", b"<>{}[]()", b"=+/\\_~^@",
               b"\"'`:;-", b"\n", b" \t", bytes(range(128, 256)))


def features(text: bytes) -> np.ndarray:
    """Shares of character groups, word lengths, repetition and size of a text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    hashes = word_hashes(words)
    n, size = max(1, len(words)), max(1, len(text))
    shares = [np.sqrt(counts[list(group)].sum() / size) for group in BYTE_GROUPS]
    return np.array([*shares, size / n / 10, np.log1p(len(words)) / 10, len(np.unique(hashes)) / n,
                     repeated_words(hashes) / n, repeated_lines(text) / (counts[10] + 1), float(not words)])


class PairwiseModel:
    """Weights of the features and the score at the threshold."""

    def __init__(self, weights: np.ndarray, threshold: float) -> None:
        self.weights, self.threshold = weights, threshold

    def score(self, text: bytes) -> float:
        """Probability that the text is preferred to a document at the threshold."""
        margin = float(features(text) @ self.weights) - self.threshold
        return float(1 / (1 + np.exp(-np.clip(margin, -700, 700))))


def fit_pairs(rows: np.ndarray, good: np.ndarray, seed: int = 1) -> PairwiseModel:
    """Fit the model to feature rows and whether each is a good document.

    Every document meets ``PAIRS_PER_DOCUMENT`` random documents of the other
    kind.  The threshold is the score quantile at the share of bad documents, so
    that as many are rejected as were marked bad.  If one kind is missing there
    is nothing to prefer: all weights are 0 and every text scores one half.
    """
    if good.all() or not good.any():
        return PairwiseModel(np.zeros(rows.shape[1] if rows.ndim == 2 else len(features(b""))), 0.0)
    random = np.random.default_rng(seed)
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    first = np.concatenate([np.repeat(winners, PAIRS_PER_DOCUMENT), random.choice(winners, len(losers) * PAIRS_PER_DOCUMENT)])
    second = np.concatenate([random.choice(losers, len(winners) * PAIRS_PER_DOCUMENT), np.repeat(losers, PAIRS_PER_DOCUMENT)])
    differences = rows[first] - rows[second]
    weights = np.zeros(rows.shape[1])
    for _ in range(50):  # Newton's method on a convex loss
        chance = 1 / (1 + np.exp(np.clip(differences @ weights, -700, 700)))
        slope = differences.T @ chance / len(first) - RIDGE * weights
        curve = (differences * (chance * (1 - chance))[:, None]).T @ differences / len(first) + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return PairwiseModel(weights, float(np.quantile(rows @ weights, 1 - good.mean())))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_size: int = SAMPLE_SIZE) -> PairwiseModel:
    """Fit the weights on at most ``sample_size`` labelled documents; only their feature rows reach the driver.

    The threshold comes from all labelled documents.
    """
    measure = text_function(lambda text: features(text).tolist(), "array<double>", pa.list_(pa.float64()))
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_size)
    rows = sample.select("id", measure(F.col("text")).alias("features"), "label").orderBy("id", "label").collect()
    model = fit_pairs(np.array([row.features for row in rows]), np.array([row.label == 1 for row in rows]))
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    if model.weights.any() and marked.count() > sample_size:
        weights = model.weights
        margin = text_function(lambda text: float(features(text) @ weights), "double", pa.float64())
        scored = materialized(docs.select(F.col(id_col).alias("id"), margin(F.col(text_col)).alias("margin")).join(marked, "id").select("margin", "label"))
        bad = scored.agg(F.avg(1 - F.col("label"))).first()[0]
        model.threshold = scored.agg(F.percentile_approx("margin", float(bad), 100_000)).first()[0]
    return model


def quality_score(spark: SparkSession, model: PairwiseModel, text: Column) -> Column:
    """Quality of a text from 0 to 1; from 0.5 on it passes.  Null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)
    return text_function(lambda data: shared.value.score(data), "double", pa.float64())(text)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and verdict of every document, learned without the held-out third of the labels."""
    docs, folds, held_out = documents(spark, base), 3, 1
    labels = read_table(spark, base, "labels").where(fold("doc_id", folds) != held_out)
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"),
                         quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
