"""Toxic texts by logistic regression on hashed words, word pairs and skip pairs.

FTRL-proximal learning: every weight has its own learning rate, and the L1 term
keeps all weights at zero that the labels do not clearly support, so the fitted
model is a short list of (feature, weight).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents, text_function
from dropzone.llm.labelled import fold, labelled_sample
from dropzone.llm.wording import word_hashes
from dropzone.sources.tables import read_table

#: Labelled documents that a model is fitted on, at most.
SAMPLE_SIZE = 20_000
FEATURES = 1 << 20
PASSES = 3
RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 6.0, 1.0
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: bytes) -> np.ndarray:
    """Hashed features of a text in order of appearance: words, pairs of neighbours, pairs with one word between."""
    words = word_hashes(WORD.findall(text.lower()))
    every = np.concatenate([words, words[:-1] * _PAIR + words[1:], words[:-2] * _SKIP + words[2:]])
    return (every * _PAIR >> np.uint64(44)).astype(np.uint32)


class SparseModel:
    """The weights that are not zero, and the intercept."""

    def __init__(self, index: np.ndarray, weights: np.ndarray, intercept: float) -> None:
        self.index, self.weights, self.intercept = index, weights, intercept

    def __getstate__(self) -> dict:
        return {"index": self.index, "weights": self.weights, "intercept": self.intercept}

    @cached_property
    def table(self) -> np.ndarray:
        table = np.zeros(FEATURES, np.float32)
        table[self.index] = self.weights
        return table

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic; a feature counts once however often it occurs."""
        found = features(text)
        margin = self.intercept + float(self.table[np.unique(found[self.table[found] != 0])].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -700, 700))))


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> SparseModel:
    """Fit a model to (distinct features, label) examples, one at a time.

    Without examples the model has no weights and gives every text one half.
    """
    pulls, squares = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    penalty = np.full(FEATURES + 1, L1)
    penalty[FEATURES] = 0  # the intercept

    def weights(at: np.ndarray) -> np.ndarray:
        pull = pulls[at]
        shrunk = np.sign(pull) * np.maximum(0, np.abs(pull) - penalty[at])
        return -shrunk / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    for _ in range(passes):
        for found, label in examples:
            at = np.append(found, FEATURES)
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            pulls[at] += slope - (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / RATE * now
            squares[at] += slope * slope
    final = weights(np.arange(FEATURES + 1))
    index = np.flatnonzero(final[:FEATURES])
    return SparseModel(index.astype(np.uint32), final[index].astype(np.float32), float(final[FEATURES]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_size: int = SAMPLE_SIZE) -> SparseModel:
    """Fit the model in one task on at most ``sample_size`` labelled documents, whose features are made in parallel."""
    hashed = text_function(lambda text: np.unique(features(text)).tobytes(), "binary", pa.binary())
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_size)
    rows = sample.select(F.xxhash64("id").alias("turn"), hashed(F.col("text")).alias("features"), F.col("label").cast("int"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.frombuffer(found, np.uint32), label) for batch in batches
                    for found, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        model = ftrl(examples)
        yield pa.RecordBatch.from_pydict({"index": [model.index.tobytes()], "weights": [model.weights.tobytes()], "intercept": [model.intercept]})

    fitted = (rows.repartition(1).sortWithinPartitions("turn", "label")
              .mapInArrow(train, "index binary, weights binary, intercept double").first())
    if fitted is None:  # no labels, so no task ran
        return ftrl([])
    return SparseModel(np.frombuffer(fitted["index"], np.uint32), np.frombuffer(fitted["weights"], np.float32), fitted["intercept"])


def toxicity_score(spark: SparkSession, model: SparseModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic.  Null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)
    return text_function(lambda data: shared.value.score(data), "double", pa.float64())(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and verdict of every document, learned without the held-out fifth of the labels."""
    docs, folds, held_out = documents(spark, base), 5, 0
    labels = read_table(spark, base, "labels").where(fold("doc_id", folds) != held_out)
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"),
                         toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
