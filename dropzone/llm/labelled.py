"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold from 0 to ``folds`` - 1, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, size: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``size`` labelled documents, chosen by a hash of their id.

    Labels of documents that are not in the table are left out first.  The chosen
    ones are broadcast, so texts are scanned but not shuffled.
    """
    present = docs.select(F.col(id_col).alias("present"))
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("labelled"), F.col(label_col).alias("label"))
              .join(present, F.col("labelled") == F.col("present"), "left_semi")
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(size))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("id", "text", "label"))
