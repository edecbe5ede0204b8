"""Frequent itemsets and association rules over baskets (MLlib parallel FP-growth)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_basket(columns: list[str]):
    """One basket per row: ``column=value`` items, nulls omitted (may be empty)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c)))
                                     for c in columns]))


def mine(baskets: DataFrame, min_support: float, min_confidence: float,
         items: str = "items", num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets (items sorted, freq) and one-consequent rules of ``baskets``.

    An itemset is frequent when at least ``ceil(min_support * N)`` baskets
    hold it, N counting every basket (empty ones too).  Rules carry
    antecedent (sorted), consequent, confidence and lift.
    """
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(items))
    itemsets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        "confidence", "lift")
    return itemsets, rules
