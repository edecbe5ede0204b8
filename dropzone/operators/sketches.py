"""Small-memory summaries that merge across tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, support: float = 0.001) -> DataFrame:
    """Items holding at least ``support`` of all rows, with their estimated counts.

    Spark's frequent-items sketch tracks ``16 / support`` items per task, which
    keeps every estimate within ``support / 8`` of all rows of the truth.  So
    every item with ``support`` of the rows is reported, and none with half of
    that.  Null items are not counted.
    """
    tracked = math.ceil(16 / support)
    items = df.where(F.col(col).isNotNull()).select(F.col(col).alias("item"))
    found = items.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(item, {math.ceil(2 / support)}, {tracked})").alias("top"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (support * 7 / 8))
            .select(F.col("item").alias(col), F.col("count").cast("long").alias("estimate")))
