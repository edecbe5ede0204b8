"""Runs of events close in time (kill streaks), robust to hot groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def longest_streaks(df: DataFrame, keys: list[str], time_col: str, max_gap: float,
                    bucket_s: float = 600.0) -> DataFrame:
    """Per key: event count, longest run with gaps of at most ``max_gap``, and when it started.

    A run is a maximal sequence of events each at most ``max_gap`` after the
    previous one.  The computation never needs all events of a key in one task:

    1. events at the same instant are counted together (a partial aggregation,
       so a key with millions of rows at one instant costs one row per task);
    2. runs are found inside time buckets of ``bucket_s`` seconds with ``lag``
       over each (key, bucket) -- a window partition holds at most the distinct
       instants of one bucket;
    3. runs of neighbouring buckets are joined where the gap between them is
       at most ``max_gap``, with a window over each key's runs, which are at
       least ``max_gap`` apart and so number at most span / ``max_gap`` + 1.

    Ties between equally long runs go to the earliest start.
    """
    if bucket_s < max_gap:
        raise ValueError("bucket_s must be at least max_gap")
    t = F.col(time_col)
    instants = df.groupBy(*keys, t.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    instants = instants.withColumn("_b", F.floor(F.col("_t") / bucket_s))

    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    prev = F.lag("_t").over(in_bucket)
    flagged = instants.withColumn("_new", F.when(prev.isNull() | ((F.col("_t") - prev) > max_gap), 1).otherwise(0))
    flagged = flagged.withColumn("_run", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = flagged.groupBy(*keys, "_b", "_run").agg(
        F.sum("_n").alias("_len"), F.min("_t").alias("_start"), F.max("_t").alias("_end"))

    by_key = Window.partitionBy(*keys).orderBy("_start")
    prev_end = F.lag("_end").over(by_key)
    joined = pieces.withColumn("_new", F.when(prev_end.isNull() | ((F.col("_start") - prev_end) > max_gap), 1)
                               .otherwise(0))
    joined = joined.withColumn("_run", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    runs = joined.groupBy(*keys, "_run").agg(F.sum("_len").alias("_len"), F.min("_start").alias("_start"))

    best = runs.groupBy(*keys).agg(
        F.sum("_len").alias("kills"),
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_b"))
    return best.select(*keys, F.col("kills").cast("long").alias("kills"),
                       (-F.col("_b.neg_len")).cast("long").alias("longest_streak"),
                       F.col("_b.start").alias("streak_start_s"))
