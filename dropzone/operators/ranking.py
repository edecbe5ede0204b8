"""Positions in a sorted order without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.session import checkpoint_root


def positions(df: DataFrame, group_cols: list[str], order: list[Column], out: str = "position") -> DataFrame:
    """Add the 0-based position of every row within its group in ``order``.

    A plain ``row_number`` window would sort each group in one task.  Here the
    rows are range-partitioned on (group, order) so a large group spreads
    over consecutive partitions; each partition numbers its own rows, and a
    small table of per-partition group sizes (at most partitions x groups
    rows) gives every partition its starting offset.
    """
    checkpoint_root(df.sparkSession)
    # Written once: planned twice, the two uses below could cut the ranges at different rows.
    ranged = df.repartitionByRange(*[F.col(c) for c in group_cols], *order).withColumn(
        "_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local) - 1)
    sizes = ranged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    cond = [numbered[c].eqNullSafe(offsets[c]) for c in group_cols] + [numbered["_pid"] == offsets["_pid"]]
    joined = numbered.join(offsets, cond).select(
        *[numbered[c] for c in df.columns], (F.col("_offset") + F.col("_local")).alias(out))
    return joined


def with_mean_rank(counts: DataFrame, group: list[str], value: str, count: str, out: str) -> DataFrame:
    """Add the rank of ``value`` within its group, where equal values share the mean of their ranks.

    A row stands for ``count`` equal ones.  Values, not negative, are first put into
    narrow ranges of about a thousandth of their size, so that no task sorts a whole
    group; the rows in lower ranges are added to the rank within the range.
    """
    ranged = counts.withColumn("_range", F.floor(F.log1p(value) * 1024))
    sizes = ranged.groupBy(*group, "_range").agg(F.sum(count).alias("_size"))
    running = F.sum("_size").over(Window.partitionBy(*group).orderBy("_range"))
    lower = sizes.select(*group, "_range", (running - F.col("_size")).alias("_lower"))
    upto = F.sum(count).over(Window.partitionBy(*group, "_range").orderBy(value))
    equal = F.sum(count).over(Window.partitionBy(*group, "_range", value))
    return ranged.join(lower, [*group, "_range"]).withColumn(
        out, F.col("_lower") + upto - (equal - 1) / 2).drop("_range", "_lower")
