"""Counting operators: keyed counts, shares and heat grids.

Counts are ``groupBy().count()``: a partial count per task before the
shuffle, so even a key holding a third of all rows costs one partial row per
task, and the shuffle carries at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[Column | str], count_name: str = "n") -> DataFrame:
    """Rows per key combination; only keys that occur are emitted."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def with_share(counts: DataFrame, count_col: str, share_col: str = "share",
               within: list[str] | None = None) -> DataFrame:
    """Add ``count / total`` where the total is over all rows or per ``within`` group.

    The totals are computed by a second small aggregation over the already
    aggregated counts and joined back, so no window funnels all rows into a
    single task.  Both branches read the same shuffle output: adaptive
    execution reuses the exchange, so the counts are computed once.
    """
    if within:
        totals = counts.groupBy(*within).agg(F.sum(count_col).alias("_total"))
        totals = totals.select(*[F.col(c).alias(f"_w_{c}") for c in within], "_total")
        cond = [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in within]
        joined = counts.join(totals, on=cond, how="inner").drop(*[f"_w_{c}" for c in within])
    else:
        # The grand total is one row; joining it on a constant key is a
        # broadcast hash join with no shuffle of the counts.
        total = counts.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
        joined = (counts.withColumn("_one", F.lit(1))
                  .join(F.broadcast(total), on="_one", how="inner").drop("_one"))
    return joined.withColumn(share_col, F.col(count_col) / F.col("_total")).drop("_total")


def grid_rows(counts: DataFrame, bin_col: str, count_col: str, n: int = 8,
              group_cols: list[str] | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Lay area counts out as heat-grid lines ``grid_row, c0 .. c{n-1}``.

    Area k lies in line (k-1) div n and column (k-1) mod n, so areas 1..n are
    the bottom line.  Every line 0..n-1 appears (zeros where no deaths), for
    each group in ``groups`` when grouped.
    """
    group_cols = group_cols or []
    cells = (counts.where(F.col(bin_col).between(1, n * n))
             .select(*group_cols,
                     F.floor((F.col(bin_col) - 1) / n).cast("int").alias("grid_row"),
                     ((F.col(bin_col) - 1) % n).cast("int").alias("grid_col"),
                     F.col(count_col).cast("long").alias("_n")))
    pivoted = cells.groupBy(*group_cols, "grid_row").pivot("grid_col", list(range(n))).agg(F.sum("_n"))
    line_numbers = F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("grid_row")
    if group_cols:
        lines = groups.select(*group_cols).distinct().select(*group_cols, line_numbers)
    else:
        lines = counts.sparkSession.range(1).select(line_numbers)
    full = lines.join(pivoted, on=[*group_cols, "grid_row"], how="left")
    return full.select(*group_cols, "grid_row",
                       *[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(f"c{i}") for i in range(n)])
