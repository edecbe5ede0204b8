"""Writers for job outputs.

Outputs never overwrite: a job writing into an existing folder fails, as a
batch job must not silently replace an earlier result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_counts_text(counts: DataFrame, key: str, count: str, path: str) -> None:
    """Write ``key<TAB>count`` lines, no header, in byte order of the key.

    The counts are already aggregated (one row per key), so a single sorted
    output file is cheap.
    """
    (counts.repartition(1).sortWithinPartitions(F.col(key).asc_nulls_last())
     .select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"))
     .write.mode("errorifexists").text(path))


def write_report_csv(counts: DataFrame, header: tuple[str, str], key: str, count: str,
                     number: Column, path: str) -> None:
    """Write a two-column header CSV report ordered by the number in the key.

    Keys without a number follow by their text, ``NA`` last of all.
    """
    order = [number.isNull(), F.coalesce(F.col(key) == "NA", F.lit(True)), number, F.col(key)]
    (counts.repartition(1).sortWithinPartitions(*order)
     .select(F.col(key).alias(header[0]), F.col(count).alias(header[1]))
     .write.mode("errorifexists").option("header", True).csv(path))


def write_table_csv(df: DataFrame, path: str, single_file: bool = False, null_value: str = "NA") -> None:
    """Write a header CSV table; one part file only when asked for.

    By default every task writes its own part file, so the write scales with
    the cluster; ``single_file`` funnels the rows through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).option("nullValue", null_value).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
