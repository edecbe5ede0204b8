"""Path checks through the public reader API (works for any Hadoop-compatible store)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``.

    Resolving a ``binaryFile`` reader fails with PATH_NOT_FOUND for a missing
    path and reads nothing for an existing one (the plan is never run).
    """
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False
