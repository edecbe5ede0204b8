"""Arrow-batched column functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.session import checkpoint_root
from dropzone.sources.tables import read_table


def text_function(fn: Callable[[bytes], object], returns: str, arrow: pa.DataType) -> Callable[[Column], Column]:
    """A column function that calls ``fn`` on the UTF-8 bytes of every text.

    Texts travel to Python in Arrow batches bounded in bytes; null texts are
    passed as empty ones.  ``returns`` is the Spark type, ``arrow`` the same
    type in Arrow.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([fn(text.as_py() or b"") for text in texts], arrow)

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    function = F.arrow_udf(apply, returns)
    return lambda text: function(text.cast("binary"))


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, base, "documents")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut.

    Used where several later steps read the same costly or row-numbered rows:
    executors that are lost afterwards take nothing with them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
