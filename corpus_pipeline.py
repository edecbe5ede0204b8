"""From crawled documents to a training mix, in five stages.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one adds the number of each copy.  ``run`` stores every
stage's result in the shared checkpoint folder before the next one reads it, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm import credentials, decontamination, mixing, pairwise_quality, simhash
from dropzone.llm.columns import documents, materialized
from dropzone.operators.lookups import join_small
from dropzone.session import fresh_folder
from dropzone.sources.tables import read_table

#: Dropped rows that are broadcast at most; more are matched by a shuffle join.
MAX_DROPPED = 1_000_000


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the pairwise quality model, fitted to the folder's labels, accepts."""
    model = pairwise_quality.fit_quality(docs, read_table(spark, base, "labels"))
    return docs.where(pairwise_quality.quality_score(spark, model, F.col("text")) >= 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of every group of near-duplicates: that with the smallest id, if any has one.

    Rows are told apart by a stored key, since ids may repeat or be missing.
    """
    rows = materialized(docs.withColumn("row_key", F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    groups = simhash.near_duplicates(rows.select(order.alias("place"), "text"), "place", shingle_words=3, max_bits=2)
    dropped = groups.where("place != component_id").select("place.row_key")
    return join_small(rows, dropped, "row_key", "left_anti", MAX_DROPPED).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, base, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with the secrets in their texts blotted out."""
    return credentials.redact(docs, length_col="n_chars")


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated and shuffled so that no source dominates."""
    return mixing.replicate(docs, mixing.repetition_rates(docs, "source"), "source")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, base)
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
