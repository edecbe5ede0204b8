"""Mix sources to target weights by repeating every document a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.llm.columns import documents
from dropzone.operators.lookups import join_small

TEMPERATURE = 0.5
SEED = 17
#: Larger means are drawn as a sum of draws with means up to this one, which stay exact in doubles.
MEAN_PER_DRAW = 16
#: Entries of a distribution table; more repetitions in one draw have a chance under 1e-29.
TABLE_SIZE = 80


def repetition_rates(docs: DataFrame, source_col: str, weights: Mapping[str, float] | None = None,
                     temperature: float = TEMPERATURE, epochs: float = 1.0) -> DataFrame:
    """Mean repetitions per source (``source``, ``rate``) that bring it to its target share.

    The expected size of the mix is ``epochs`` times the corpus.  Target shares
    follow ``weights``, where sources that are not named get none; without
    weights they follow the source's document count to the power
    ``temperature``, which evens sources out.  Documents with a null source form
    a source of their own, which only the second way can weight.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow(F.col("n"), F.lit(float(temperature)))
    else:
        weight = F.lit(0.0)
        for name, share in weights.items():
            weight = F.when(F.col("source") == name, float(share)).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total, weighed = sizes.agg(F.sum("n"), F.sum("weight")).first()
    scale = epochs * (total or 0) / weighed if weighed else 0.0
    return sizes.select("source", (F.col("weight") * scale / F.col("n")).alias("rate"))


def poisson_table(mean: Column) -> Column:
    """The cumulative Poisson distribution from 0 repetitions on, as an array."""
    start = F.struct(F.array(F.exp(-mean)).alias("sums"), F.exp(-mean).alias("chance"))

    def following(so_far: Column, k: Column) -> Column:
        chance = so_far["chance"] * mean / k
        return F.struct(F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + chance)).alias("sums"),
                        chance.alias("chance"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_SIZE)), start, following, lambda end: end["sums"])


def replicate(docs: DataFrame, rates: DataFrame, source_col: str, seed: int = SEED, copy_col: str = "copy") -> DataFrame:
    """Repeat each document by a draw from its source's Poisson distribution and shuffle the copies.

    A hash of all of a row's values and ``seed`` takes the place of a random
    number, so the result does not depend on partitions or retries and equal
    rows are repeated equally often.  The columns of ``docs`` are kept and
    ``copy_col`` numbers a document's copies from 1 (a column of that name is
    replaced).  Documents that draw 0 are left out, as are those of sources
    without a rate.  The copies are dealt to random partitions and ordered
    randomly within them.
    """
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN_PER_DRAW))
    tables = rates.select(F.col("source").alias("rate_source"), draws.alias("draws"),
                          poisson_table(F.col("rate") / draws).alias("sums"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != copy_col]).alias("row"),
                       docs[source_col].alias("source"), F.xxhash64(F.lit(seed), *docs.columns).alias("key"))
    drawn = join_small(rows, tables, rows["source"].eqNullSafe(tables["rate_source"]), "inner")

    def draw(nth: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.col("key"), nth), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(F.col("sums"), lambda below: below <= uniform)).cast("bigint")

    repeats = F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.col("draws")), F.lit(0).cast("bigint"),
                          lambda total, nth: total + draw(nth))
    copies = (drawn.select("row", "key", repeats.alias("repeats")).where("repeats > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("repeats"))).alias("copy")))
    place = F.xxhash64("key", "copy", F.lit(seed))
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions(F.xxhash64("place"))
            .select("row.*", F.col("copy").alias(copy_col)))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a data folder, mixed so that small sources are seen more often and large ones less."""
    docs = documents(spark, base)
    return replicate(docs, repetition_rates(docs, "source"), "source")
