"""Which matches, weapons and loadouts go together: association rules over the feed."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.functions.measures import cause_key
from dropzone.operators.patterns import mine, tagged_basket
from dropzone.plans.feed_reports import events
from dropzone.session import checkpoint_root
from dropzone.sources import tables


def weapon_match_baskets(feed: DataFrame) -> DataFrame:
    """One two-item basket per death row: ``match_id=...`` and ``killed_by=...`` as stored."""
    return feed.select(tagged_basket(["match_id", "killed_by"]).alias("items"))


def weapon_match_model(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Itemsets and rules over every feed row (redeliveries included), support 0.1, confidence 0.3."""
    return mine(weapon_match_baskets(tables.kill_log(spark, base)), 0.1, 0.3)


def run_weapon_rules_job(spark: SparkSession, paths: list[str], output_path: str,
                         min_support: float = 0.1, min_confidence: float = 0.3) -> None:
    """Mine match/cause rules from raw death CSV files read as text; write rules and itemsets.

    Writes ``<output>/itemsets`` and ``<output>/rules`` as Parquet; fails if
    they exist.
    """
    import os

    deaths = tables.read_csv_text(spark, paths)
    itemsets, rules = mine(weapon_match_baskets(deaths), min_support, min_confidence)
    itemsets.write.mode("errorifexists").parquet(os.path.join(output_path, "itemsets"))
    rules.write.mode("errorifexists").parquet(os.path.join(output_path, "rules"))


def weapon_match_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Frequent itemsets of the match/weapon baskets."""
    itemsets, _ = weapon_match_model(spark, base)
    return itemsets


def weapon_match_rules(spark: SparkSession, base: str) -> DataFrame:
    """Association rules between match and cause of death (often none at 10% support)."""
    _, rules = weapon_match_model(spark, base)
    return rules.select("antecedent", "consequent", "confidence")


def loadout_baskets(spark: SparkSession, base: str) -> DataFrame:
    """One basket per killer and match: the distinct normalised causes of their kills.

    A basket is bounded by one killer's kills in one match, so ``collect_set``
    never gathers an unbounded group.
    """
    ev = events(spark, base, ["match_id", "killer_name", "killed_by"])
    kills = ev.where(F.col("killer_name").isNotNull()).select(
        "match_id", "killer_name", cause_key("killed_by").alias("cause")).where(F.col("cause").isNotNull())
    return kills.groupBy("match_id", "killer_name").agg(F.array_sort(F.collect_set("cause")).alias("items"))


def loadout_model(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Itemsets and rules of the loadout baskets at 1% support and 0.3 confidence."""
    return mine(loadout_baskets(spark, base), 0.01, 0.3)


def loadout_itemsets(spark: SparkSession, base: str) -> DataFrame:
    """Sets of causes one killer uses within one match, in at least 1% of such baskets."""
    itemsets, _ = loadout_model(spark, base)
    return itemsets


def loadout_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rules between causes used by one killer in one match: confidence and lift."""
    _, rules = loadout_model(spark, base)
    return rules


def match_cause_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rules between two causes of death that occur in the same match: frequency, confidence and lift.

    A match's basket is its set of distinct causes, which is never larger than the
    list of causes.  A rule needs both causes in a tenth of all matches and a
    confidence of 0.3.
    """
    causes = tables.kill_log(spark, base).select("match_id", cause_key("killed_by").alias("cause")).where("cause is not null")
    baskets = causes.groupBy("match_id").agg(F.collect_set("cause").alias("items"))
    pairs = (baskets.select(F.explode("items").alias("a"), "items").select("a", F.explode("items").alias("consequent"))
             .groupBy("a", "consequent").agg(F.count("*").alias("freq")))
    # A cause paired with itself counts the matches it occurs in.
    single = pairs.where("a = consequent").select("a", F.col("freq").alias("n"))
    total = baskets.count()
    rules = (pairs.where("a != consequent").where(F.col("freq") * 10 >= total).join(single, "a")
             .join(single.select(F.col("a").alias("consequent"), F.col("n").alias("n_consequent")), "consequent"))
    confidence = F.col("freq") / F.col("n")
    return rules.where(confidence >= 0.3).select(F.array("a").alias("antecedent"), "consequent", "freq", confidence.alias("confidence"),
                                                 (confidence / (F.col("n_consequent") / F.lit(total))).alias("lift"))


def weapon_progressions(spark: SparkSession, base: str, min_support: float = 0.01) -> DataFrame:
    """The orders in which killers move from weapon to weapon within a match, at 1 % support.

    A killer's match is one history.  It contains a progression if kills with these
    causes follow each other strictly in time; kills between them don't matter.
    """
    kills = tables.kill_log(spark, base).where("killer_name IS NOT NULL AND killed_by IS NOT NULL")
    # Kills at one instant have no order: their causes form one step of the history.
    steps = kills.groupBy("match_id", "killer_name", "time").agg(F.collect_set(cause_key("killed_by")).alias("causes"))
    ordered = F.array_sort(F.collect_list(F.struct("time", "causes")))
    checkpoint_root(spark)
    histories = steps.groupBy("match_id", "killer_name").agg(ordered.alias("steps")).select(
        F.transform("steps", lambda step: step["causes"]).alias("sequence")).checkpoint()
    miner = PrefixSpan(minSupport=min_support, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda causes: F.size(causes) == 1)
    return found.where((F.size("sequence") > 1) & single).select(
        F.flatten("sequence").alias("causes"), "freq", (F.col("freq") / F.lit(histories.count())).alias("support"))
