"""Reports over the per-player match statistics shards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.measures import NUMBER_PATTERN, measure, ratio_label, walk_per_ride
from dropzone.operators.histograms import count_by
from dropzone.operators.ranking import positions, with_mean_rank
from dropzone.sources import stats as st
from dropzone.sources import tables
from dropzone.sources.sinks import write_counts_text, write_table_csv

#: Measures set against the placement.
DRIVERS = ["player_assists", "player_dbno", "player_dist_ride", "player_dist_walk", "player_dmg", "player_kills",
           "player_survive_time"]

#: Estimated distinct values beyond which a feature surely has more than four.
MANY_VALUES = 50

# SQL body of the named walk-per-ride function: the same parsing and ratio
# rules as the DataFrame expressions, as a SQL function (no Python worker).
VSF_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION vsf(ride STRING, walk STRING) RETURNS DOUBLE
RETURN CASE
  WHEN trim(ride) RLIKE '{NUMBER_PATTERN}'
   AND trim(walk) RLIKE '{NUMBER_PATTERN}'
   AND try_cast(trim(ride) AS DOUBLE) > 0 AND try_cast(trim(walk) AS DOUBLE) > 0
   AND try_cast(trim(ride) AS DOUBLE) < double('Infinity')
   AND try_cast(trim(walk) AS DOUBLE) < double('Infinity')
  THEN try_cast(trim(walk) AS DOUBLE) / try_cast(trim(ride) AS DOUBLE)
END
"""


def register_vsf(spark: SparkSession) -> None:
    """Register ``vsf(ride, walk)`` for SQL use in this session."""
    spark.sql(VSF_FUNCTION_SQL)


def stats_with_ratio(raw: DataFrame) -> DataFrame:
    """Every stats row with parsed distances and the walk-per-ride ratio."""
    ride, walk = measure("player_dist_ride"), measure("player_dist_walk")
    return raw.select(ride.alias("player_dist_ride"), walk.alias("player_dist_walk"),
                      walk_per_ride(ride, walk).alias("vehicle_spawn_factor"))


def vehicle_spawn_factor_export(spark: SparkSession, base: str) -> DataFrame:
    """Both shards with the walk-per-ride ratio appended; one row per input row."""
    return stats_with_ratio(tables.match_player_stats(spark, base))


def run_vsf_export_job(spark: SparkSession, input_paths: list[str], output_path: str,
                       single_file: bool = False, fmt: str = "csv") -> None:
    """Read the shards as text, union by name, append the ratio and write header CSV (NA for missing)."""
    raw = st.read_shards(spark, input_paths, fmt=fmt)
    write_table_csv(stats_with_ratio(raw), output_path, single_file=single_file, null_value="NA")


def vsf_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Apply the SQL-registered ``vsf`` function by name over every stats row."""
    register_vsf(spark)
    return tables.match_player_stats(spark, base).selectExpr(
        "match_id", "player_name", "vsf(player_dist_ride, player_dist_walk) AS vehicle_spawn_factor")


def vsf_counts(raw: DataFrame) -> DataFrame:
    """Rows per 0.01 step of the walk-per-ride ratio, missing ratios under ``NA``."""
    ratio = walk_per_ride(measure("player_dist_ride"), measure("player_dist_walk"))
    return count_by(raw.select(ratio_label(ratio, 2).alias("vsf_bucket")), ["vsf_bucket"], "player_count")


def vsf_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of the walk-per-ride ratio in 0.01 steps over all stats rows."""
    return vsf_counts(tables.match_player_stats(spark, base))


def vsf_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per 0.01 step of the ratios in the files that the ratio job wrote.

    The ratio is the third field of each line but the first.  It is rounded half-up as
    written; ``NA``, a missing field and other text count as ``NA``.
    """
    rows = spark.read.option("header", True).schema("ride string, walk string, ratio string").csv(path)
    rounded = F.when(F.trim("ratio").rlike(NUMBER_PATTERN), F.trim("ratio").try_cast("decimal(38,2)"))
    return count_by(rows.select(F.coalesce(rounded.cast("string"), F.lit("NA")).alias("vsf_bucket")), ["vsf_bucket"], "player_count")


def run_vsf_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Count the ratios in the ratio job's files and write ``label<TAB>count`` lines in byte order."""
    write_counts_text(vsf_file_counts(spark, input_path), "vsf_bucket", "player_count", output_path)


def run_vsf_histogram_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write the ratio histogram as ``label<TAB>count`` lines in byte order."""
    raw = st.read_shards(spark, [input_path]) if input_path.endswith(".csv") else spark.read.parquet(input_path)
    write_counts_text(vsf_counts(raw), "vsf_bucket", "player_count", output_path)


def stats_typed_union(spark: SparkSession, base: str) -> DataFrame:
    """Both shards unioned by name with every measure typed as a double."""
    return st.typed_union(tables.match_player_stats(spark, base))


def stats_clean_table(spark: SparkSession, base: str) -> DataFrame:
    """Valid, de-duplicated player-match rows (see :func:`dropzone.sources.stats.clean_table`)."""
    clean, _ = st.clean_table(tables.match_player_stats(spark, base))
    return clean


def stats_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stats rows rejected by validation, with their failing columns."""
    _, bad = st.clean_table(tables.match_player_stats(spark, base))
    return bad


def run_clean_stats_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Write the clean table and the quarantine as two Parquet tables."""
    clean, bad = st.clean_table(tables.match_player_stats(spark, base))
    clean.write.mode("errorifexists").parquet(os.path.join(output_path, "clean"))
    bad.write.mode("errorifexists").parquet(os.path.join(output_path, "quarantine"))


def stats_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per shard and numeric column: null, empty, NA, bad, negative, ok and padded counts."""
    return st.quality_report(tables.match_player_stats(spark, base))


def _ratio_frame(raw: DataFrame) -> DataFrame:
    ride, walk = measure("player_dist_ride"), measure("player_dist_walk")
    return raw.select(st.mode_key().alias("match_mode"), measure("party_size").alias("party_size"),
                      measure("team_placement").alias("team_placement"),
                      ride.alias("ride"), walk_per_ride(ride, walk).alias("ratio"))


def vsf_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Walk-per-ride ratio and riding share per match mode and party size."""
    df = _ratio_frame(tables.match_player_stats(spark, base))
    out = df.groupBy("match_mode", "party_size").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ride") > 0, 1)).alias("rode"),
        F.count("ratio").alias("ratio_rows"),
        F.avg("ratio").alias("mean_ratio"))
    return out.withColumn("rode_share", F.col("rode") / F.col("n_rows"))


def vsf_by_placement_tier(spark: SparkSession, base: str) -> DataFrame:
    """Do better-placed players ride more?  Ratio and riding share per exact placement tertile."""
    from dropzone.operators.models import exact_cut_points, three_tiers

    df = _ratio_frame(tables.match_player_stats(spark, base)).where(F.col("team_placement") >= 0)
    c1, c2 = exact_cut_points(df, "team_placement")
    if c1 is None:
        return spark.createDataFrame([], "tier int, n_rows long, rode long, mean_ratio double, rode_share double")
    out = df.withColumn("tier", three_tiers("team_placement", c1, c2)).groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ride") > 0, 1)).alias("rode"),
        F.avg("ratio").alias("mean_ratio"))
    return out.withColumn("rode_share", F.col("rode") / F.col("n_rows"))


def _distinct_typed(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    raw = st.distinct_rows(tables.match_player_stats(spark, base))
    return raw.select(*[measure(c).alias(c) if c in st.NUMERIC_COLUMNS else F.col(c) for c in columns])


def player_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per player: matches, kills per match, damage per minute survived, mean placement, wins."""
    df = _distinct_typed(spark, base, ["player_name", "match_id", "player_kills", "player_dmg",
                                       "player_survive_time", "team_placement"])
    df = df.where(F.col("player_name").isNotNull() & st.usable(
        df, ["player_kills", "player_dmg", "player_survive_time", "team_placement"]))
    out = df.groupBy("player_name").agg(
        F.countDistinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("player_kills").alias("kills"),
        F.sum("player_dmg").alias("_dmg"),
        F.sum("player_survive_time").alias("_secs"),
        F.avg("team_placement").alias("mean_placement"),
        F.count(F.when(F.col("team_placement") == 1, 1)).alias("wins"))
    return out.select(
        "player_name", "matches", "rows", "kills", (F.col("kills") / F.col("rows")).alias("kills_per_match"),
        F.when(F.col("_secs") > 0, F.col("_dmg") / (F.col("_secs") / 60.0)).alias("dmg_per_minute"),
        "mean_placement", "wins")


def team_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per match and team: members, placement, total kills and damage, incomplete rows."""
    df = _distinct_typed(spark, base, ["match_id", "team_id", "team_placement", "player_kills", "player_dmg"])
    df = df.where(F.col("match_id").isNotNull() & F.col("team_id").isNotNull())

    def ok(c):
        return F.col(c).isNotNull() & (F.col(c) >= 0)

    return df.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.min(F.when(ok("team_placement"), F.col("team_placement"))).alias("placement"),
        F.sum(F.when(ok("player_kills"), F.col("player_kills"))).alias("kills"),
        F.sum(F.when(ok("player_dmg"), F.col("player_dmg"))).alias("damage"),
        F.count(F.when(~(ok("player_kills") & ok("player_dmg") & ok("team_placement")), 1)).alias("n_incomplete"))


def placement_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Per match: teams reporting several placements and placements shared by several teams."""
    df = _distinct_typed(spark, base, ["match_id", "team_id", "team_placement"])
    df = df.where(st.usable(df, ["team_id", "team_placement"]))
    counts = df.groupBy("match_id", "team_id", "team_placement").agg(F.count(F.lit(1)).alias("rows"))
    # All that follows looks at one match at a time: its teams and places.
    placements = F.count(F.lit(1)).over(Window.partitionBy("match_id", "team_id"))
    teams = F.count(F.lit(1)).over(Window.partitionBy("match_id", "team_placement"))
    seen = counts.repartition("match_id").select("*", placements.alias("placements"), teams.alias("teams"))
    return seen.groupBy("match_id").agg(
        F.countDistinct("team_id").alias("n_teams"),
        F.countDistinct(F.when(F.col("placements") > 1, F.col("team_id"))).alias("mixed_teams"),
        F.countDistinct(F.when(F.col("teams") > 1, F.col("team_placement"))).alias("shared_placements"),
        F.max("team_placement").alias("max_placement"), F.sum("rows").alias("n_rows"))


def placement_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Which behaviour goes with finishing well: rank correlation of each measure with the placement.

    Per party size.  Place 1 is the best, so more of a measure goes with better
    places where the value is negative.  Null where a side never varies.
    """
    df = _distinct_typed(spark, base, ["party_size", "team_placement", *DRIVERS])
    long = df.where(st.usable(df, ["party_size", "team_placement"])).unpivot(
        ["party_size", "team_placement"], DRIVERS, "measure", "value").where(F.col("value") >= 0)
    group = ["party_size", "measure"]
    counts = count_by(long, [*group, "value", "team_placement"], "n")
    ranked = with_mean_rank(with_mean_rank(counts, group, "value", "n", "a"), group, "team_placement", "n", "b")
    n, a, b = F.col("n").cast("double"), F.col("a"), F.col("b")
    sums = ranked.groupBy(*group).agg(
        F.sum("n").alias("n_rows"), F.sum(n * a * b).alias("ab"), F.sum(n * a * a).alias("aa"), F.sum(n * b * b).alias("bb"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies"))
    # Ranks with shared places keep the mean (n + 1) / 2.
    mean = F.col("n_rows") * F.pow((F.col("n_rows") + 1) / 2, F.lit(2))
    return sums.select(*group, "n_rows", F.when(F.col("varies"), (F.col("ab") - mean) / F.sqrt(
        (F.col("aa") - mean) * (F.col("bb") - mean))).alias("rank_correlation"))


def survival_curve_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Share of players alive at each minute, per match mode and party size.

    Each row contributes to the minute it died in; a reverse running sum over
    the (small) per-minute histogram of every group gives the survivors, so no
    row is ever expanded into one row per minute it lived.
    """
    raw = st.distinct_rows(tables.match_player_stats(spark, base))
    df = raw.select(st.mode_key().alias("match_mode"), measure("party_size").alias("party_size"),
                    measure("player_survive_time").alias("t"))
    df = df.where(F.col("match_mode").isNotNull() & F.col("t").isNotNull() & (F.col("t") >= 0))
    # Rows with survive time >= 60*m are those whose last whole minute floor(t/60) >= m.
    died = count_by(df.select("match_mode", "party_size", F.floor(F.col("t") / 60).cast("int").alias("last_minute")),
                    ["match_mode", "party_size", "last_minute"], "n")
    group = Window.partitionBy("match_mode", "party_size")
    later = group.orderBy(F.col("last_minute").desc())
    # Nobody dies between two minutes of the histogram, so those between share the survivors of the later one.
    spans = died.select("match_mode", "party_size", F.sum("n").over(group).alias("group_rows"), F.sum("n").over(later).alias("alive"),
                        F.sequence(F.coalesce(F.lead("last_minute").over(later) + 1, F.lit(0)), F.col("last_minute")).alias("minutes"))
    return spans.select("match_mode", "party_size", F.explode("minutes").alias("minute"), "alive",
                        (F.col("alive") / F.col("group_rows")).alias("alive_share"))


def approx_survival_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles and quartiles of survival time per match mode (rank error 0.001 n)."""
    raw = tables.match_player_stats(spark, base)
    df = raw.select(st.mode_key().alias("match_mode"), measure("player_survive_time").alias("t"))
    df = df.where(F.col("match_mode").isNotNull() & (F.col("t") >= 0))
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    per_mode = df.groupBy("match_mode").agg(F.percentile_approx("t", qs, 1000).alias("v"))
    return per_mode.select("match_mode", F.posexplode("v").alias("i", "survive_time")).select(
        "match_mode", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "survive_time")


def approx_vsf_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of the walk-per-ride ratio per party size."""
    df = _ratio_frame(tables.match_player_stats(spark, base)).where(
        F.col("ratio").isNotNull() & F.col("party_size").isNotNull())
    out = df.groupBy("party_size").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.percentile_approx("ratio", [0.5, 0.9], 1000).alias("v"))
    return out.select("party_size", "n_rows", F.col("v")[0].alias("median"), F.col("v")[1].alias("p90"))


def match_mode_index(spark: SparkSession, base: str) -> DataFrame:
    """Category indexes of match modes and party sizes, most frequent first.

    The numbering is a distributed ranking (:func:`dropzone.operators.ranking.positions`),
    so even free-text columns with many distinct values never sort in one task.
    """
    raw = tables.match_player_stats(spark, base)
    long = raw.select(F.explode(F.array(
        F.struct(F.lit("match_mode").alias("column_name"), F.lower(F.trim("match_mode")).alias("value")),
        F.struct(F.lit("party_size").alias("column_name"), F.lower(F.trim("party_size")).alias("value")),
    )).alias("p")).select("p.*").where(F.col("value").isNotNull() & (F.col("value") != ""))
    counts = count_by(long, ["column_name", "value"], "n_rows")
    ranked = positions(counts, ["column_name"], [F.col("n_rows").desc(), F.col("value")], "idx")
    return ranked.select("column_name", "value", F.col("idx").cast("int"), "n_rows")


def categorical_feature_index(spark: SparkSession, base: str) -> DataFrame:
    """Which play-style features are categorical (at most 4 values), with their value numbering."""
    raw = tables.match_player_stats(spark, base)
    df = raw.select(*[measure(c).alias(c) for c in st.STYLE_FEATURES])
    df = df.where(st.usable(df, st.STYLE_FEATURES))
    # An estimate rules out the features with many values, so that only the few
    # others are unpivoted and counted exactly.
    estimate = df.agg(*[F.approx_count_distinct(c).alias(c) for c in st.STYLE_FEATURES]).first()
    few = [c for c in st.STYLE_FEATURES if estimate[c] <= MANY_VALUES]
    if not few:
        return spark.createDataFrame([], "feature string, value double, category int, n_rows long")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in few
    ])).alias("p")).select("p.*")
    counts = count_by(long, ["feature", "value"], "n_rows")
    # At most nine features with at most four values each are kept and ranked.
    n_values = count_by(counts, ["feature"], "_k").where(F.col("_k") <= 4)
    small = counts.join(F.broadcast(n_values), "feature")
    # Values are not negative here, so 0.0 (when present) is the smallest and
    # ranks first: ascending rank already numbers it 0.
    ranked = small.withColumn("_r", F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1)
    return ranked.select("feature", "value", F.col("_r").cast("int").alias("category"), "n_rows")
