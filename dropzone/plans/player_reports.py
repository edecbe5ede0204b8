"""Reports that follow players through the stats shards and the death feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.measures import BOT_NAME, cause_key, measure, parse_match_date
from dropzone.operators.neighbours import nearest_neighbours
from dropzone.operators.strength import network_strength
from dropzone.plans.feed_reports import events
from dropzone.session import checkpoint_root, fresh_folder
from dropzone.sources import stats as st
from dropzone.sources import tables


def player_match_facts(spark: SparkSession, base: str) -> DataFrame:
    """Every player's match with their recorded kills, and when, how and by whom they died.

    Players are matched by match and name as stored; players of one match who
    share a name share the feed's values, and ``namesakes`` counts the others.
    """
    stats = st.distinct_rows(tables.match_player_stats(spark, base)).where(F.col("player_name").isNotNull())
    players = stats.select(
        "match_id", "player_name", *[measure(c).alias(c) for c in ("team_placement", "player_kills", "player_survive_time")],
        (F.count(F.lit(1)).over(Window.partitionBy("match_id", "player_name")) - 1).alias("namesakes"))
    log = tables.kill_log(spark, base)
    kills = log.groupBy("match_id", F.col("killer_name").alias("player_name")).agg(F.countDistinct("event_id").alias("feed_kills"))
    cause = cause_key("killed_by")
    # Missing values lose ties: false sorts before true.
    death = F.struct("time", cause.isNull().alias("no_cause"), cause.alias("cause"),
                     F.col("killer_name").isNull().alias("no_killer"), F.col("killer_name").alias("killer"))
    deaths = log.groupBy("match_id", F.col("victim_name").alias("player_name")).agg(
        F.countDistinct("event_id").alias("feed_deaths"), F.min(death).alias("death"))
    matches = log.select("match_id").distinct().withColumn("match_in_feed", F.lit(True))
    facts = players.join(kills, ["match_id", "player_name"], "left").join(deaths, ["match_id", "player_name"], "left")
    return facts.join(matches, "match_id", "left").select(
        "match_id", "player_name", "team_placement", "player_kills", "player_survive_time",
        F.coalesce("match_in_feed", F.lit(False)).alias("match_in_feed"),
        F.coalesce("feed_kills", F.lit(0)).alias("feed_kills"), F.coalesce("feed_deaths", F.lit(0)).alias("feed_deaths"),
        F.col("death.time").alias("death_time"), F.col("death.cause").alias("cause_of_death"),
        F.col("death.killer").alias("killer_name"), "namesakes")


def player_strength(spark: SparkSession, base: str) -> DataFrame:
    """Players ranked by whom they beat, over the whole who-killed-whom network.

    A pair counts once per match, so redeliveries make no difference.  Bots and
    players who killed themselves are left out.
    """
    pairs = tables.kill_log(spark, base).where(
        (F.col("killer_name") != F.col("victim_name")) & (F.col("killer_name") != BOT_NAME) & (F.col("victim_name") != BOT_NAME))
    wins = pairs.select(F.col("killer_name").alias("winner"), F.col("victim_name").alias("loser"), "match_id").distinct()
    strength = network_strength(wins.groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("n")))
    return strength.withColumnRenamed("player", "player_name")


def trade_kills(spark: SparkSession, base: str, window_s: float = 10.0) -> DataFrame:
    """Who covers their team: kills that avenge a teammate within ten seconds, and own deaths avenged.

    A death meets later kills by match, foe, team and time slice, so a task sees only
    what one foe and one team did to each other within two slices.
    """
    ev = events(spark, base, ["match_id", "time", "killer_name", "killer_placement", "victim_name", "victim_placement"]
                ).where(F.col("killer_name").isNotNull())
    piece = F.floor(F.col("time") / window_s)
    deaths = ev.where(F.col("victim_placement").isNotNull()).select(
        "match_id", F.col("killer_name").alias("foe"), F.col("victim_placement").alias("team"), F.explode(F.array(piece, piece + 1)).alias("slice"),
        F.col("victim_name").alias("fallen"), F.col("time").alias("death_time"), F.col("event_id").alias("death_id"))
    kills = ev.select("match_id", F.col("victim_name").alias("foe"), F.col("killer_placement").alias("team"), piece.alias("slice"),
                      F.col("killer_name").alias("avenger"), "time", "event_id")
    trades = kills.join(deaths, ["match_id", "foe", "team", "slice"]).where(
        (F.col("time") >= F.col("death_time")) & (F.col("time") - F.col("death_time") <= window_s) & (F.col("avenger") != F.col("fallen")))

    def roles(*named: tuple[str, str, str]):
        return F.inline(F.array(*[F.struct(F.col(name).alias("player_name"), F.lit(role).alias("role"), F.col(event).alias("event_id"))
                                  for role, name, event in named]))

    # A kill can avenge several deaths, and a death can be avenged by several kills: each counts once.
    told = ev.select(roles(("kills", "killer_name", "event_id"), ("deaths", "victim_name", "event_id"))).unionByName(
        trades.select(roles(("trade_kills", "avenger", "event_id"), ("avenged_deaths", "fallen", "death_id"))).distinct())
    columns = ["kills", "trade_kills", "deaths", "avenged_deaths"]
    return told.where(F.col("player_name") != BOT_NAME).groupBy("player_name").agg(*[F.count_if(F.col("role") == c).alias(c) for c in columns])


def player_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cohorts of new players and the share of them that plays in each later week."""
    stats = tables.match_player_stats(spark, base).select("player_name", F.to_date(F.date_trunc("week", parse_match_date("date"))).alias("week"))
    weeks = stats.where("player_name IS NOT NULL AND week IS NOT NULL").distinct()
    # A player has one row per week, so both groupings below are over small sets.
    cohorts = weeks.groupBy("player_name").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (cohorts.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", later.alias("weeks_later"))
              .agg(F.count("*").alias("active")))
    sizes = active.where("weeks_later = 0").select("cohort_week", F.col("active").alias("cohort_size"))
    last = active.agg(F.max(F.date_add("cohort_week", F.col("weeks_later") * 7)).alias("last"), F.lit(1).alias("one"))
    grid = sizes.withColumn("one", F.lit(1)).join(last, "one").select(
        "cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), (F.datediff("last", "cohort_week") / 7).cast("int"))).alias("weeks_later"))
    return grid.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_size", F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def add_player_days(feed: DataFrame, table: str) -> None:
    """Add the players of ``feed``, any part of the death feed, to the stored summaries of their days.

    A summary is a sketch of the distinct players seen on one date.  Late rows add a
    further sketch for their day, which is never read again for it; sketches take a
    player twice without effect, so a load can be repeated after a failure.
    """
    names = F.explode(F.array("killer_name", "victim_name")).alias("name")
    days = feed.select(F.to_date("event_time").alias("event_date"), names).groupBy("event_date").agg(
        F.expr(f"hll_sketch_agg(nullif(name, '{BOT_NAME}'), 14)").alias("players"))
    days.write.mode("append").parquet(table)


def players_in_periods(spark: SparkSession, table: str, period_days: list[int]) -> DataFrame:
    """Estimated players of the periods that end on each stored day, from the stored summaries alone."""
    days = spark.read.parquet(table).groupBy("event_date").agg(F.hll_union_agg("players").alias("players"))
    length = F.explode(F.array(*[F.lit(n) for n in period_days])).alias("period_days")
    ends = F.explode(F.sequence("event_date", F.date_add("event_date", F.col("period_days") - 1))).alias("last_date")
    reached = days.select("event_date", "players", length).select("players", "period_days", ends)
    return reached.join(days.select(F.col("event_date").alias("last_date")), "last_date").groupBy("last_date", "period_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("players_estimate"))


def players_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Distinct players of the 7 and 28 days up to each date, from one stored summary per day."""
    table = os.path.join(fresh_folder(spark, "player-days"), "summaries")
    add_player_days(tables.kill_log(spark, base), table)
    return players_in_periods(spark, table, [7, 28])


STYLE_MEASURES = ["player_assists", "player_dbno", "player_dist_ride", "player_dist_walk", "player_dmg", "player_kills", "player_survive_time"]


def similar_players(spark: SparkSession, base: str, number: int = 5) -> DataFrame:
    """For every player, the players whose style is most alike, with the distance of the two styles.

    A style is a player's mean of each measure, in standard deviations over all players.
    """
    stats = st.distinct_rows(tables.match_player_stats(spark, base)).select("player_name", *[measure(c).alias(c) for c in STYLE_MEASURES])
    usable = stats.where(F.col("player_name").isNotNull() & st.usable(stats, STYLE_MEASURES))
    checkpoint_root(spark)
    means = usable.groupBy("player_name").agg(*[F.avg(c).alias(c) for c in STYLE_MEASURES]).checkpoint()
    spread = means.agg(*[F.stddev_pop(c).alias(c) for c in STYLE_MEASURES]).first()
    style = F.array(*[F.col(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0) for c in STYLE_MEASURES])
    return nearest_neighbours(means.select("player_name", style.alias("style")), "player_name", "style", number)
