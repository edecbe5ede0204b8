"""Reports over the live death feed.

Unless stated otherwise a report counts each death event once, from its
earliest delivery (:func:`dropzone.sources.feed.first_deliveries`), carrying
only the columns it needs through the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.measures import BOT_NAME, cause_key, distance_m, measure, name_key, parse_match_date, phase
from dropzone.operators.histograms import count_by, with_share
from dropzone.operators.lookups import join_small, with_category
from dropzone.operators.sketches import heavy_hitters
from dropzone.operators.streaks import longest_streaks
from dropzone.sources import stats as st
from dropzone.sources import tables
from dropzone.sources.feed import first_deliveries, ingest_table, read_events


EVENT_TABLE_CONF = "dropzone.events.table"


def events(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """The feed with one row per event (earliest delivery), limited to ``columns``.

    By default every report de-duplicates ``kill_log`` itself (one shuffle on
    ``event_id``).  A pipeline that keeps the incremental event table
    (:func:`dropzone.sources.feed.merge_batch`) can point the session setting
    ``dropzone.events.table`` at it; reports then read their columns straight
    from that table -- already one row per event, stored values kept -- and
    skip the de-duplicating shuffle.
    """
    table = spark.conf.get(EVENT_TABLE_CONF, None)
    if table:
        wanted = [c for c in columns if c not in ("event_id", "ingested_at")]
        return read_events(spark, table).select("event_id", *wanted, "ingested_at")
    return first_deliveries(tables.kill_log(spark, base), columns)


def kill_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated event table: one row per event with delivery counts."""
    return ingest_table(tables.kill_log(spark, base))


def kill_log_redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per event day: rows, events, events delivered more than once, exact and changed copies."""
    feed = tables.kill_log(spark, base)
    # One exchange on event_id serves every step below: the groups of
    # identical rows, the per-event and per-day-event tallies and their join
    # are all keyed by event_id (plus more columns), so no further shuffle of
    # the feed is needed.
    feed = feed.repartition("event_id")
    # Groups of identical rows: their size minus one are exact copies.
    identical = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_event = identical.groupBy("event_id").agg(
        F.sum("_copies").alias("_deliveries"), F.count(F.lit(1)).alias("_variants"))
    per_day_event = identical.groupBy(F.to_date("event_time").alias("event_date"), "event_id").agg(
        F.sum("_copies").alias("_rows"), F.sum(F.col("_copies") - 1).alias("_exact"))
    joined = per_day_event.join(per_event, "event_id")
    return joined.groupBy("event_date").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("_deliveries") > 1, 1)).alias("n_redelivered"),
        F.sum("_exact").cast("long").alias("n_exact_copies"),
        F.count(F.when(F.col("_variants") > 1, 1)).alias("n_changed_copies"))


def kill_log_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per event day: events arriving more than an hour (and a day) after they happened."""
    ev = events(spark, base, ["event_time"])
    lag = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / 1e6
    df = ev.select(F.to_date("event_time").alias("event_date"), lag.alias("lag"))
    return df.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late_events"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("very_late_events"),
        F.floor(F.max("lag")).cast("long").alias("max_lag_seconds"))


def weapon_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Per weapon: kills, share, distinct killers, mean kill distance and killer-victim placement gap."""
    ev = events(spark, base, ["killed_by", "killer_name", "killer_placement", "victim_placement",
                              "killer_position_x", "killer_position_y", "victim_position_x", "victim_position_y"])
    kills = ev.where(F.col("killer_name").isNotNull() & F.col("killed_by").isNotNull()).select(
        cause_key("killed_by").alias("weapon"), "killed_by", "killer_name",
        distance_m("killer_position_x", "killer_position_y", "victim_position_x", "victim_position_y").alias("d"),
        (F.col("victim_placement") - F.col("killer_placement")).alias("gap"))
    per = kills.groupBy("weapon").agg(
        F.count(F.lit(1)).alias("kills"), F.countDistinct("killer_name").alias("n_killers"),
        F.avg("d").alias("mean_distance_m"), F.avg("gap").alias("mean_placement_gap"))
    per = with_share(per, "kills", "share")
    per = with_category(per, tables.weapon_catalog(spark, base), cause_col="weapon")
    return per.select("weapon", "category", "kills", "share", "n_killers", "mean_distance_m", "mean_placement_gap")


def weapon_range_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per weapon: how far its kills are made, against the catalog's effective range.

    Kills are first deliveries with a killer, a cause and all four
    coordinates.  ``beyond_range_share`` is the share of a weapon's kills made
    from farther than its effective range (null for weapons without one).
    """
    ev = events(spark, base, ["killed_by", "killer_name", "killer_position_x", "killer_position_y",
                              "victim_position_x", "victim_position_y"])
    kills = ev.where(F.col("killer_name").isNotNull() & F.col("killed_by").isNotNull()).select(
        cause_key("killed_by").alias("weapon"),
        distance_m("killer_position_x", "killer_position_y", "victim_position_x", "victim_position_y").alias("d"))
    kills = kills.where(F.col("d").isNotNull())
    catalog = tables.weapon_catalog(spark, base).select(
        F.col("weapon_code").alias("weapon"), "category", (F.col("effective_range_cm") / 100.0).alias("range_m"))
    joined = join_small(kills, catalog.dropDuplicates(["weapon"]), on="weapon", how="left")
    per = joined.groupBy("weapon").agg(
        F.first("category", ignorenulls=True).alias("category"), F.max("range_m").alias("effective_range_m"),
        F.count(F.lit(1)).alias("kills"), F.avg("d").alias("mean_distance_m"), F.max("d").alias("max_distance_m"),
        F.count(F.when(F.col("d") > F.col("range_m"), 1)).alias("_beyond"))
    return per.select(
        "weapon", F.coalesce("category", F.lit("unknown")).alias("category"), "effective_range_m", "kills",
        "mean_distance_m", "max_distance_m",
        F.when(F.col("effective_range_m").isNotNull(), F.col("_beyond") / F.col("kills")).alias("beyond_range_share"))


def weapon_category_share_by_map(spark: SparkSession, base: str) -> DataFrame:
    """Share of deaths per weapon category on each map."""
    ev = events(spark, base, ["map", "killed_by"])
    counts = count_by(with_category(ev, tables.weapon_catalog(spark, base)), ["map", "category"], "deaths")
    return with_share(counts, "deaths", "share", within=["map"])


def environment_death_share(spark: SparkSession, base: str) -> DataFrame:
    """Per map and five-minute phase: deaths with no killer, their share and top cause."""
    ev = events(spark, base, ["map", "time", "killer_name", "killed_by"])
    df = ev.select("map", phase("time", 300).alias("phase"), F.col("killer_name").isNull().alias("env"),
                   cause_key("killed_by").alias("cause"))
    totals = df.groupBy("map", "phase").agg(F.count(F.lit(1)).alias("deaths"),
                                            F.count(F.when(F.col("env"), 1)).alias("env_deaths"))
    causes = count_by(df.where(F.col("env") & F.col("cause").isNotNull()), ["map", "phase", "cause"], "n")
    top = causes.groupBy("map", "phase").agg(F.min(F.struct((-F.col("n")).alias("k"), "cause")).alias("t"))
    keys = ["map", "phase"]
    joined = totals.join(top, on=[totals[k].eqNullSafe(top[k]) for k in keys], how="left")
    return joined.select(totals["map"], totals["phase"], "deaths", "env_deaths",
                         (F.col("env_deaths") / F.col("deaths")).alias("env_share"),
                         F.col("t.cause").alias("top_env_cause"))


def top_killers(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` players with the most kills (ties by name), with matches and bot kills.

    The ranking is a distributed top-k: each task keeps its best ``n`` and
    only those reach the final merge.
    """
    ev = events(spark, base, ["killer_name", "victim_name", "match_id"])
    per = ev.where(F.col("killer_name").isNotNull()).groupBy("killer_name").agg(
        F.count(F.lit(1)).alias("kills"), F.countDistinct("match_id").alias("matches"),
        F.count(F.when(F.col("victim_name") == BOT_NAME, 1)).alias("bot_kills"))
    best = per.orderBy(F.col("kills").desc(), F.col("killer_name")).limit(n)
    w = Window.orderBy(F.col("kills").desc(), F.col("killer_name"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "killer_name", "kills", "matches", "bot_kills")


def feed_kill_death_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per player (bots excluded): kills, bot kills, deaths, matches and kill-death ratio."""
    ev = events(spark, base, ["killer_name", "victim_name", "match_id"])
    roles = ev.select("match_id", F.explode(F.array(
        F.struct(F.col("killer_name").alias("player_name"), F.lit(True).alias("is_kill"),
                 (F.col("victim_name") == BOT_NAME).alias("bot")),
        F.struct(F.col("victim_name").alias("player_name"), F.lit(False).alias("is_kill"), F.lit(False).alias("bot")),
    )).alias("r")).select("match_id", "r.*")
    roles = roles.where(F.col("player_name").isNotNull() & (F.col("player_name") != BOT_NAME))
    per = roles.groupBy("player_name").agg(
        F.count(F.when(F.col("is_kill"), 1)).alias("kills"),
        F.count(F.when(F.col("is_kill") & F.col("bot"), 1)).alias("bot_kills"),
        F.count(F.when(~F.col("is_kill"), 1)).alias("deaths"),
        F.countDistinct("match_id").alias("matches"))
    return per.withColumn("kd", F.when(F.col("deaths") > 0, F.col("kills") / F.col("deaths")))


def killer_victim_placement_bands(spark: SparkSession, base: str) -> DataFrame:
    """Kills by the killer's and the victim's finishing-place band of ten."""
    ev = events(spark, base, ["killer_placement", "victim_placement"])
    df = ev.where(F.col("killer_placement").isNotNull() & F.col("victim_placement").isNotNull()).select(
        F.floor((F.col("killer_placement") - 1) / 10).cast("int").alias("killer_band"),
        F.floor((F.col("victim_placement") - 1) / 10).cast("int").alias("victim_band"))
    return with_share(count_by(df, ["killer_band", "victim_band"], "kills"), "kills", "share")


def kill_streaks(spark: SparkSession, base: str, gap_s: float = 60.0) -> DataFrame:
    """Longest run of kills at most ``gap_s`` apart for every killer in every match."""
    ev = events(spark, base, ["match_id", "killer_name", "time"])
    return longest_streaks(ev.where(F.col("killer_name").isNotNull()), ["match_id", "killer_name"], "time", gap_s)


def uncatalogued_causes(spark: SparkSession, base: str) -> DataFrame:
    """Stored causes that are not exactly a weapon code, and whether normalising fixes them."""
    ev = events(spark, base, ["killed_by"])
    codes = tables.weapon_catalog(spark, base).select(F.col("weapon_code").alias("killed_by")).distinct()
    stored = count_by(ev, ["killed_by"], "events")
    missing = join_small(stored, codes, on="killed_by", how="left_anti")
    norm = missing.withColumn("normalised", cause_key("killed_by"))
    fix = codes.select(F.col("killed_by").alias("normalised"), F.lit(True).alias("_hit"))
    out = join_small(norm, fix, on="normalised", how="left")
    return out.select("killed_by", "normalised",
                      F.when(F.col("killed_by").isNotNull(), F.coalesce(F.col("_hit"), F.lit(False))).alias("fixable"),
                      "events")


def approx_players_per_day(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct players per day (HyperLogLog++, relative standard error ``rsd``)."""
    # Bots become nulls, which are not counted, so a day with nobody else keeps its row.
    names = tables.kill_log(spark, base).select(
        F.to_date("event_time").alias("event_date"), F.explode(F.array("killer_name", "victim_name")).alias("name")
    ).withColumn("name", F.nullif("name", F.lit(BOT_NAME)))
    return names.groupBy("event_date").agg(F.approx_count_distinct("name", rsd).cast("double").alias("players_estimate"))


def activity_cube(spark: SparkSession, base: str) -> DataFrame:
    """Deaths, killers and matches by map, weapon category and five-minute phase, with every subtotal.

    ``by_map``, ``by_category`` and ``by_phase`` tell a total (false) from a value that
    is missing in the feed (true, and null).
    """
    codes = tables.weapon_catalog(spark, base).groupBy("weapon_code").agg(F.min("category").alias("category"))
    ev = events(spark, base, ["map", "killed_by", "time", "killer_name", "match_id"])
    dims = ["map", "category", "phase"]
    # Rows are counted together before the cube copies them to all eight groupings.
    counted = with_category(ev, codes).groupBy("map", "category", phase("time").alias("phase"), "killer_name", "match_id").count()
    return counted.cube(*dims).agg(
        *[(F.grouping(d) == 0).alias(f"by_{d}") for d in dims], F.sum("count").alias("deaths"),
        F.countDistinct("killer_name").alias("killers"), F.countDistinct("match_id").alias("matches")
    ).select(*[f"by_{d}" for d in dims], *dims, "deaths", "killers", "matches")


def frequent_killers_approx(spark: SparkSession, base: str, support: float = 0.001) -> DataFrame:
    """Killers with at least ``support`` of all kills, by a mergeable small-memory summary."""
    ev = events(spark, base, ["killer_name"]).where(F.col("killer_name").isNotNull())
    return heavy_hitters(ev, "killer_name", support=support).withColumnRenamed("estimate", "kills_estimate")


def _stats_players(spark: SparkSession, base: str) -> DataFrame:
    raw = st.distinct_rows(tables.match_player_stats(spark, base))
    return count_by(raw, ["match_id"], "stats_players")


def match_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per match in the feed: map, deaths by kind, killers, time span and stats players."""
    ev = events(spark, base, ["match_id", "map", "victim_name", "killer_name", "time"])
    per = ev.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("deaths"),
        F.count(F.when(F.col("victim_name") == BOT_NAME, 1)).alias("bot_deaths"),
        F.count(F.when(F.col("killer_name").isNull(), 1)).alias("env_deaths"),
        F.countDistinct("killer_name").alias("killers"),
        F.min("time").alias("first_death_s"), F.max("time").alias("last_death_s"))
    maps = count_by(ev.where(F.col("map").isNotNull()), ["match_id", "map"], "n")
    top_map = maps.groupBy("match_id").agg(F.min(F.struct((-F.col("n")).alias("k"), "map")).alias("m"))
    out = per.join(top_map, "match_id", "left").join(_stats_players(spark, base), "match_id", "left")
    return out.select("match_id", F.col("m.map").alias("map"), "deaths", "bot_deaths", "env_deaths", "killers",
                      "first_death_s", "last_death_s", F.coalesce("stats_players", F.lit(0)).alias("stats_players"))


def daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per day: matches and player rows in the stats; deaths, matches and killers in the feed."""
    raw = st.distinct_rows(tables.match_player_stats(spark, base))
    stats = raw.select(F.to_date(parse_match_date("date")).alias("day"), "match_id").where(F.col("day").isNotNull())
    s = stats.groupBy("day").agg(F.countDistinct("match_id").alias("stats_matches"),
                                 F.count(F.lit(1)).alias("stats_rows"))
    ev = events(spark, base, ["match_id", "killer_name", "event_time"])
    f = ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.countDistinct("match_id").alias("feed_matches"), F.count(F.lit(1)).alias("deaths"),
        F.countDistinct("killer_name").alias("killers"))
    out = s.join(f, "day", "full")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                               ["stats_matches", "stats_rows", "feed_matches", "deaths", "killers"]])


def match_kill_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per match in both tables: kills reported in the stats against kills recorded in the feed."""
    raw = st.distinct_rows(tables.match_player_stats(spark, base))
    k = measure("player_kills")
    s = raw.select("match_id", k.alias("k")).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("stats_players"),
        F.sum(F.when(F.col("k") >= 0, F.col("k"))).alias("stats_kills"),
        F.count(F.when(F.col("k").isNull() | (F.col("k") < 0), 1)).alias("n_missing_kills"))
    ev = events(spark, base, ["match_id", "killer_name"])
    f = ev.groupBy("match_id").agg(F.count(F.lit(1)).alias("log_deaths"),
                                   F.count("killer_name").alias("log_kills"))
    out = s.join(f, "match_id")
    return out.select("match_id", "stats_players", "stats_kills", "n_missing_kills", "log_deaths", "log_kills",
                      (F.col("stats_kills") - F.col("log_kills")).alias("difference"))


def orphan_matches(spark: SparkSession, base: str) -> DataFrame:
    """Match ids present in only one of the stats and the feed, with their row count there."""
    s = count_by(tables.match_player_stats(spark, base), ["match_id"], "s_rows")
    f = count_by(tables.kill_log(spark, base), ["match_id"], "f_rows")
    both = s.join(f, "match_id", "full")
    return both.where(F.col("s_rows").isNull() | F.col("f_rows").isNull()).select(
        "match_id", F.when(F.col("f_rows").isNull(), "stats_only").otherwise("kill_log_only").alias("side"),
        F.coalesce("s_rows", "f_rows").alias("n_rows"))


def player_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Handles stored in several spellings that differ only by case or surrounding spaces."""
    stats = tables.match_player_stats(spark, base).select(F.col("player_name").alias("name"))
    feed = tables.kill_log(spark, base).select(F.explode(F.array("killer_name", "victim_name")).alias("name"))
    names = stats.unionByName(feed).where(F.col("name").isNotNull() & (F.col("name") != BOT_NAME))
    per_name = count_by(names, ["name"], "n").withColumn("name_key", name_key("name"))
    per_key = per_name.groupBy("name_key").agg(
        F.array_sort(F.collect_list("name")).alias("variants"), F.sum("n").alias("rows"))
    return per_key.where(F.size("variants") >= 2).select("name_key", "variants", F.col("rows").cast("long").alias("rows"))


def weapon_share_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Each weapon's share of a week's kills and its change against the week before.

    Weeks start on Monday.  Every weapon has a row in every week with kills; the
    change is null after a week without any.
    """
    kills = (tables.kill_log(spark, base).where("killer_name is not null and killed_by is not null")
             .select(F.date_trunc("week", "event_time").cast("date").alias("week_start"), cause_key("killed_by").alias("weapon"), "event_id")
             .groupBy("week_start", "weapon").agg(F.countDistinct("event_id").alias("kills")))
    weeks = kills.groupBy("week_start").agg(F.sum("kills").alias("total"))
    first, last = weeks.agg(F.min("week_start"), F.max("week_start")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 7 days"))
    every = kills.select("weapon").distinct().select("weapon", F.explode(calendar).alias("week_start")).join(weeks, "week_start")
    counts = every.join(kills, ["week_start", "weapon"], "left").select(
        "week_start", "weapon", F.coalesce("kills", F.lit(0)).alias("kills"), (F.coalesce("kills", F.lit(0)) / F.col("total")).alias("share"))
    by_week = Window.partitionBy("weapon").orderBy("week_start")
    change = F.when(F.date_diff("week_start", F.lag("week_start").over(by_week)) == 7, F.col("share") - F.lag("share").over(by_week))
    return counts.withColumn("share_change", change)
