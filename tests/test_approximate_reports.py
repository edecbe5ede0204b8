"""Reports with approximate answers stay within their stated error against exact brute force."""

import math

from pyspark.sql import functions as F

from dropzone.functions.measures import BOT_NAME, measure, walk_per_ride
from dropzone.plans import feed_reports, model_reports, stats_reports
from dropzone.sources import stats as st
from dropzone.sources import tables


def rank_ok(values, v, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    # Some rank of v in [lo, hi] must lie within slack of the target rank.
    return lo - slack <= target <= hi + slack


def test_survival_quantiles_rank_error(spark, sf001):
    raw = tables.match_player_stats(spark, sf001)
    df = raw.select(st.mode_key().alias("m"), measure("player_survive_time").alias("t")).where(
        F.col("m").isNotNull() & (F.col("t") >= 0))
    data = {}
    for r in df.collect():
        data.setdefault(r.m, []).append(r.t)
    got = stats_reports.approx_survival_quantiles(spark, sf001).collect()
    assert len(got) == 5 * len(data)
    for r in got:
        vals = data[r.match_mode]
        assert rank_ok(vals, r.survive_time, r.q, 0.001 * len(vals) + 1)


def test_vsf_quantiles_rank_error(spark, sf001):
    raw = tables.match_player_stats(spark, sf001)
    ride, walk = measure("player_dist_ride"), measure("player_dist_walk")
    df = raw.select(measure("party_size").alias("p"), walk_per_ride(ride, walk).alias("r")).where(
        F.col("p").isNotNull() & F.col("r").isNotNull())
    data = {}
    for r in df.collect():
        data.setdefault(r.p, []).append(r.r)
    for r in stats_reports.approx_vsf_quantiles(spark, sf001).collect():
        vals = data[r.party_size]
        assert r.n_rows == len(vals)
        assert rank_ok(vals, r.median, 0.5, 0.001 * len(vals) + 1)
        assert rank_ok(vals, r.p90, 0.9, 0.001 * len(vals) + 1)


def test_players_per_day_within_ten_percent(spark, sf001):
    feed = tables.kill_log(spark, sf001)
    names = feed.select(F.to_date("event_time").alias("d"), F.explode(F.array("killer_name", "victim_name")).alias("n"))
    exact = {r.d: r.c for r in names.where(F.col("n").isNotNull() & (F.col("n") != BOT_NAME)).groupBy("d").agg(
        F.countDistinct("n").alias("c")).collect()}
    got = {r.event_date: r.players_estimate for r in feed_reports.approx_players_per_day(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, c in exact.items():
        assert abs(got[d] - c) <= 0.1 * c


def test_placement_tier_cut_ranks(spark, sf001):
    raw = tables.match_player_stats(spark, sf001)
    vals = [r.p for r in raw.select(measure("team_placement").alias("p")).where("p >= 0").collect()]
    rows = model_reports.placement_tiers(spark, sf001).orderBy("tier").collect()
    cuts = [r.lower for r in rows if r.lower is not None]
    n = len(vals)
    for c, q in zip(cuts, (1 / 3, 2 / 3)):
        assert rank_ok(vals, c, q, 0.001 * n + 1)
    for r in rows:
        inside = sum(1 for v in vals if (r.lower is None or v >= r.lower) and (r.upper is None or v < r.upper))
        assert inside == r.n_rows


def test_split_sizes_add_up(spark, sf001):
    rows = {r.split: r.n_rows for r in model_reports.train_test_split_sizes(spark, sf001).collect()}
    raw = tables.match_player_stats(spark, sf001)
    df = raw.select(*[measure(c).alias(c) for c in ["player_dmg", "player_survive_time", "team_placement"]])
    kept = df.where(st.usable(df, ["player_dmg", "player_survive_time", "team_placement"])).count()
    assert rows["train"] + rows["test"] == kept
    assert abs(rows["train"] / kept - 0.7) <= 0.05
