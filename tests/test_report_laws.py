"""Laws of reports without an exact SQL statement: held-out accuracy, round trips, sums."""

from collections import Counter

from pyspark.sql import functions as F

from dropzone.operators import models as m
from dropzone.plans import feed_reports, model_reports, stats_reports
from dropzone.sources import tables


def test_frequent_killers_against_exact_counts(spark, sf001):
    ev = feed_reports.events(spark, sf001, ["killer_name"]).where(F.col("killer_name").isNotNull())
    truth = Counter({r.killer_name: r.n for r in ev.groupBy("killer_name").agg(F.count(F.lit(1)).alias("n")).collect()})
    k = sum(truth.values())
    got = {r.killer_name: r.kills_estimate for r in feed_reports.frequent_killers_approx(spark, sf001).collect()}
    for name, c in truth.items():
        if c >= 0.001 * k:
            assert name in got
        if c < 0.0005 * k:
            assert name not in got
    for name, est in got.items():
        assert abs(est - truth[name]) <= 0.0005 * k


def _majority_test_share(spark, sf001, shard=None):
    raw = tables.match_player_stats(spark, sf001)
    if shard:
        raw = raw.where(F.col("source_file") == shard)
    _, test = m.split_70_30(model_reports._labelled(raw, exact=False))
    counts = [r[1] for r in test.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def test_classifiers_beat_the_majority_tier_on_held_out_rows(spark, sf001):
    share = _majority_test_share(spark, sf001)
    for fn in (model_reports.placement_logistic_eval, model_reports.placement_logistic_no_leak,
               model_reports.placement_naive_bayes_no_leak):
        r = fn(spark, sf001).first()
        assert r.accuracy >= share, fn.__name__
    r = model_reports.placement_naive_bayes_eval(spark, sf001).first()
    assert r.accuracy >= _majority_test_share(spark, sf001, "agg_shard_1.csv")


def test_logistic_metrics_are_consistent(spark, sf001):
    r = model_reports.placement_logistic_eval(spark, sf001).first()
    assert abs(r.rmse ** 2 - r.mse) < 1e-12
    assert 0 <= r.mae <= r.rmse + 1e-12


def test_clean_table_and_quarantine_cover_every_row(spark, sf001):
    clean = stats_reports.stats_clean_table(spark, sf001)
    bad = stats_reports.stats_quarantine(spark, sf001)
    total = tables.match_player_stats(spark, sf001).count()
    assert clean.agg(F.sum("n_copies")).first()[0] + bad.count() == total
    assert bad.where(F.size("failing_columns") == 0).count() == 0


def test_play_style_assignments_and_profiles(spark, sf001):
    assigned = model_reports.play_style_assignments(spark, sf001)
    clusters = {r.cluster: r.n_players for r in model_reports.play_style_clusters(spark, sf001).collect()}
    counted = {r.cluster: r["count"] for r in assigned.groupBy("cluster").count().collect()}
    assert counted == clusters
    profiles = model_reports.play_style_profiles(spark, sf001)
    sums = profiles.groupBy("cluster", "dimension").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_elbow_costs(spark, sf001):
    rows = model_reports.play_style_elbow(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 9))
    assert all(r.within_cost > 0 for r in rows)
    assert rows[-1].within_cost < rows[0].within_cost
