"""Player strength, the enriched export, ratio files and batch scoring."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropzone.operators import strength
from dropzone.operators.ranking import with_mean_rank
from dropzone.operators.strength import network_strength
from dropzone.plans import export_reports, map_reports, model_reports, player_reports, stats_reports
from dropzone.sources import tables


def solved_strength(wins, damping=0.85):
    """The strengths as the solution of their linear equations."""
    players = sorted({p for w, l, _ in wins for p in (w, l)})
    at = {p: i for i, p in enumerate(players)}
    size = len(players)
    to = np.zeros((size, size))
    for winner, loser, n in wins:
        to[at[winner], at[loser]] += n
    lost = to.sum(axis=0)
    to = np.where(lost > 0, to / np.where(lost > 0, lost, 1), 1 / size)
    return dict(zip(players, np.linalg.solve(np.eye(size) - damping * to, np.full(size, (1 - damping) / size))))


@pytest.mark.parametrize("wins", [
    [("a", "b", 3), ("b", "c", 1), ("a", "c", 2), ("d", "a", 1), ("e", "f", 1)],
    [("a", "b", 1), ("b", "a", 1)],
    [("a", "b", 1)] + [("a", f"p{i}", 1) for i in range(30)] + [("b", "a", 5)],
])
def test_strength_solves_its_equations(spark, wins):
    got = {r.player: r.strength for r in network_strength(spark.createDataFrame(wins, "winner string, loser string, n long")).collect()}
    want = solved_strength(wins)
    assert got.keys() == want.keys()
    assert all(abs(got[p] / want[p] - 1) < 1e-3 for p in want)


def test_strength_of_the_feed_keeps_its_laws(spark, sf0001):
    rows = player_reports.player_strength(spark, sf0001).collect()
    assert abs(sum(r.strength for r in rows) - 1) < 1e-9
    assert sum(r.wins for r in rows) == sum(r.losses for r in rows) > 0
    unbeaten = {r.strength for r in rows if not r.wins}
    assert len(unbeaten) == 1 and min(r.strength for r in rows) in unbeaten


def test_strength_without_wins_is_empty(spark):
    assert network_strength(spark.createDataFrame([], "winner string, loser string, n long")).count() == 0


def test_mean_ranks_of_ties_and_wide_values(spark):
    values = [0.0, 0.0, 0.0, 1e-9, 1.0, 1.0000001, 7.0, 7.0, 1e12, float("inf")]
    counts = spark.createDataFrame([("g", v) for v in values], "g string, v double").groupBy("g", "v").agg(F.count("*").alias("n"))
    got = {r.v: r.rank for r in with_mean_rank(counts, ["g"], "v", "n", "rank").collect()}
    assert got == {v: 1 + sum(x < v for x in values) + (values.count(v) - 1) / 2 for v in values}


def test_enriched_deaths_can_be_counted_from_their_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "deaths.csv")
    map_reports.run_death_enrichment_job(spark, sf0001, out)
    deaths = map_reports.death_enrichment(spark, sf0001)
    counted = export_reports.run_risk_area_job(spark, out, str(tmp_path / "risk"))
    want = deaths.groupBy(F.coalesce("area_bin", F.lit("NA"))).count()
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, want.collect()))
    angles = export_reports.run_vantage_job(spark, out, str(tmp_path / "angles"))
    assert angles.agg(F.sum("death_count")).first()[0] == deaths.count()
    missing = angles.where("angle = 'NA'").first()
    assert missing.death_count == deaths.where("vantage_angle IS NULL").count()


def test_ratio_files_count_like_the_stats(spark, sf0001, tmp_path):
    written, counted = str(tmp_path / "ratios"), str(tmp_path / "counts")
    stats_reports.run_vsf_export_job(spark, [os.path.join(sf0001, "match_player_stats.parquet")], written, fmt="parquet")
    stats_reports.run_vsf_count_job(spark, written, counted)
    lines = [line.value.split("\t") for line in spark.read.text(counted).collect()]
    want = {r.vsf_bucket: r.player_count for r in stats_reports.vsf_histogram(spark, sf0001).collect()}
    assert {label: int(n) for label, n in lines} == want
    # Made-up lines: half-up on the text, an exponent, no number, a missing field.
    odd = tmp_path / "odd.csv"
    odd.write_text("a,b,c\n1,1,1.005\n1,1,1.0E-4\n1,1,many\n1,1\n")
    got = {r.vsf_bucket: r.player_count for r in stats_reports.vsf_file_counts(spark, str(odd)).collect()}
    assert got == {"1.01": 1, "0.00": 1, "NA": 2}


def test_saved_placement_model_scores_the_other_shard(spark, sf001):
    scored = model_reports.placement_batch_scoring(spark, sf001).persist()
    assert scored.where("abs(aggregate(probabilities, 0D, (a, p) -> a + p) - 1) > 1e-9 OR size(probabilities) <> 3").isEmpty()
    assert scored.where("probabilities[predicted_tier] < array_max(probabilities)").isEmpty()
    assert scored.groupBy("player_dmg", "player_survive_time").agg(F.countDistinct("predicted_tier").alias("n")).where("n > 1").isEmpty()
    shard = tables.match_player_stats(spark, sf001).where("source_file = 'agg_shard_2.csv'")
    usable = shard.where("try_cast(trim(player_dmg) AS double) >= 0 AND try_cast(trim(player_survive_time) AS double) >= 0 "
                         "AND trim(player_dmg) <> 'NaN' AND trim(player_survive_time) <> 'NaN'")
    assert scored.count() == usable.count()


def test_style_reports_share_a_saved_model(spark, sf0001, tmp_path):
    fitted = sorted(map(tuple, model_reports.play_style_assignments(spark, sf0001).collect()), key=repr)
    model_reports.train_play_styles(tables.match_player_stats(spark, sf0001)).save(str(tmp_path / "styles"))
    spark.conf.set(model_reports.STYLE_MODEL_CONF, str(tmp_path / "styles"))
    try:
        assert sorted(map(tuple, model_reports.play_style_assignments(spark, sf0001).collect()), key=repr) == fitted
    finally:
        spark.conf.unset(model_reports.STYLE_MODEL_CONF)


def test_strength_settles_within_few_rounds(spark, monkeypatch):
    # A made-up network in which a few players beat most others.
    dice = np.random.default_rng(3)
    pairs = {(f"p{int(200 * a * a)}", f"p{int(200 * b)}") for a, b in dice.random((900, 2))}
    wins = [(a, b, 1 + (len(a + b) % 3)) for a, b in sorted(pairs) if a != b]
    rounds = []
    monkeypatch.setattr(strength, "_handed_on", lambda *args, one=strength._handed_on: rounds.append(1) or one(*args))
    got = {r.player: r.strength for r in network_strength(spark.createDataFrame(wins, "winner string, loser string, n long")).collect()}
    want = solved_strength(wins)
    assert max(abs(got[p] / want[p] - 1) for p in want) < 1e-3
    assert len(rounds) <= 25
