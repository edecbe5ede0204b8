"""Trades, zones, progressions, cohorts and forecasts against plain Python on small or stored data."""

import datetime as dt
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropzone.operators import neighbours
from dropzone.operators.models import survival_factors
from dropzone.operators.neighbours import nearest_neighbours
from dropzone.plans import export_reports, feed_reports, map_reports, model_reports, pattern_reports, player_reports
from dropzone.sources import tables


def test_area_label_must_end_with_its_number(spark, tmp_path):
    labels = ["Bin 7", "Bin 7\n", "Bin 07", "Bin 7 ", "Bin 123456789012"]
    lines = [("f", 1, "header")] + [("f", i + 2, ",".join(["x"] * 13 + [f'"{label}"', "1"])) for i, label in enumerate(labels)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(str(tmp_path / "death_export.parquet"))
    grid = export_reports.risk_area_grid(spark, str(tmp_path))
    assert sum(sum(v for name, v in r.asDict().items() if name != "grid_row") for r in grid.collect()) == 1


def test_zones_match_a_flood_fill(spark, sf001):
    maps = {r.map_name: r.extent_cm for r in tables.arena_maps(spark, sf001).collect()}
    counts = defaultdict(Counter)
    for r in feed_reports.events(spark, sf001, ["map", "victim_position_x", "victim_position_y"]).collect():
        x, y = r.victim_position_x, r.victim_position_y
        if r.map in maps and x is not None and y is not None and 0 <= x < maps[r.map] and 0 <= y < maps[r.map] and (x, y) != (0, 0):
            counts[r.map][int(y // 10000), int(x // 10000)] += 1
    expected = {}
    for name, cells in counts.items():
        total = sum(cells.values())
        dense = {c for c, n in cells.items() if n >= 3 * total / (maps[name] / 10000) ** 2}
        while dense:
            zone, border = set(), {min(dense)}
            while border:
                zone |= border
                border = {c for c in dense - zone if any(max(abs(c[0] - z[0]), abs(c[1] - z[1])) == 1 for z in border)}
            dense -= zone
            deaths = sum(cells[c] for c in zone)
            expected[name, *min(zone)] = (len(zone), deaths, pytest.approx(deaths / total))
    found = {(r.map, r.first_row, r.first_column): (r.cells, r.deaths, r.death_share) for r in map_reports.death_clusters(spark, sf001).collect()}
    assert found == expected and found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_progressions_match_counted_histories(spark, folder, request):
    base = request.getfixturevalue(folder)
    histories = defaultdict(lambda: defaultdict(set))
    for r in tables.kill_log(spark, base).where("killer_name IS NOT NULL AND killed_by IS NOT NULL").collect():
        histories[r.match_id, r.killer_name][r.time].add(r.killed_by.strip(" ").lower())
    freq = Counter()
    for steps in histories.values():
        found = set()
        for n in range(2, len(steps) + 1):
            for moments in itertools.combinations(sorted(steps), n):
                found |= set(itertools.product(*(steps[t] for t in moments)))
        freq.update(found)
    least = math.ceil(0.01 * len(histories))
    got = {tuple(r.causes): (r.freq, r.support) for r in pattern_reports.weapon_progressions(spark, base).collect()}
    assert got == {causes: (n, pytest.approx(n / len(histories))) for causes, n in freq.items() if n >= least}


def test_periods_are_answered_from_stored_days(spark, sf001, tmp_path):
    feed = tables.kill_log(spark, sf001).cache()
    table = str(tmp_path / "days")
    late = F.col("ingested_at") > F.expr("event_time + INTERVAL 1 HOUR")
    for part in (feed.where(~late), feed.where(late), feed.where(late)):
        player_reports.add_player_days(part, table)
    by_day = defaultdict(set)
    for r in feed.select(F.to_date("event_time").alias("day"), "killer_name", "victim_name").collect():
        by_day[r.day] |= {r.killer_name, r.victim_name} - {None, "ai_bot"}
    found = {(r.last_date, r.period_days): r.players_estimate for r in player_reports.players_in_periods(spark, table, [7, 28]).collect()}
    assert set(found) == {(day, n) for day in by_day for n in (7, 28)}
    for (last, n), estimate in found.items():
        exact = len(set().union(*(by_day.get(last - dt.timedelta(days=i), set()) for i in range(n))))
        assert estimate == pytest.approx(exact, rel=0.05)


def test_days_with_bots_only_keep_their_row(spark, tmp_path):
    day = dt.datetime(2026, 3, 2, 12)
    rows = [(1, day, None, "ai_bot"), (2, day + dt.timedelta(days=1), "a", "b")]
    spark.createDataFrame(rows, "event_id bigint, event_time timestamp, killer_name string, victim_name string").write.parquet(
        str(tmp_path / "kill_log.parquet"))
    assert sorted(r.players_estimate for r in feed_reports.approx_players_per_day(spark, str(tmp_path)).collect()) == [0, 2]
    assert sorted(r.players_estimate for r in player_reports.players_any_period(spark, str(tmp_path)).collect()) == [0, 0, 2, 2]


def test_forecasts_add_up_and_learn(spark, sf001):
    rows = model_reports.win_forecast(spark, sf001).collect()
    matches = defaultdict(list)
    for r in rows:
        matches[r.match_id].append(r)
    assert all(sum(r.win_probability for r in teams) == pytest.approx(1) and len(teams) == teams[0].teams_alive for teams in matches.values())
    held_out = [teams for teams in matches.values() if teams[0].held_out and sum(r.won for r in teams) == 1]
    loss = [-math.log(r.win_probability) - math.log(len(teams)) for teams in held_out for r in teams if r.won]
    assert len(loss) > 10 and sum(loss) / len(loss) < 0.1


def test_selected_model_is_kept(spark, sf0001, tmp_path):
    raw = tables.match_player_stats(spark, sf0001)
    rows = model_reports.select_placement_model(raw, str(tmp_path / "kept")).collect()
    assert len(rows) == 15 and len({r.candidate for r in rows if r.chosen}) == 1
    mean = {name: sum(r.accuracy for r in rows if r.candidate == name) for name in {r.candidate for r in rows}}
    assert max(mean.values()) == mean[next(r.candidate for r in rows if r.chosen)]
    assert len({sum(r.n_test for r in rows if r.candidate == name) for name in mean}) == 1
    assert model_reports.score_placements(raw, str(tmp_path / "kept")).where("predicted_tier BETWEEN 0 AND 2").count() > 0


def test_most_neighbours_are_the_nearest(spark, sf001):
    found = defaultdict(list)
    for r in player_reports.similar_players(spark, sf001).orderBy("player_name", "rank").collect():
        found[r.player_name].append(r)
    rows = [r.asDict() for r in tables.match_player_stats(spark, sf001).drop("source_file").distinct().collect()]
    styles = defaultdict(list)
    for r in rows:
        try:
            values = [float(r[c].strip(" ")) for c in player_reports.STYLE_MEASURES]
        except (AttributeError, ValueError):
            continue
        if r["player_name"] is not None and all(v >= 0 for v in values):
            styles[r["player_name"]].append(values)
    names = sorted(styles)
    points = np.array([np.mean(styles[name], axis=0) for name in names])
    points /= points.std(axis=0)
    place = {name: i for i, name in enumerate(names)}
    assert set(found) == set(names)
    good = 0
    for name, near in found.items():
        apart = np.sqrt(((points - points[place[name]]) ** 2).sum(axis=1))
        apart[place[name]] = np.inf
        fifth = np.partition(apart, 4)[4]
        assert [r.rank for r in near] == [1, 2, 3, 4, 5] and len({r.neighbour for r in near} - {name}) == 5
        assert [r.distance for r in near] == pytest.approx([apart[place[r.neighbour]] for r in near], abs=1e-9)
        good += sum(r.distance <= fifth + 1e-9 for r in near)
    assert good >= 0.9 * 5 * len(names)


def test_neighbours_among_more_points_than_a_block(spark):
    rng = np.random.default_rng(5)
    points = np.exp(rng.normal(size=(9000, 7)) / 2) * 2
    points[:3000] = points[0]  # a crowd of equal points
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(points.tolist())], "name string, place array<double>")
    found = {r.name: r.far for r in nearest_neighbours(df, "name", "place", 5).groupBy("name").agg(F.max("distance").alias("far"), F.count("*").alias("n")).where("n = 5").collect()}
    assert len(found) == 9000
    good = 0
    for i in range(0, 9000, 10):
        apart = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        apart[i] = np.inf
        good += found[str(i)] <= np.partition(apart, 4)[4] + 1e-6
    assert good >= 0.9 * 900


def test_survival_factors_recover_planted_effects(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, 4000)) + 5
    life = np.exp(0.5 * x - 0.2 * y) * rng.weibull(1.5, 4000)
    end = np.quantile(life, 0.8)
    rows = [(float(a), float(b), 1.0, float(min(t, end)), float(t < end)) for a, b, t in zip(x, y, life)]
    df = spark.createDataFrame(rows, "x double, y double, same double, life double, died double")
    factors, n = survival_factors(df, ["x", "y", "same"], "life", "died")
    assert n == 4000 and factors["same"] == 1
    assert factors["x"] == pytest.approx(math.exp(0.5), rel=0.05) and factors["y"] == pytest.approx(math.exp(-0.2), rel=0.05)
    assert survival_factors(df.limit(0), ["x"], "life", "died") == ({}, 0)


def test_tasks_grow_with_the_points_they_compare(spark, monkeypatch, capsys):
    monkeypatch.setattr(neighbours, "TASK_PLACES", 100)
    points = [(str(i), [float(i), float(i * i % 97)]) for i in range(400)]
    nearest_neighbours(spark.createDataFrame(points, "name string, place array<double>"), "name", "place", 2).explain()
    tasks = re.search(r"rangepartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    assert int(tasks.group(1)) == 400 * neighbours.TURNS // 100
