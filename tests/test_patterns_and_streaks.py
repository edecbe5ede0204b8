"""Association rules, kill streaks and the heavy-hitter summary against brute force."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dropzone.operators.patterns import mine, tagged_basket
from dropzone.operators.sketches import heavy_hitters
from dropzone.operators.streaks import longest_streaks

# Made-up deaths for the test.
DEATHS = [("m1", "rifle"), ("m1", "rifle"), ("m1", "smg"), ("m2", "rifle"), ("m2", "smg"), ("m3", "rifle")]


def test_row_baskets(spark):
    df = spark.createDataFrame(DEATHS, "match_id string, killed_by string")
    itemsets, rules = mine(df.select(tagged_basket(["match_id", "killed_by"]).alias("items")), 0.1, 0.3)
    assert itemsets.count() == 10
    got = {(tuple(r.antecedent), r.consequent): r.confidence for r in rules.collect()}
    assert len(got) == 8
    assert got[(("match_id=m3",), "killed_by=rifle")] == pytest.approx(1.0)
    assert (("killed_by=rifle",), "match_id=m2") not in got


def test_null_values_give_no_item(spark):
    df = spark.createDataFrame([("m1", None), (None, None)], "match_id string, killed_by string")
    got = [r[0] for r in df.select(tagged_basket(["match_id", "killed_by"])).collect()]
    assert got == [["match_id=m1"], []]


def test_match_baskets(spark):
    df = spark.createDataFrame(DEATHS, "match_id string, killed_by string")
    baskets = df.groupBy("match_id").agg(F.collect_set("killed_by").alias("items"))
    itemsets, rules = mine(baskets, 0.1, 0.3)
    assert sorted((tuple(r.items), r.freq) for r in itemsets.collect()) == [
        (("rifle",), 3), (("rifle", "smg"), 2), (("smg",), 2)]
    got = {(tuple(r.antecedent), r.consequent): r.confidence for r in rules.collect()}
    assert got == {(("rifle",), "smg"): pytest.approx(2 / 3), (("smg",), "rifle"): pytest.approx(1.0)}


def test_longest_streaks(spark):
    rows = [("m", "a", t) for t in (0.0, 30.0, 100.0, 150.0, 200.0, 400.0)] + [("m", "b", 5.0), ("n", "a", 1.0)]
    df = spark.createDataFrame(rows, "match_id string, killer_name string, time double")
    got = {(r.match_id, r.killer_name): (r.kills, r.longest_streak, r.streak_start_s)
           for r in longest_streaks(df, ["match_id", "killer_name"], "time", 60.0).collect()}
    assert got == {("m", "a"): (6, 3, 100.0), ("m", "b"): (1, 1, 5.0), ("n", "a"): (1, 1, 1.0)}


def test_equal_streaks_keep_the_earliest(spark):
    rows = [("m", "a", t) for t in (0.0, 10.0, 500.0, 510.0)]
    df = spark.createDataFrame(rows, "match_id string, killer_name string, time double")
    r = longest_streaks(df, ["match_id", "killer_name"], "time", 60.0).first()
    assert (r.longest_streak, r.streak_start_s) == (2, 0.0)


def test_heavy_hitters_guarantees(spark):
    # A skewed made-up name column: one name holds a third of all rows.
    names = ["hot"] * 10000 + [f"warm{i}" for i in range(10) for _ in range(60)] + \
            [f"mild{i}" for i in range(20) for _ in range(12)] + [f"cold{i}" for i in range(19160)]
    df = spark.createDataFrame([(n,) for n in names], "killer_name string").repartition(6)
    n = len(names)
    truth = Counter(names)
    got = {r.killer_name: r.estimate for r in heavy_hitters(df, "killer_name", support=0.001).collect()}
    for name, c in truth.items():
        if c >= 0.001 * n:
            assert name in got
        if c < 0.0005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - truth[name]) <= 0.0005 * n


def test_loadout_itemsets_and_rules_by_brute_force(spark, sf001):
    import math
    from itertools import combinations

    from dropzone.plans import pattern_reports

    baskets = [tuple(r.items) for r in pattern_reports.loadout_baskets(spark, sf001).collect()]
    baskets = [b for b in baskets if b]
    n = len(baskets)
    need = math.ceil(0.01 * n)
    counts = Counter()
    for b in baskets:
        for size in range(1, len(b) + 1):
            for sub in combinations(sorted(b), size):
                counts[sub] += 1
    frequent = {k: v for k, v in counts.items() if v >= need}
    got = {tuple(r.items): r.freq for r in pattern_reports.loadout_itemsets(spark, sf001).collect()}
    assert got == frequent
    want_rules = {}
    for items, freq in frequent.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(i for i in items if i != c)
            conf = freq / frequent[ante]
            if conf >= 0.3:
                want_rules[(ante, c)] = (conf, conf / (frequent[(c,)] / n))
    got_rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift)
                 for r in pattern_reports.loadout_rules(spark, sf001).collect()}
    assert set(got_rules) == set(want_rules)
    for k, (conf, lift) in want_rules.items():
        assert got_rules[k][0] == pytest.approx(conf)
        assert got_rules[k][1] == pytest.approx(lift)


def test_streaks_cross_time_buckets_and_survive_hot_instants(spark):
    # Made-up kill times: runs that straddle the bucket edges, and a burst of
    # many kills at one instant.
    times = [590.0, 640.0, 690.0, 1190.0, 1210.0, 1300.0] + [2000.0] * 500 + [2050.0]
    df = spark.createDataFrame([("m", "a", t) for t in times], "match_id string, killer_name string, time double")
    for bucket in (60.0, 600.0, 10_000.0):
        r = longest_streaks(df, ["match_id", "killer_name"], "time", 60.0, bucket_s=bucket).first()
        assert (r.kills, r.longest_streak, r.streak_start_s) == (len(times), 501, 2000.0)
    small = spark.createDataFrame([("m", "a", t) for t in times[:6]], "match_id string, killer_name string, time double")
    r = longest_streaks(small, ["match_id", "killer_name"], "time", 60.0, bucket_s=60.0).first()
    assert (r.longest_streak, r.streak_start_s) == (3, 590.0)
