"""Model operators against hand-checkable inputs."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from dropzone.operators import models as m


def test_exact_and_approx_tertiles(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 10)], "p double")
    assert m.exact_tertiles(df, "p") == [3.0, 6.0]
    assert m.approx_tertiles(df, "p") == [3.0, 6.0]
    tiers = [r[0] for r in df.orderBy("p").select(m.tier("p", [3.0, 6.0])).collect()]
    assert tiers == [0, 0, 1, 1, 1, 2, 2, 2, 2]


def test_equal_cut_points_merge(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "p double")
    assert m.exact_tertiles(df, "p") == [1.0]
    report = m.tier_report(df, "p", [1.0]).orderBy("tier").collect()
    assert [(r.tier, r.lower, r.upper, r.n_rows) for r in report] == [(0, None, 1.0, 0), (1, 1.0, None, 3)]


def test_tier_report_counts_add_up(spark, sf001):
    from dropzone.plans.model_reports import placement_tiers

    rows = placement_tiers(spark, sf001).collect()
    from dropzone.functions.measures import measure
    from dropzone.sources import tables

    n = tables.match_player_stats(spark, sf001).where(measure("team_placement") >= 0).count()
    assert sum(r.n_rows for r in rows) == n
    assert rows[0].lower is None and rows[-1].upper is None


def test_error_metrics_both_orders(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 2), (2, 2), (2, 2)], "label int, prediction int")
    sound = m.classification_metrics(df).first()
    assert sound.mse == pytest.approx(1 / 3)
    assert sound.rmse == pytest.approx(0.577350, abs=1e-6)
    assert sound.mae == pytest.approx(1 / 3)
    assert sound.r2 == pytest.approx(0.5)
    assert sound.explained_variance == pytest.approx(1.0)
    assert sound.accuracy == pytest.approx(2 / 3)
    swapped = m.classification_metrics(df, "prediction", "label").first()
    assert swapped.r2 == pytest.approx(2 / 3)
    assert swapped.explained_variance == pytest.approx(2 / 3)


def test_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(1, 0), (1, 1)], "label int, prediction int")
    assert m.classification_metrics(df).first().r2 is None


def test_planted_clusters_are_recovered(spark):
    pts = [(float(x), float(y)) for x in (0, 100) for y in (0, 2, 100, 102)]
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(pts, "x double, y double"))
    model = m.fit_styles(df, k=4, seed=1)
    centres = sorted(tuple(float(v) for v in c) for c in model.clusterCenters())
    assert centres == [(0.0, 1.0), (0.0, 101.0), (100.0, 1.0), (100.0, 101.0)]
    scored = model.transform(df)
    assert m.silhouette(scored) == pytest.approx(0.999596, abs=1e-6)
    numbers = sorted(r[0] for r in scored.select(m.numbered_clusters(model)).distinct().collect())
    assert numbers == [1, 2, 3, 4]


def test_styles_are_fitted_in_blocks(spark):
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame([(float(x),) for x in range(8)], "x double"))
    assert m.fit_styles(df, k=2).getSolver() == "block"


def test_later_style_passes_read_only_rows_near_borders(spark, monkeypatch):
    x = np.random.default_rng(5).uniform(size=(20000, 2)) * [9.0, 1.0]
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(x.tolist(), "x double, y double").repartition(4)).select("features").persist()
    read, style_sums = [], m._style_sums

    def counted(rows, centres, reach=None):
        sums = style_sums(rows, centres, reach)
        if reach is None:
            read.append(sums[:, 0].sum())
        return sums

    monkeypatch.setattr(m, "_style_sums", counted)
    monkeypatch.setattr(m, "WHOLE_PASSES", 1)
    centres = np.array(m.fit_styles(df, k=4).clusterCenters())
    df.unpersist()
    nearest = np.square(x[:, None] - centres).sum(axis=2).argmin(axis=1)
    assert np.allclose(centres, [x[nearest == i].mean(axis=0) for i in range(4)], rtol=0, atol=1e-9)
    assert len(read) > 10 and np.median(read) < len(x) / 4


def test_style_passes_over_few_rows_start_few_tasks(spark, monkeypatch):
    x = np.random.default_rng(5).uniform(size=(5000, 2)) * [9.0, 1.0]
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(x.tolist(), "x double, y double").repartition(6)).select("features").persist()
    tasks, style_sums = [], m._style_sums

    def counted(rows, centres, reach=None):
        tasks.append(rows.rdd.getNumPartitions())
        return style_sums(rows, centres, reach)

    monkeypatch.setattr(m, "_style_sums", counted)
    monkeypatch.setattr(m, "WHOLE_PASSES", 1)
    m.fit_styles(df, k=4)
    df.unpersist()
    assert tasks[0] == 6 and tasks[-1] == 1


def test_single_group_has_no_silhouette(spark):
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, prediction int"))
    assert m.silhouette(df) is None


def test_split_is_disjoint_complete_and_near_70_30(spark):
    df = spark.range(20000).withColumn("v", F.col("id") % 7)
    train, test = m.split_70_30(df)
    a = {r[0] for r in train.select("id").collect()}
    b = {r[0] for r in test.select("id").collect()}
    assert not (a & b)
    assert len(a) + len(b) == 20000
    assert abs(len(a) / 20000 - 0.7) < 0.01


def test_placement_models_beat_the_majority_tier(spark, sf001):
    from dropzone.plans import model_reports

    for fn in (model_reports.placement_logistic_eval, model_reports.placement_naive_bayes_no_leak):
        r = fn(spark, sf001).first()
        assert r.n_train > 0 and r.n_test > 0
        assert abs(r.n_train / (r.n_train + r.n_test) - 0.7) < 0.05
        assert r.accuracy >= 0.3


def test_play_style_clusters_are_a_fixed_point(spark, sf001):
    from dropzone.plans.model_reports import play_style_clusters

    rows = play_style_clusters(spark, sf001).orderBy("cluster").collect()
    assert [r.cluster for r in rows] == [1, 2, 3, 4]
    centres = [tuple(r[c] for c in rows[0].__fields__[1:10]) for r in rows]
    assert centres == sorted(centres)
    assert len({r.silhouette for r in rows}) == 1 and -1 <= rows[0].silhouette <= 1
    assert all(r.n_dropped == rows[0].n_dropped for r in rows)


def test_play_style_model_is_a_fixed_point_by_brute_force(spark, sf001):
    import numpy as np

    from dropzone.plans.model_reports import fit_play_styles

    scored, _, _ = fit_play_styles(spark, sf001)
    rows = scored.select("features", "prediction").collect()
    x = np.array([r.features.toArray() for r in rows])
    label = np.array([r.prediction for r in rows])
    means = np.array([x[label == k].mean(axis=0) for k in range(4)])
    nearest = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == label).mean() == 1.0


def test_three_tiers_keep_the_literal_rule_for_equal_cuts(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.0,), (2.0,)], "p double")
    got = [r[0] for r in df.select(m.three_tiers("p", 1.0, 1.0)).collect()]
    assert got == [0, 2, 2, 2]
    assert m.exact_cut_points(spark.createDataFrame([(1.0,)] * 3, "p double"), "p") == (1.0, 1.0)


def test_exact_cut_points_follow_the_definition(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as hs

    @settings(max_examples=25, deadline=None)
    @given(hs.lists(hs.integers(min_value=0, max_value=8), min_size=1, max_size=15))
    def check(values):
        df = spark.createDataFrame([(float(v),) for v in values], "p double")
        n = len(values)

        def smallest_with_share(p):
            return next(float(v) for v in sorted(set(values)) if sum(1 for x in values if x <= v) >= p * n)

        assert m.exact_cut_points(df, "p") == (smallest_with_share(1 / 3), smallest_with_share(2 / 3))

    check()


def test_index_strings_agrees_with_the_mode_index_report(spark, sf001):
    from dropzone.plans.stats_reports import match_mode_index
    from dropzone.sources import tables

    raw = tables.match_player_stats(spark, sf001).select(
        F.lower(F.trim("match_mode")).alias("match_mode"), F.lower(F.trim("party_size")).alias("party_size"))
    raw = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])
    report = match_mode_index(spark, sf001).collect()
    for column in ["match_mode", "party_size"]:
        _, model = m.index_strings(raw.select(column).na.drop(), [column])
        want = [r.value for r in sorted((r for r in report if r.column_name == column), key=lambda r: r.idx)]
        assert list(model.labelsArray[0]) == want
