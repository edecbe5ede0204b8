"""Every report with reference SQL returns the same rows in Spark and in DuckDB."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import compare
from dropzone.plans import (export_reports, feed_reports, map_reports, model_reports, pattern_reports, player_reports,
                            stats_reports)
from dropzone.plans.reference import reference_names, reference_sql

MODULES = [export_reports, feed_reports, map_reports, model_reports, pattern_reports, player_reports, stats_reports]
# Floating-point sums in another order: compare these to 6 significant digits.
LOOSE = {"survival_band_silhouette", "placement_error_metrics"}


def plan(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", reference_names())
def test_report_matches_reference_sql(spark, sf001, con, name):
    digits = 6 if name in LOOSE else 9
    got = compare.rows_of_spark(plan(name)(spark, sf001), digits)
    want = compare.rows_of_duck(con, reference_sql(name), digits)
    assert got == want, compare.diff(got, want)


@pytest.fixture(scope="module")
def settled_odd(spark, odd, tmp_path_factory):
    """The small copy with nulls, repeated rows and repeated keys, with one reading of every delivery.

    Where deliveries of one event share an instant but differ, any of them may be kept, so
    plans and SQL could choose different ones.  Only the copies of the first stay here.
    """
    folder = tmp_path_factory.mktemp("odd")
    for name in os.listdir(odd):
        if name != "kill_log.parquet":
            os.symlink(os.path.join(odd, name), folder / name)
    feed = spark.read.parquet(os.path.join(odd, "kill_log.parquet"))
    first = Window.partitionBy("event_id", "ingested_at").orderBy(F.struct(*feed.columns))
    feed.withColumn("reading", F.rank().over(first)).where("reading = 1").drop("reading").write.parquet(str(folder / "kill_log.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", reference_names())
def test_report_matches_reference_sql_on_odd_rows(spark, settled_odd, name):
    digits = 6 if name in LOOSE else 9
    got = compare.rows_of_spark(plan(name)(spark, settled_odd), digits)
    want = compare.rows_of_duck(compare.duck(settled_odd), reference_sql(name), digits)
    assert got == want, compare.diff(got, want)
