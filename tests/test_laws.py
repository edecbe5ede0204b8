"""Algebraic laws: split-and-add histograms, partition independence, downward closure."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from dropzone.plans import export_reports, pattern_reports
from dropzone.sources import tables
from dropzone.sources.feed import first_deliveries, ingest_table


def test_area_counts_of_a_union_add_up(spark, sf001):
    export = tables.death_export(spark, sf001)
    names = sorted(r[0] for r in export.select("file_name").distinct().collect())
    first = export.where(F.col("file_name") == names[0])
    rest = export.where(F.col("file_name") != names[0])
    whole = Counter({r.area_bin: r.death_count for r in export_reports.area_counts(export).collect()})
    parts = Counter({r.area_bin: r.death_count for r in export_reports.area_counts(first).collect()})
    parts.update({r.area_bin: r.death_count for r in export_reports.area_counts(rest).collect()})
    assert whole == parts
    assert sum(whole.values()) == export.where("line_no <> 1").count()


def test_deduplication_does_not_depend_on_partitioning(spark, sf001):
    feed = tables.kill_log(spark, sf001)
    a = Counter(map(tuple, first_deliveries(feed, ["map", "killed_by", "time"]).collect()))
    b = Counter(map(tuple, first_deliveries(feed.repartition(7, "match_id"), ["map", "killed_by", "time"]).collect()))
    assert a == b


def test_ingest_deliveries_add_up(spark, sf001):
    feed = tables.kill_log(spark, sf001)
    events = ingest_table(feed)
    assert events.agg(F.sum("deliveries")).first()[0] == feed.count()
    assert events.count() == feed.select("event_id").distinct().count()


def test_frequent_itemsets_are_downward_closed(spark, sf001):
    got = {tuple(r.items): r.freq for r in pattern_reports.loadout_itemsets(spark, sf001).collect()}
    for items, freq in got.items():
        for size in range(1, len(items)):
            for sub in combinations(items, size):
                assert sub in got and got[sub] >= freq
