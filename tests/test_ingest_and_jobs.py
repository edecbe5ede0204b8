"""Incremental loading of the feed and the file-writing batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from dropzone.plans import export_reports, stats_reports
from dropzone.sources import feed as fd
from dropzone.sources import tables


def test_merged_batches_equal_the_full_load(spark, sf001, tmp_path):
    log = tables.kill_log(spark, sf001)
    us = F.unix_micros("ingested_at")
    lo, hi = log.agg(F.min(us), F.max(us)).first()
    c1, c2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    batches = [log.where(us <= c1), log.where((us > c1) & (us <= c2)), log.where(us > c2)]
    table = str(tmp_path / "events")
    for i, b in enumerate(batches):
        fd.merge_batch(spark, table, b, f"b{i}")
    # A retried batch changes nothing.
    fd.merge_batch(spark, table, batches[1], "b1")
    got = compare.rows_of_spark(fd.read_event_table(spark, table))
    want = compare.rows_of_spark(fd.ingest_table(log))
    assert got == want, compare.diff(got, want)
    assert sum(r[0] for r in fd.read_event_table(spark, table).select("deliveries").collect()) == log.count()


def test_risk_area_job_writes_raw_and_report(spark, sf001, tmp_path):
    out = str(tmp_path / "risk")
    counts = export_reports.run_risk_area_job(spark, os.path.join(sf001, "death_export.parquet"), out)
    raw = [line.rstrip("\n") for f in sorted(os.listdir(os.path.join(out, "raw"))) if f.startswith("part")
           for line in open(os.path.join(out, "raw", f), encoding="utf-8")]
    labels = [line.split("\t")[0] for line in raw]
    assert labels == sorted(labels, key=lambda s: s.encode("utf-8"))
    assert sum(int(line.split("\t")[1]) for line in raw) == \
        tables.death_export(spark, sf001).where("line_no <> 1").count()
    report = [line.rstrip("\n") for f in sorted(os.listdir(os.path.join(out, "report"))) if f.startswith("part")
              for line in open(os.path.join(out, "report", f), encoding="utf-8")]
    assert report[0] == "AREA BIN,DEATH COUNT"
    assert report[1].startswith("Bin 1,")
    assert counts.count() == len(raw)
    with pytest.raises(FileExistsError):
        export_reports.run_risk_area_job(spark, os.path.join(sf001, "death_export.parquet"), out)


def test_vantage_job_report_is_numeric_with_na_last(spark, sf001, tmp_path):
    out = str(tmp_path / "angles")
    export_reports.run_vantage_job(spark, os.path.join(sf001, "death_export.parquet"), out)
    report = [line.rstrip("\n") for f in sorted(os.listdir(os.path.join(out, "report"))) if f.startswith("part")
              for line in open(os.path.join(out, "report", f), encoding="utf-8")]
    assert report[0] == "Angle,Death Count"
    keys = [r.split(",")[0] for r in report[1:]]
    numeric = [int(k) for k in keys if k != "NA"]
    assert numeric == sorted(numeric)
    assert keys[-1] == "NA" or "NA" not in keys


def test_vsf_export_job_reads_text_shards(spark, tmp_path):
    # Two made-up shards with their columns in different orders.
    a = tmp_path / "agg_1.csv"
    b = tmp_path / "agg_2.csv"
    a.write_text("player_dist_ride,player_dist_walk,match_id\n800,100,m1\n0,5,m2\n")
    b.write_text("match_id,player_dist_walk,player_dist_ride\nm3,201,200\n")
    out = str(tmp_path / "vsf")
    stats_reports.run_vsf_export_job(spark, [str(a), str(b)], out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0]), encoding="utf-8").read().splitlines()
    assert lines[0] == "player_dist_ride,player_dist_walk,vehicle_spawn_factor"
    assert sorted(lines[1:]) == ["0.0,5.0,NA", "200.0,201.0,1.005", "800.0,100.0,0.125"]


def test_vsf_by_name_equals_the_column_expression(spark, sf001):
    by_name = [r[0] for r in stats_reports.vsf_by_name(spark, sf001).select("vehicle_spawn_factor").collect()]
    by_expr = [r[0] for r in stats_reports.vehicle_spawn_factor_export(spark, sf001).select(
        "vehicle_spawn_factor").collect()]
    assert by_name == by_expr


def test_weapon_rules_job_reads_raw_text(spark, tmp_path):
    from dropzone.plans.pattern_reports import run_weapon_rules_job

    # A made-up raw death file: header, quoted value with a comma, an empty cause.
    src = tmp_path / "deaths.csv"
    src.write_text('match_id,killed_by,killer_name\nm1,rifle,a\nm1,rifle,b\nm1,smg,c\nm2,rifle,d\nm2,smg,e\n'
                   'm3,rifle,f\n"m4,x",,g\n')
    out = str(tmp_path / "rules")
    run_weapon_rules_job(spark, [str(src)], out, min_support=0.1, min_confidence=0.3)
    itemsets = {tuple(r.items): r.freq for r in spark.read.parquet(os.path.join(out, "itemsets")).collect()}
    assert itemsets[("killed_by=rifle",)] == 4
    assert ("match_id=m4,x",) in itemsets
    assert spark.read.parquet(os.path.join(out, "rules")).count() > 0


def test_export_parse_job_splits_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "parsed")
    export_reports.run_export_parse_job(spark, os.path.join(sf001, "death_export.parquet"), out)
    deaths = spark.read.parquet(os.path.join(out, "deaths")).count()
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count()
    complete = spark.read.parquet(os.path.join(out, "deaths")).where("n_fields = 15").count()
    assert deaths == tables.death_export(spark, sf001).where("line_no <> 1").count()
    assert complete + bad == deaths


def test_reports_can_read_the_shared_event_table(spark, sf001, tmp_path):
    from dropzone.plans import feed_reports, map_reports

    table = str(tmp_path / "events")
    fd.merge_batch(spark, table, tables.kill_log(spark, sf001), "all")
    reports = [feed_reports.top_killers, feed_reports.uncatalogued_causes, map_reports.kill_angle_histogram,
               feed_reports.kill_streaks]
    direct = [compare.rows_of_spark(r(spark, sf001)) for r in reports]
    spark.conf.set(feed_reports.EVENT_TABLE_CONF, table)
    try:
        shared = [compare.rows_of_spark(r(spark, sf001)) for r in reports]
    finally:
        spark.conf.unset(feed_reports.EVENT_TABLE_CONF)
    assert shared == direct


def test_command_line_jobs(spark, sf001, tmp_path):
    from dropzone.__main__ import main

    out = str(tmp_path / "cli")
    assert main(["risk-areas", "--input", os.path.join(sf001, "death_export.parquet"), "--output", out + "/risk"]) == 0
    assert main(["report", "top_killers", "--input", sf001, "--output", out + "/top"]) == 0
    assert spark.read.parquet(out + "/top").count() == 100
    assert os.path.exists(os.path.join(out, "risk", "raw", "_SUCCESS"))
    stats = os.path.join(sf001, "match_player_stats.parquet")
    assert main(["vsf-histogram", "--input", stats, "--output", out + "/vsf"]) == 0
    lines = [line for f in sorted(os.listdir(out + "/vsf")) if f.startswith("part")
             for line in open(os.path.join(out, "vsf", f), encoding="utf-8").read().splitlines()]
    assert sum(int(line.split("\t")[1]) for line in lines) == tables.match_player_stats(spark, sf001).count()
    assert main(["clean-stats", "--input", sf001, "--output", out + "/stats"]) == 0
    assert main(["parse-export", "--input", os.path.join(sf001, "death_export.parquet"),
                 "--output", out + "/deaths"]) == 0
    assert spark.read.parquet(out + "/stats/clean").count() > 0


def test_merge_resumes_from_a_staged_batch(spark, sf001, tmp_path):
    log = tables.kill_log(spark, sf001)
    us = F.unix_micros("ingested_at")
    lo, hi = log.agg(F.min(us), F.max(us)).first()
    mid = lo + (hi - lo) // 2
    first, second = log.where(us <= mid), log.where(us > mid)
    table = str(tmp_path / "events")
    fd.merge_batch(spark, table, first, "b0")
    # A run that stopped after staging batch b1 but before swapping it in.
    stored = spark.read.parquet(table)
    new = fd._batch_events(second, "b1")
    staged = fd._merge_rows(stored.unionByName(new))
    staged.write.partitionBy("event_date").parquet(os.path.join(table, "_staging", "batch=b1"))
    fd.merge_batch(spark, table, second, "b1")
    got = compare.rows_of_spark(fd.read_event_table(spark, table))
    want = compare.rows_of_spark(fd.ingest_table(log))
    assert got == want, compare.diff(got, want)


def test_command_line_live_job(spark, sf001, tmp_path):
    from dropzone.__main__ import main
    from dropzone.plans import map_reports
    from dropzone.streaming import live

    landing = str(tmp_path / "landing")
    tables.kill_log(spark, sf001).write.parquet(landing)
    out, ckpt = str(tmp_path / "live"), str(tmp_path / "ckpt")
    assert main(["live", "area_death_counts", "--input", landing, "--output", out, "--checkpoint", ckpt,
                 "--maps", os.path.join(sf001, "arena_maps.parquet")]) == 0
    got = compare.rows_of_spark(live.current(spark, out, ["map", "area_bin"]))
    assert got == compare.rows_of_spark(map_reports.risk_areas_from_positions(spark, sf001))


def test_merge_moves_an_event_to_the_date_of_its_earliest_delivery(spark, sf001, tmp_path):
    import datetime as dt

    schema = tables.kill_log(spark, sf001).schema

    def batch(event_id, day, arrived_day):
        # Made-up feed rows: only the ids and the two times matter here.
        values = {"event_id": event_id, "match_id": "m", "victim_name": "v", "time": 1.0,
                  "event_time": dt.datetime(2026, 3, day, 12), "ingested_at": dt.datetime(2026, 3, arrived_day, 13)}
        return spark.createDataFrame([tuple(values.get(c) for c in schema.names)], schema)

    # The later delivery of event 1 comes first and is alone on its date.
    batches = [batch(1, 5, 9), batch(2, 4, 4), batch(1, 3, 3)]
    table = str(tmp_path / "events")
    for number, rows in enumerate(batches):
        fd.merge_batch(spark, table, rows, f"b{number}")
    want = compare.rows_of_spark(fd.ingest_table(batches[0].union(batches[1]).union(batches[2])))
    got = compare.rows_of_spark(fd.read_event_table(spark, table))
    assert got == want, compare.diff(got, want)
