"""Live reports over feed files whose deliveries contradict each other."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dropzone.session import fresh_folder
from dropzone.sources import tables
from dropzone.streaming import live

START = dt.datetime(2026, 3, 2, 12)


@pytest.fixture(scope="module")
def feed_schema(spark, sf0001):
    return tables.kill_log(spark, sf0001).schema


def land(spark, schema, folder, name, rows):
    """Write made-up feed rows as one landing file."""
    filled = [tuple({"match_id": "m", "time": 1.0, "victim_name": "v", "event_time": START, **r}.get(c)
                    for c in schema.names) for r in rows]
    spark.createDataFrame(filled, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def stream(spark, schema, folder, files):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(
        os.path.join(folder, "*", "*.parquet"))


def test_the_first_delivery_counts_whatever_the_file_order(spark, feed_schema):
    run = fresh_folder(spark, "first-delivery")
    early, late = START, START + dt.timedelta(hours=1)
    changed = [dict(event_id=i, map="late", killed_by="late", killer_name="late", ingested_at=late) for i in range(40)]
    first = [dict(event_id=i, map="early", killed_by="early", killer_name="early", ingested_at=early) for i in range(20)]
    # The larger file, read first within the trigger, holds the later deliveries.
    land(spark, feed_schema, run + "/landing", "a", changed)
    land(spark, feed_schema, run + "/landing", "b", first)
    want = {("early", 20), ("late", 20)}

    def result(name, query, keys):
        live.start(query, f"{run}/{name}", f"{run}/{name}-checkpoint", state_partitions=2).awaitTermination()
        return live.current(spark, f"{run}/{name}", keys)

    feed = stream(spark, feed_schema, run + "/landing", 2)
    minutes = result("minutes", live.deaths_per_minute(feed), ["map", "window_start"])
    assert {(r.map, r.deaths) for r in minutes.collect()} == want
    weapons = result("weapons", live.weapon_counts_hourly(feed), ["window_start", "cause"])
    assert {(r.cause, r.deaths) for r in weapons.collect()} == want
    areas = result("areas", live.area_death_counts(feed, tables_of_no_maps(spark)), ["map", "area_bin"])
    assert {(r.map, r.death_count) for r in areas.collect()} == want
    live.start_leaderboard(feed, run + "/board", run + "/board-checkpoint", state_partitions=2).awaitTermination()
    assert {(r.killer_name, r.kills) for r in live.current_leaderboard(spark, run + "/board").collect()} == want


def tables_of_no_maps(spark):
    return spark.createDataFrame([], "map_name string, extent_cm double, grid_size int")


def test_full_copies_replace_older_triggers(spark, feed_schema):
    run = fresh_folder(spark, "snapshots")
    for i in range(5):
        # Match i is touched once; match "all" in every trigger.
        land(spark, feed_schema, run + "/landing", f"{i}", [
            dict(event_id=2 * i, match_id=f"m{i}", map=f"m{i}", killer_name="a", ingested_at=START),
            dict(event_id=2 * i + 1, match_id="all", map="all", killer_name="b", ingested_at=START)])
    feed = stream(spark, feed_schema, run + "/landing", 1)
    live.start_leaderboard(feed, run + "/board", run + "/board-checkpoint", state_partitions=2,
                           snapshot_every=2).awaitTermination()
    want = {("all", 5)} | {(f"m{i}", 1) for i in range(5)}
    assert {(r.match_id, r.kills) for r in live.current_leaderboard(spark, run + "/board").collect()} == want
    live.start(live.deaths_per_minute(feed), run + "/minutes", run + "/minutes-checkpoint", state_partitions=2,
               keys=["map", "window_start"], snapshot_every=2).awaitTermination()
    assert {(r.map, r.deaths) for r in live.current(spark, run + "/minutes", ["map", "window_start"]).collect()} == want
    # Triggers 0 to 3 are read from the copy made after trigger 3.
    assert {r.batch_id for r in live.updates(spark, run + "/minutes").select("batch_id").distinct().collect()} == {3, 4}


def test_a_full_landing_folder_is_read_in_several_triggers(spark, sf0001, tmp_path):
    tables.kill_log(spark, sf0001).repartition(6).write.parquet(str(tmp_path / "landing"))
    feed = live.landed_files(spark, str(tmp_path / "landing"), tables.kill_log(spark, sf0001).schema, files_per_trigger=2)
    run = str(tmp_path / "minutes")
    live.start(live.deaths_per_minute(feed), run, str(tmp_path / "checkpoint"), state_partitions=2).awaitTermination()
    assert live.updates(spark, run).select("batch_id").distinct().count() == 3
    total = live.current(spark, run, ["map", "window_start"]).agg(F.sum("deaths")).first()[0]
    assert total == tables.kill_log(spark, sf0001).select("event_id").distinct().count()
