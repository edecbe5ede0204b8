"""Continuously updated reports over the death feed and the export files.

Each builder takes a *streaming* DataFrame (files landing in a folder, a
message bus, ...) and returns the streaming result; :func:`start` runs it
with a checkpoint so that a restarted query resumes exactly where it
stopped.  Results are kept as an upsert log: every trigger writes the rows it
changed under ``batch_id=<n>`` (overwriting that folder if the trigger is
replayed), and :func:`current` reads the latest row per key.  Writes are
idempotent per trigger, so a replay after a failure never double counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dropzone.functions.measures import BOT_NAME, cause_key
from dropzone.operators.lookups import with_area
from dropzone.sources import export as ex
from dropzone.sources.paths import path_exists

#: Full copies of the live result, beside the folders of single triggers.
SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 20


#: Landed files that one trigger reads at most, unless told otherwise.
FILES_PER_TRIGGER = 32


def landed_files(spark: SparkSession, folder: str, schema: StructType | str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files as they land in a folder, a bounded number per trigger.

    Without the bound the first trigger over a full folder would load all of it.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def first_in_trigger(feed: DataFrame) -> DataFrame:
    """The earliest delivery of every event among those that one trigger reads.

    De-duplicating state keeps whichever delivery it meets first, which within a
    trigger follows file order and not arrival.  The deliveries of an event are
    brought together and reduced here beforehand.  A task holds its share of one
    trigger, so the rate limit of the stream (``maxFilesPerTrigger``) bounds its memory.
    """
    order = [(c, "ascending") for c in dict.fromkeys(["event_id", "ingested_at", *feed.columns])]

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held).sort_by(order, null_placement="at_start")
            numbered = pa.table({"event_id": rows["event_id"], "row": pa.array(range(rows.num_rows), pa.int64())})
            yield from rows.take(numbered.group_by("event_id").aggregate([("row", "min")])["row_min"]).to_batches()

    return feed.repartition("event_id").mapInArrow(earliest, feed.schema)


def distinct_events(feed: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Drop every delivery of an ``event_id`` but the first.

    By default a redelivery is dropped whenever it arrives, so the state holds
    one key per event ever seen; run it on the RocksDB state store provider so
    that state lives on local disk and in the checkpoint, not in executor
    memory.  With ``redelivery_horizon`` (e.g. ``"7 days"``) the state is
    bounded instead: keys are kept only until the arrival-time watermark has
    moved that far past them, which is exact as long as no redelivery comes
    later than the horizon.
    """
    feed = first_in_trigger(feed)
    if redelivery_horizon:
        return feed.withWatermark("ingested_at", redelivery_horizon).dropDuplicatesWithinWatermark(["event_id"])
    return feed.dropDuplicates(["event_id"])


def area_death_counts(feed: DataFrame, maps: DataFrame) -> DataFrame:
    """Running distinct-event counts per map and victim area (stream-static join with the maps)."""
    ev = with_area(distinct_events(feed), maps, "victim_position_x", "victim_position_y")
    return ev.groupBy("map", "area_bin").agg(F.count(F.lit(1)).alias("death_count"))


def deaths_per_minute(feed: DataFrame) -> DataFrame:
    """Deaths per map and one-minute event-time window; late rows update their old window."""
    ev = distinct_events(feed)
    out = ev.groupBy("map", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("deaths"), F.count(F.when(F.col("victim_name") == BOT_NAME, 1)).alias("bot_deaths"))
    return out.select("map", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "deaths", "bot_deaths")


def deaths_watermarked(feed: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Deaths per map and one-minute window, finalised once the watermark passes.

    Rows arriving more than ``lateness`` behind the latest event time seen are
    dropped; the de-duplication state is bounded by the same watermark, and
    each window is emitted once, when it can no longer change.
    """
    ev = first_in_trigger(feed).withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])
    out = ev.groupBy("map", F.window("event_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("deaths"), F.count(F.when(F.col("victim_name") == BOT_NAME, 1)).alias("bot_deaths"))
    return out.select("map", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "deaths", "bot_deaths")


def weapon_counts_hourly(feed: DataFrame) -> DataFrame:
    """Deaths per normalised cause and UTC hour of the event."""
    ev = distinct_events(feed).withColumn("cause", cause_key("killed_by"))
    out = ev.groupBy(F.window("event_time", "1 hour").alias("w"), "cause").agg(F.count(F.lit(1)).alias("deaths"))
    return out.select(F.col("w.start").alias("window_start"), "cause", "deaths")


def killer_match_kills(feed: DataFrame) -> DataFrame:
    """Running kills per (match, killer), for the live leaderboard.

    A built-in stateful count keyed by match *and* killer, so the state of a
    busy match is spread over tasks like any other key.
    """
    kills = distinct_events(feed).where(F.col("killer_name").isNotNull())
    return kills.groupBy("match_id", "killer_name").agg(F.count(F.lit(1)).alias("kills"))


def start_leaderboard(feed: DataFrame, table_path: str, checkpoint: str, top: int = 3,
                      available_now: bool = True, processing_time: str | None = None,
                      state_partitions: int | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep a live top-``top`` kill leaderboard per match (ties by name) in an upsert log.

    Each trigger delivers the new totals of the (match, killer) pairs that
    changed.  Kill counts only grow, so a match's new leaderboard is the best
    ``top`` of its previous leaderboard and its changed pairs: every other
    killer was already behind the previous ``top`` and still is.  The new
    leaderboards of the touched matches are written under
    ``batch_id=<n>``; a replayed trigger rewrites the same folder.
    """
    from pyspark.sql import Window

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The trigger's changed totals are read three times below: keep them
        # rather than re-running the trigger's plan.
        changed = batch.select("match_id", "killer_name", "kills").persist()
        try:
            candidates = changed
            previous = _previous_leaderboards(spark, table_path, batch_id)
            if previous is not None:
                touched = changed.select("match_id").distinct()
                old = previous.join(touched, "match_id", "left_semi").join(
                    changed.select("match_id", "killer_name"), ["match_id", "killer_name"], "left_anti")
                candidates = changed.unionByName(old.select("match_id", "killer_name", "kills"))
            w = Window.partitionBy("match_id").orderBy(F.col("kills").desc(), F.col("killer_name"))
            board = (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
                     .select("match_id", F.col("rank").cast("int"), "killer_name", F.col("kills").cast("long")))
            _store(board, table_path, batch_id, snapshot_every, current_leaderboard_from)
        finally:
            changed.unpersist()

    return start(killer_match_kills(feed), table_path, checkpoint, output_mode="update",
                 available_now=available_now, processing_time=processing_time,
                 state_partitions=state_partitions, sink=write)


def _previous_leaderboards(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame | None:
    """Leaderboards as they stood before trigger ``batch_id`` (None before the first)."""
    if not batch_id or not path_exists(spark, table_path):
        return None
    return current_leaderboard_from(updates(spark, table_path, batch_id - 1))


def export_area_counts(lines: DataFrame) -> DataFrame:
    """Running deaths per area label over export lines arriving file by file."""
    labels = ex.data_lines(lines).select(ex.area_label(ex.split_fields("line")).alias("area_bin"))
    return labels.groupBy("area_bin").agg(F.count(F.lit(1)).alias("death_count"))


def start(result: DataFrame, table_path: str, checkpoint: str, output_mode: str = "update",
          available_now: bool = True, processing_time: str | None = None,
          state_partitions: int | None = None, sink=None, keys: list[str] | None = None,
          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Run a streaming result into an upsert-log table under ``table_path``.

    Each trigger's rows go to ``<table_path>/batch_id=<n>``; replaying a
    trigger overwrites the same folder, so the sink is idempotent and the
    checkpoint makes the query exactly-once end to end.  ``state_partitions``
    fixes the number of state-store partitions on the first start (it is
    recorded in the checkpoint and kept on restarts); by default the session's
    shuffle partition count is used.  ``sink`` replaces the default per-trigger
    writer (it must be idempotent per batch id too).  With ``keys``, the key
    columns of the result, every ``snapshot_every`` triggers the whole live result
    is stored as well, so that readers need not go through the older triggers.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _store(batch, table_path, batch_id, snapshot_every if keys else 0, lambda log: _latest(log, keys))

    writer = result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(
        sink or write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if not state_partitions:
        return writer.start()
    spark = result.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _store(rows: DataFrame, table_path: str, batch_id: int, snapshot_every: int,
           latest: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows of a trigger and, when one is due, a full copy of the live result."""
    rows.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))
    if snapshot_every and (batch_id + 1) % snapshot_every == 0:
        latest(updates(rows.sparkSession, table_path, batch_id)).write.mode("overwrite").parquet(
            os.path.join(table_path, SNAPSHOTS, f"batch_id={batch_id}"))


def updates(spark: SparkSession, table_path: str, through: int | None = None) -> DataFrame:
    """The rows that make up the live result: its last full copy and all later triggers.

    ``through`` leaves out later triggers.  The full copy of that very trigger is
    not read, because a replayed trigger writes it anew.
    """
    log = spark.read.parquet(table_path)
    copies = os.path.join(table_path, SNAPSHOTS)
    full = spark.read.parquet(copies) if path_exists(spark, copies) else None
    if through is not None:
        log = log.where(F.col("batch_id") <= through)
        full = full.where(F.col("batch_id") < through) if full else None
    last = full.agg(F.max("batch_id")).first()[0] if full else None
    if last is None:
        return log
    return log.where(F.col("batch_id") > last).unionByName(full.where(F.col("batch_id") == last))


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of every key from the last trigger that changed it."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def current(spark: SparkSession, table_path: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The latest row of every key in an upsert-log table (the live result).

    With ``schema`` (the streaming result's schema) a table that has received
    no trigger yet reads as empty instead of failing.
    """
    from pyspark.errors import AnalysisException

    try:
        log = updates(spark, table_path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return _latest(log, keys)


def compact(spark: SparkSession, table_path: str, keys: list[str], new_table_path: str) -> None:
    """Write the live result as a new upsert log holding one trigger folder.

    The log grows by one folder per trigger; a compacted copy holds just the
    latest row per key under the last trigger's id, so readers scan the
    result once instead of every update.  The running query keeps writing to
    its own table; point readers at the copy and compact again later.
    """
    log = spark.read.parquet(table_path)
    last = log.agg(F.max("batch_id")).first()[0]
    current(spark, table_path, keys).write.mode("errorifexists").parquet(
        os.path.join(new_table_path, f"batch_id={last}"))


def current_leaderboard(spark: SparkSession, table_path: str) -> DataFrame:
    """Latest leaderboard of every match: the rows of its most recent emission."""
    return current_leaderboard_from(updates(spark, table_path))


def current_leaderboard_from(log: DataFrame) -> DataFrame:
    """The most recent leaderboard of every match in a leaderboard log."""
    last = log.groupBy("match_id").agg(F.max("batch_id").alias("_last"))
    rows = log.join(last, "match_id").where(F.col("batch_id") == F.col("_last"))
    return rows.select("match_id", "rank", "killer_name", "kills")
