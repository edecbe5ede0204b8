"""The live death feed: one row per delivery of a death event.

Events can be delivered more than once (exact copies, or again later with a
later ``ingested_at``).  Analyses count each event once, using its earliest
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions.measures import cause_key
from dropzone.sources.paths import path_exists

FEED_COLUMNS = [
    "event_id", "match_id", "map", "time", "killed_by", "killer_name", "killer_placement",
    "killer_position_x", "killer_position_y", "victim_name", "victim_placement",
    "victim_position_x", "victim_position_y", "event_time", "ingested_at",
]


def first_deliveries(feed: DataFrame, columns: list[str] | None = None,
                     with_delivery_stats: bool = False) -> DataFrame:
    """One row per ``event_id``, taken from its earliest delivery.

    Only ``columns`` (default: all) are carried through the shuffle on
    ``event_id``.  The earliest delivery is the minimum of a struct led by
    ``ingested_at``; remaining fields break ties deterministically, so the
    result does not depend on how the feed was split into files or batches.
    With ``with_delivery_stats`` the row also carries ``deliveries`` (rows of
    the event) and ``last_ingested_at``.
    """
    wanted = [c for c in (columns or feed.columns) if c not in ("event_id", "ingested_at")]
    aggs = [F.min(F.struct("ingested_at", *wanted)).alias("_first")]
    if with_delivery_stats:
        aggs += [F.count(F.lit(1)).alias("deliveries"), F.max("ingested_at").alias("last_ingested_at")]
    grouped = feed.groupBy("event_id").agg(*aggs)
    out = ["event_id", *[F.col("_first")[c].alias(c) for c in wanted],
           F.col("_first")["ingested_at"].alias("ingested_at")]
    if with_delivery_stats:
        out += ["deliveries", "last_ingested_at"]
    return grouped.select(*out)


def ingest_table(feed: DataFrame) -> DataFrame:
    """The deduplicated event table: earliest delivery, normalised cause.

    ``killed_by`` is trimmed and lower-cased; ``deliveries`` and
    ``last_ingested_at`` describe all deliveries of the event.
    """
    events = first_deliveries(feed, FEED_COLUMNS, with_delivery_stats=True)
    return events.select(
        "event_id", "match_id", "map", "time", cause_key("killed_by").alias("killed_by"),
        "killer_name", "killer_placement", "killer_position_x", "killer_position_y",
        "victim_name", "victim_placement", "victim_position_x", "victim_position_y",
        "event_time", "ingested_at", "deliveries", "last_ingested_at",
    )


# ------------------------------------------------------------ incremental load

_EVENT_VALUES = [c for c in FEED_COLUMNS if c not in ("event_id", "ingested_at")]


def _batch_events(batch: DataFrame, batch_id: str) -> DataFrame:
    """A batch reduced to one row per event, in the stored layout of the event table."""
    firsts = first_deliveries(batch, FEED_COLUMNS, with_delivery_stats=True)
    return firsts.select(
        "event_id", *_EVENT_VALUES, "ingested_at", "last_ingested_at",
        F.array(F.struct(F.lit(batch_id).alias("batch"), F.col("deliveries").alias("n"))).alias("batches"),
        F.to_date("event_time").alias("event_date"))


def _merge_rows(rows: DataFrame) -> DataFrame:
    """Merge stored and new rows per event: earliest delivery wins, delivery tallies per batch.

    Tallies are kept per batch id and de-duplicated, so merging the same
    batch twice (a retry after a failure) changes nothing.
    """
    grouped = rows.groupBy("event_id").agg(
        F.min(F.struct("ingested_at", *_EVENT_VALUES)).alias("_first"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"))
    return grouped.select(
        "event_id", *[F.col("_first")[c].alias(c) for c in _EVENT_VALUES],
        F.col("_first")["ingested_at"].alias("ingested_at"), "last_ingested_at", "batches",
        F.to_date(F.col("_first")["event_time"]).alias("event_date"))


def _event_rows(table: DataFrame) -> DataFrame:
    """Rows of the stored event table that hold an event (see :func:`merge_batch`)."""
    return table.where(F.col("batches").isNotNull())


def read_events(spark, table_path: str) -> DataFrame:
    """The event table as stored: one row per event, values of its earliest delivery."""
    return _event_rows(spark.read.parquet(table_path))


def merge_batch(spark, table_path: str, batch: DataFrame, batch_id: str) -> None:
    """Upsert one batch of feed rows into the event table at ``table_path``.

    The table is partitioned by ``event_date``.  Only the date partitions that
    hold events of the batch (before or after the merge) are rewritten: the
    merged partitions are first staged under ``_staging/<batch_id>`` and then
    swapped in with a dynamic partition overwrite; a marker under
    ``_committed`` records the finished batch.  If a run stops after staging,
    calling again with the same ``batch_id`` finishes the swap from the staged
    copy; calling again after the marker is a no-op, so retries never double
    count.  Batches must be merged one at a time, in order.
    """
    import os

    done = os.path.join(table_path, "_committed", f"batch={batch_id}")
    if path_exists(spark, done):
        return
    staged = os.path.join(table_path, "_staging", f"batch={batch_id}")
    if not path_exists(spark, os.path.join(staged, "_SUCCESS")):
        new = _batch_events(batch, batch_id)
        if not _has_rows(spark, table_path):
            merged = _merge_rows(new)
        else:
            stored = spark.read.parquet(table_path)
            touched_old = stored.join(new.select("event_id"), "event_id", "left_semi").select("event_date")
            dates = touched_old.union(new.select("event_date")).distinct()
            affected = _event_rows(stored).join(dates, "event_date", "left_semi")
            # Each rewritten date also gets an empty row: a date whose last event
            # moved elsewhere would otherwise not be swapped and keep its old rows.
            merged = _merge_rows(affected.unionByName(new)).unionByName(dates, allowMissingColumns=True)
        merged.write.mode("overwrite").partitionBy("event_date").parquet(staged)
    (spark.read.parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table_path))
    spark.createDataFrame([(batch_id,)], "batch string").write.mode("overwrite").parquet(done)


def read_event_table(spark, table_path: str) -> DataFrame:
    """The event table in the layout of :func:`ingest_table`."""
    t = read_events(spark, table_path)
    deliveries = F.aggregate("batches", F.lit(0).cast("long"), lambda acc, b: acc + b["n"])
    return t.select("event_id", "match_id", "map", "time", cause_key("killed_by").alias("killed_by"),
                    "killer_name", "killer_placement", "killer_position_x", "killer_position_y", "victim_name",
                    "victim_placement", "victim_position_x", "victim_position_y", "event_time", "ingested_at",
                    deliveries.alias("deliveries"), "last_ingested_at")


def _has_rows(spark, path: str) -> bool:
    from pyspark.errors import AnalysisException

    if not path_exists(spark, path):
        return False
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except AnalysisException:
        return False
