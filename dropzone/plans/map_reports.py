"""Where and how players die: map areas, angles and distances from feed positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.measures import area_number, bearing_degrees, distance_cm, distance_m, phase, whole_degree
from dropzone.operators.histograms import count_by, grid_rows, with_share
from dropzone.operators.lookups import with_area, with_category, with_extent
from dropzone.operators.zones import connected_zones
from dropzone.plans.feed_reports import events
from dropzone.sources import export as ex
from dropzone.sources import tables

POSITIONS = ["killer_position_x", "killer_position_y", "victim_position_x", "victim_position_y"]


def _victim_areas(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    ev = events(spark, base, ["map", "victim_position_x", "victim_position_y", *(extra or [])])
    return with_area(ev, tables.arena_maps(spark, base), "victim_position_x", "victim_position_y")


def risk_areas_from_positions(spark: SparkSession, base: str) -> DataFrame:
    """Deaths per map and 8x8 victim area (null area for off-map or unknown positions)."""
    return count_by(_victim_areas(spark, base), ["map", "area_bin"], "death_count")


def risk_grid_by_map(spark: SparkSession, base: str) -> DataFrame:
    """Heat grid of victim deaths for every catalogued map: 8 lines of 8 area counts."""
    counts = count_by(_victim_areas(spark, base).where(F.col("area_bin").isNotNull()),
                      ["map", "area_bin"], "n").withColumnRenamed("map", "map_name")
    maps = tables.arena_maps(spark, base).select("map_name")
    return grid_rows(counts, "area_bin", "n", n=8, group_cols=["map_name"], groups=maps)


def risk_grid_by_phase(spark: SparkSession, base: str) -> DataFrame:
    """Victim-death heat grid per map and five-minute phase: how fights move as the zone closes.

    Eight grid lines for every (map, phase) that has deaths with an area;
    cells are 0 where an area saw none.
    """
    df = _victim_areas(spark, base, ["time"]).where(F.col("area_bin").isNotNull())
    counts = count_by(df.select(F.col("map").alias("map_name"), phase("time", 300).alias("phase"), "area_bin"),
                      ["map_name", "phase", "area_bin"], "n")
    groups = counts.select("map_name", "phase").distinct()
    return grid_rows(counts, "area_bin", "n", n=8, group_cols=["map_name", "phase"], groups=groups)


def kill_angle_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Deaths per whole-degree bearing from killer to victim (null when a position is missing)."""
    ev = events(spark, base, POSITIONS)
    return count_by(ev.select(whole_degree(bearing_degrees(*POSITIONS)).alias("angle")), ["angle"], "death_count")


def kill_angle_by_weapon_category(spark: SparkSession, base: str) -> DataFrame:
    """Kills per weapon category and 45-degree sector of the shot direction."""
    ev = events(spark, base, [*POSITIONS, "killed_by"])
    df = ev.select("killed_by", bearing_degrees(*POSITIONS).alias("a")).where(F.col("a").isNotNull())
    df = with_category(df, tables.weapon_catalog(spark, base))
    return count_by(df.select("category", F.floor(F.col("a") / 45).cast("int").alias("sector")),
                    ["category", "sector"], "kills")


def kill_distance_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Kills per 10-metre distance step, with their share of all kills with a distance."""
    ev = events(spark, base, POSITIONS)
    d = ev.select(distance_m(*POSITIONS).alias("d")).where(F.col("d").isNotNull())
    counts = count_by(d.select((F.floor(F.col("d") / 10) * 10).cast("int").alias("distance_bucket")),
                      ["distance_bucket"], "kills")
    return with_share(counts, "kills", "share")


def early_game_hot_zones(spark: SparkSession, base: str, seconds: float = 180.0, top: int = 5) -> DataFrame:
    """The ``top`` areas per map by deaths in the first ``seconds`` of a match (the landing fights)."""
    df = _victim_areas(spark, base, ["time"])
    early = df.where((F.col("time") < seconds) & F.col("area_bin").isNotNull())
    counts = with_share(count_by(early, ["map", "area_bin"], "early_deaths"), "early_deaths", "share",
                        within=["map"])
    # At most grid_size^2 areas per map, so each window partition is tiny.
    w = Window.partitionBy("map").orderBy(F.col("early_deaths").desc(), F.col("area_bin"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("map", "rank", "area_bin", "early_deaths", "share")


def risk_areas_by_phase(spark: SparkSession, base: str) -> DataFrame:
    """Deaths per map, five-minute phase and victim area."""
    df = _victim_areas(spark, base, ["time"])
    df = df.where(F.col("area_bin").isNotNull() & F.col("map").isNotNull())
    return count_by(df.select("map", phase("time", 300).alias("phase"), "area_bin"),
                    ["map", "phase", "area_bin"], "death_count")


def position_anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    """Per map: placeholder, coincident, killer-less and off-map positions."""
    ev = with_extent(events(spark, base, ["map", *POSITIONS]), tables.arena_maps(spark, base))
    kx, ky, vx, vy = (F.col(c) for c in POSITIONS)
    at_origin = (kx == 0) & (ky == 0) & (vx == 0) & (vy == 0)
    same = (kx == vx) & (ky == vy) & ~((kx == 0) & (ky == 0))
    off = (vx < 0) | (vy < 0) | (vx >= F.col("extent_cm")) | (vy >= F.col("extent_cm"))
    out = ev.groupBy("map").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(at_origin, 1)).alias("n_placeholder"),
        F.count(F.when(same, 1)).alias("n_coincident"),
        F.count(F.when(kx.isNull() | ky.isNull(), 1)).alias("n_no_killer_position"),
        F.count(F.when(off, 1)).alias("_off"), F.max("extent_cm").alias("_extent"))
    return out.select("map", "n_events", "n_placeholder", "n_coincident", "n_no_killer_position",
                      F.when(F.col("_extent").isNotNull(), F.col("_off")).alias("n_victim_off_map"))


def area_weapon_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per map area: deaths and the weapon category that causes most of them."""
    df = _victim_areas(spark, base, ["killed_by"]).where(F.col("area_bin").isNotNull())
    df = with_category(df, tables.weapon_catalog(spark, base))
    per_cat = count_by(df, ["map", "area_bin", "category"], "n")
    out = per_cat.groupBy("map", "area_bin").agg(
        F.sum("n").alias("deaths"), F.min(F.struct((-F.col("n")).alias("k"), "category")).alias("t"))
    return out.select("map", "area_bin", F.col("deaths").cast("long").alias("deaths"),
                      F.col("t.category").alias("top_category"), (-F.col("t.k") / F.col("deaths")).alias("top_share"))


def long_range_kill_spots(spark: SparkSession, base: str, min_m: float = 300.0) -> DataFrame:
    """Killer areas with kills over ``min_m`` metres: count and mean distance."""
    ev = events(spark, base, ["map", *POSITIONS])
    far = ev.withColumn("d", distance_m(*POSITIONS)).where(F.col("d") > min_m)
    far = with_area(far, tables.arena_maps(spark, base), "killer_position_x", "killer_position_y", "killer_area")
    far = far.where(F.col("killer_area").isNotNull())
    return far.groupBy("map", "killer_area").agg(F.count(F.lit(1)).alias("long_kills"),
                                                  F.avg("d").alias("mean_distance_m"))


def area_share_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Share of deaths per area: enriched export labels against live-feed victim positions."""
    lines = ex.data_lines(tables.death_export(spark, base)).select(
        ex.field(ex.split_fields("line"), ex.AREA_FIELD).alias("label"))
    exp = lines.select(area_number("label").alias("area_bin"))
    exp = count_by(exp.where(F.col("area_bin").between(1, 64)), ["area_bin"], "export_deaths")
    feed = count_by(_victim_areas(spark, base).where(F.col("area_bin").isNotNull()), ["area_bin"], "feed_deaths")
    areas = spark.range(1, 65).select(F.col("id").cast("int").alias("area_bin"))
    joined = areas.join(exp, "area_bin", "left").join(feed, "area_bin", "left").fillna(
        0, ["export_deaths", "feed_deaths"])
    # 64 rows: the totals come from a window over one tiny partition.
    w = Window.partitionBy()
    out = joined.withColumn("_et", F.sum("export_deaths").over(w)).withColumn("_ft", F.sum("feed_deaths").over(w))
    out = out.select("area_bin", F.col("export_deaths").cast("long").alias("export_deaths"),
                     F.col("feed_deaths").cast("long").alias("feed_deaths"),
                     F.when(F.col("_et") > 0, F.col("export_deaths") / F.col("_et")).alias("export_share"),
                     F.when(F.col("_ft") > 0, F.col("feed_deaths") / F.col("_ft")).alias("feed_share"))
    return out.withColumn("share_gap", F.col("export_share") - F.col("feed_share"))


def death_clusters(spark: SparkSession, base: str, cell_m: int = 100, times_average: float = 3.0) -> DataFrame:
    """Danger zones: connected patches of 100-metre cells with at least three times the map's average deaths."""
    side = F.lit(cell_m * 100)
    ev = with_extent(events(spark, base, ["map", "victim_position_x", "victim_position_y"]), tables.arena_maps(spark, base))
    x, y = F.col("victim_position_x"), F.col("victim_position_y")
    on_map = (x >= 0) & (y >= 0) & (x < F.col("extent_cm")) & (y < F.col("extent_cm")) & ~((x == 0) & (y == 0))
    cells = ev.where(on_map).groupBy(
        "map", "extent_cm", F.floor(y / side).cast("int").alias("row"), F.floor(x / side).cast("int").alias("column")).agg(
        F.count("*").alias("deaths"), F.sum(x).alias("sum_x"), F.sum(y).alias("sum_y"))
    # From here on there is one row per cell, and a map has a fixed number of those.
    totals = cells.groupBy("map").agg(F.sum("deaths").alias("map_deaths"))
    average = F.col("map_deaths") / F.pow(F.col("extent_cm") / side, 2)
    dense = cells.join(totals, "map").where(F.col("deaths") >= times_average * average)
    return connected_zones(dense, ["map"]).groupBy("map", "first_row", "first_column").agg(
        F.count("*").alias("cells"), F.sum("deaths").alias("deaths"),
        (F.sum("deaths") / F.first("map_deaths")).alias("death_share"),
        (F.sum("sum_x") / F.sum("deaths")).alias("centre_x"), (F.sum("sum_y") / F.sum("deaths")).alias("centre_y"))


def death_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Every death with its kill angle (degrees), the victim's map area and the kill distance (cm)."""
    stored = [c for c in ex.EXPORT_FIELDS if c not in ("vantage_angle", "area_bin", "kill_distance")]
    placed = with_area(events(spark, base, stored), tables.arena_maps(spark, base), "victim_position_x", "victim_position_y")
    return (placed.withColumn("vantage_angle", bearing_degrees(*POSITIONS)).withColumn("kill_distance", distance_cm(*POSITIONS))
            .withColumn("area_bin", F.concat(F.lit("Bin "), F.col("area_bin"))).select("event_id", *ex.EXPORT_FIELDS))


def run_death_enrichment_job(spark: SparkSession, base: str, output_path: str) -> None:
    """Write the enriched deaths as export files, which the risk-area and vantage-angle jobs read.

    Missing angles, areas and distances are written as ``NA``, other missing values as
    empty fields.  End the output path in ``.csv`` for those jobs to take it as text.
    """
    computed = {c: F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in ("vantage_angle", "area_bin", "kill_distance")}
    (death_enrichment(spark, base).drop("event_id").withColumns(computed).write.mode("errorifexists")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(output_path))
