"""Reports over the enriched death export files.

The export is read line by line; fields are addressed by position, as the
export files carry no stable schema beyond their header line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.measures import angle_label_from_text, area_number
from dropzone.operators.histograms import count_by, grid_rows
from dropzone.operators.lookups import with_category
from dropzone.sources import export as ex
from dropzone.sources import tables
from dropzone.sources.paths import path_exists
from dropzone.sources.sinks import write_counts_text, write_report_csv


def area_counts(export: DataFrame) -> DataFrame:
    """Deaths per area label (field 13 as written; ``NA`` for short lines)."""
    lines = ex.data_lines(export).select(ex.area_label(ex.split_fields("line")).alias("area_bin"))
    return count_by(lines, ["area_bin"], "death_count")


def angle_counts(export: DataFrame) -> DataFrame:
    """Deaths per whole-degree kill angle read from field 11; ``NA`` when unreadable."""
    lines = ex.data_lines(export).select(
        angle_label_from_text(ex.field(ex.split_fields("line"), ex.ANGLE_FIELD)).alias("angle"))
    return count_by(lines, ["angle"], "death_count")


def risk_area_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many deaths each map area label saw in the death export."""
    return area_counts(tables.death_export(spark, base))


def vantage_angle_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many deaths happened at each whole-degree kill angle in the export."""
    return angle_counts(tables.death_export(spark, base))


def risk_area_grid(spark: SparkSession, base: str) -> DataFrame:
    """The 64 area counts laid out as the 8x8 map heat grid, bottom line first."""
    counts = area_counts(tables.death_export(spark, base))
    valid = counts.select(area_number("area_bin").alias("bin"), "death_count").where("bin IS NOT NULL")
    # Top line first, as the map is drawn (the bottom line holds bins 1-8).
    return grid_rows(valid, "bin", "death_count", n=8).orderBy(F.col("grid_row").desc())


def death_export_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every export data line as typed, named columns."""
    return ex.parsed_fields(tables.death_export(spark, base))


def death_export_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Export lines that are not a complete 15-field record, with the reason."""
    return ex.quarantine(tables.death_export(spark, base))


def export_weapon_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Deaths per map and weapon category in the export, with each category's share of the map."""
    lines = ex.data_lines(tables.death_export(spark, base)).select(ex.split_fields("line").alias("f"))
    rows = lines.select(ex.field(F.col("f"), 0).alias("killed_by"), ex.field(F.col("f"), 5).alias("map"))
    # Count each stored cause first: only the few distinct ones meet the catalog.
    causes = with_category(count_by(rows, ["killed_by", "map"], "n"), tables.weapon_catalog(spark, base))
    counts = causes.groupBy("map", "category").agg(F.sum("n").alias("deaths"))
    return counts.withColumn("share", F.col("deaths") / F.sum("deaths").over(Window.partitionBy("map")))


# ---------------------------------------------------------------- batch jobs


def run_risk_area_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count deaths per area label of export lines and write the raw and report files.

    Writes ``<output>/raw`` (``label<TAB>count``, byte order) and
    ``<output>/report`` (``AREA BIN,DEATH COUNT`` by bin number, ``NA`` last).
    Fails if the output folder already exists.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    counts = area_counts(ex.read_export(spark, input_path)).persist()
    try:
        write_counts_text(counts, "area_bin", "death_count", os.path.join(output_path, "raw"))
        write_report_csv(counts, ("AREA BIN", "DEATH COUNT"), "area_bin", "death_count",
                         area_number("area_bin"), os.path.join(output_path, "report"))
    finally:
        counts.unpersist()
    return spark.read.option("sep", "\t").schema("area_bin string, death_count long").csv(
        os.path.join(output_path, "raw"))


def run_vantage_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count deaths per whole-degree angle of export lines and write raw and report files."""
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    counts = angle_counts(ex.read_export(spark, input_path)).persist()
    try:
        write_counts_text(counts, "angle", "death_count", os.path.join(output_path, "raw"))
        write_report_csv(counts, ("Angle", "Death Count"), "angle", "death_count",
                         F.col("angle").try_cast("int"), os.path.join(output_path, "report"))
    finally:
        counts.unpersist()
    return spark.read.option("sep", "\t").schema("angle string, death_count long").csv(
        os.path.join(output_path, "raw"))


def run_export_parse_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Parse export lines into a typed table and write incomplete lines to a quarantine beside it."""
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    export = ex.read_export(spark, input_path)
    ex.parsed_fields(export).write.parquet(os.path.join(output_path, "deaths"))
    ex.quarantine(export).write.parquet(os.path.join(output_path, "quarantine"))


