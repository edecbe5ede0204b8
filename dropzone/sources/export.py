"""The enriched death export: raw CSV lines addressed by field position.

Each export file is stored as ``(file_name, line_no, line)`` with line 1 the
header.  Lines are split with one JVM regular expression (commas outside
double quotes; ``""`` inside quotes is one quote), so parsing stays in
generated code and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropzone.functions.measures import NUMBER_PATTERN, area_number
from dropzone.operators.lookups import join_small

# Field names of the export, in file order (zero-based positions 0 to 14).
EXPORT_FIELDS = [
    "killed_by", "killer_name", "killer_placement", "killer_position_x", "killer_position_y",
    "map", "match_id", "time", "victim_name", "victim_placement", "victim_position_x",
    "vantage_angle", "victim_position_y", "area_bin", "kill_distance",
]
INT_FIELDS = {"killer_placement", "victim_placement"}
DOUBLE_FIELDS = {"killer_position_x", "killer_position_y", "time", "victim_position_x",
                 "vantage_angle", "victim_position_y", "kill_distance"}
AREA_FIELD = 13
ANGLE_FIELD = 11

# One field per match, each led by a comma: plain characters and quoted parts,
# in which commas do not count; a quote that is never closed is a plain
# character.  Possessive loops keep long lines from deep backtracking.
_FIELD = r',((?:[^",]++|"(?:[^"]++|"")*+"|")*+)'


def read_export(spark: SparkSession, *paths: str) -> DataFrame:
    """Export lines from a Parquet line table, or from raw files when the path ends in ``.csv``."""
    return read_export_files(spark, *paths) if all(p.endswith(".csv") for p in paths) else spark.read.parquet(*paths)


def read_export_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw export files as numbered lines: file_name, line_no from 1, and the line unchanged.

    Files are read in pieces by many tasks.  A line's number is its place in its
    piece plus the lines of the pieces before, which are counted first.  Folders
    named ``file_name=...``, as Spark writes them, name the files within.
    """
    lines = spark.read.text(list(paths))
    name = F.col("file_name") if "file_name" in lines.columns else F.col("_metadata.file_name")
    placed = lines.select(name.alias("file_name"), F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
                          F.col("_metadata.file_block_start").alias("piece"), F.col("value").alias("line"))
    pieces = placed.groupBy("file", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("file", "piece", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return join_small(placed, pieces, ["file", "piece"], "inner").select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def data_lines(export: DataFrame) -> DataFrame:
    """All lines but the header, which is line 1 of every file."""
    return export.where(F.col("line_no") != 1)


def split_fields(line: Column | str) -> Column:
    """CSV fields of a line, quotes removed; an empty line has no fields."""
    col = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(_FIELD), F.lit(1))
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
    ).otherwise(f))
    return F.when(col == "", F.array().cast("array<string>")).otherwise(unquoted)


def field(fields: Column, index: int) -> Column:
    """Zero-based field ``index``; null when the line is too short."""
    return F.try_element_at(fields, F.lit(index + 1))


def select_fields(export: DataFrame, names: dict[int, str]) -> DataFrame:
    """Data lines reduced to the fields at the given zero-based positions, as text.

    ``{11: "angle", 13: "area"}`` reads the angle and area labels; a field a
    line does not have is null.
    """
    fields = split_fields("line")
    return data_lines(export).select(*[field(fields, i).alias(n) for i, n in sorted(names.items())])


def with_fields(export: DataFrame) -> DataFrame:
    """Data lines with their split ``fields`` array and ``n_fields``."""
    lines = data_lines(export)
    return lines.withColumn("fields", split_fields("line")).withColumn("n_fields", F.size("fields"))


def area_label(fields: Column) -> Column:
    """Area label exactly as written in field 13; ``NA`` when absent."""
    return F.coalesce(field(fields, AREA_FIELD), F.lit("NA"))


def _number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parsed_fields(export: DataFrame) -> DataFrame:
    """Every data line as typed, named columns.

    Text fields keep their text (an empty field is null); numbers are the
    trimmed text read as a number, null if ``NA`` or unreadable; placements are
    integers; ``area_bin`` is k for ``Bin k``.
    """
    lines = with_fields(export)
    cols = [F.col("file_name"), F.col("line_no"), F.col("n_fields").cast("int").alias("n_fields")]
    for i, name in enumerate(EXPORT_FIELDS):
        raw = field(F.col("fields"), i)
        text = F.when(raw != "", raw)
        if name in INT_FIELDS:
            value = F.when(F.trim(text).rlike(r"^[+-]?[0-9]+\z"), F.trim(text).try_cast("int"))
        elif name in DOUBLE_FIELDS:
            value = _number(text)
        elif name == "area_bin":
            value = area_number(text)
        else:
            value = text
        cols.append(value.alias(name))
    return lines.select(*cols)


def quarantine(export: DataFrame, expected_fields: int = len(EXPORT_FIELDS)) -> DataFrame:
    """Data lines that are not a complete record, with the reason.

    ``empty`` for a line with no characters, ``short`` for fewer fields than
    expected, ``long`` for more.
    """
    lines = with_fields(export)
    reason = (F.when(F.col("line") == "", "empty")
              .when(F.col("n_fields") < expected_fields, "short")
              .when(F.col("n_fields") > expected_fields, "long"))
    return (lines.select("file_name", "line_no", "line", F.col("n_fields").cast("int").alias("n_fields"),
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
