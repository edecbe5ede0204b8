"""The per-player match statistics shards.

The stats export prints every column as text.  These helpers read the text,
align shards by column name and give each measure its number type with the
tolerant :func:`dropzone.functions.measures.measure` parser.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.functions.measures import measure, parse_match_date

# Numeric columns of the stats export, in export order.
NUMERIC_COLUMNS = [
    "game_size", "party_size", "player_assists", "player_dbno", "player_dist_ride",
    "player_dist_walk", "player_dmg", "player_kills", "player_survive_time",
    "team_id", "team_placement",
]

# The nine play-style features, in the order models see them.
STYLE_FEATURES = [
    "party_size", "player_assists", "player_dbno", "player_dist_ride", "player_dist_walk",
    "player_dmg", "player_kills", "player_survive_time", "team_placement",
]

TEXT_COLUMNS = ["source_file", "date", "match_id", "match_mode", "player_name"]


def read_shards(spark: SparkSession, paths: list[str], fmt: str = "csv",
                by_name: bool = True, escape: str = '"') -> DataFrame:
    """Read stats shards with every column as text and union them.

    ``fmt='csv'`` reads header CSV without schema inference; ``by_name`` aligns
    shards whose columns are ordered differently (a positional union would
    silently mix them up).  A ``source_file`` column records the shard.
    """
    from dropzone.sources.tables import read_csv_text

    frames = []
    for path in paths:
        df = read_csv_text(spark, [path], escape) if fmt == "csv" else spark.read.format(fmt).load(path)
        df = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        if "source_file" not in df.columns:
            df = df.withColumn("source_file", F.col("_metadata.file_name"))
        frames.append(df)
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return reduce(lambda a, b: a.union(b), frames)


def typed(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast the numeric stats columns to doubles; other columns keep their text.

    ``match_date`` is the match start read as a UTC timestamp.  Bad text becomes
    null instead of failing the job.
    """
    numeric = columns or NUMERIC_COLUMNS
    out = []
    for c in raw.columns:
        if c in numeric:
            out.append(measure(c).alias(c))
        elif c == "date":
            out.append(parse_match_date("date").alias("match_date"))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def typed_union(raw: DataFrame) -> DataFrame:
    """All stats rows, both shards, duplicates kept, in the documented column order."""
    t = typed(raw)
    order = ["source_file", "match_date", "game_size", "match_id", "match_mode", "party_size",
             "player_assists", "player_dbno", "player_dist_ride", "player_dist_walk", "player_dmg",
             "player_kills", "player_name", "player_survive_time", "team_id", "team_placement"]
    return t.select(*order)


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per stats row, counting rows that repeat in both shards once.

    Rows equal in every column but ``source_file`` are the same player-match
    exported twice.  The partial aggregation of ``distinct`` removes most
    copies before the shuffle.
    """
    return raw.drop("source_file").distinct()


def usable(df: DataFrame, columns: list[str]) -> Column:
    """Predicate: every column present and not negative."""
    return reduce(lambda a, b: a & b, [(F.col(c).isNotNull() & (F.col(c) >= 0)) for c in columns])


def mode_key(c: Column | str = "match_mode") -> Column:
    """Match mode trimmed and lower-cased; empty text is missing."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(col))
    return F.when(t != "", t)


def clean_table(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate stats rows into (clean, quarantine).

    A row is valid when ``match_id`` and ``player_name`` are present and the
    nine style features are numbers of at least zero.  Valid rows exported in
    both shards appear once, with ``n_copies`` the input rows they stand for.
    The quarantine keeps each invalid input row with the names of its failing
    columns.
    """
    checks = [(c, measure(c)) for c in STYLE_FEATURES]
    failing = F.array_compact(F.array(
        F.when(F.col("match_id").isNull(), F.lit("match_id")),
        F.when(F.col("player_name").isNull(), F.lit("player_name")),
        *[F.when(v.isNull() | (v < 0), F.lit(c)) for c, v in checks],
    ))
    flagged = raw.withColumn("failing_columns", failing)
    quarantine = flagged.where(F.size("failing_columns") > 0)
    valid = flagged.where(F.size("failing_columns") == 0).drop("failing_columns", "source_file")
    grouped = valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    clean = grouped.select(
        "match_id", "player_name",
        F.lower(F.trim("match_mode")).alias("match_mode"),
        measure("team_id").try_cast("int").alias("team_id"),
        *[measure(c).alias(c) for c in STYLE_FEATURES],
        "n_copies",
    )
    return clean, quarantine


def quality_report(raw: DataFrame) -> DataFrame:
    """Per shard and numeric column: how the raw measure texts fail or need repair.

    Every value lands in exactly one of null, empty, ``NA``, bad text, negative
    or ok; ``n_padded`` counts the numbers that carried surrounding spaces.
    The columns are unpivoted with ``stack`` so one aggregation covers all.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in NUMERIC_COLUMNS)
    long = raw.selectExpr("source_file", f"stack({len(NUMERIC_COLUMNS)}, {pairs}) as (column_name, text)")
    t = F.trim("text")
    v = measure("text")
    cls = (F.when(F.col("text").isNull(), "null")
           .when(t == "", "empty")
           .when(t == "NA", "na")
           .when(v.isNull(), "bad")
           .when(v < 0, "negative")
           .otherwise("ok"))
    flagged = long.select("source_file", "column_name", cls.alias("cls"),
                          (v.isNotNull() & (F.col("text") != t)).alias("padded"))

    def n(label: str) -> Column:
        return F.count(F.when(F.col("cls") == label, 1)).alias(f"n_{label}")

    return flagged.groupBy("source_file", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), n("null"), n("empty"), n("na"), n("bad"), n("negative"),
        n("ok"), F.count(F.when(F.col("padded"), 1)).alias("n_padded"),
    )
