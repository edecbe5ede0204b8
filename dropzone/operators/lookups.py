"""Joins against the small catalogs (maps, weapons).

The catalogs are dimension tables.  They are broadcast only after their row
count has been checked against a bound; beyond it the join falls back to a
regular shuffle join, so a catalog that grows never overwhelms executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions.measures import area_bin, cause_key

BROADCAST_MAX_ROWS = 100_000


def join_small(left: DataFrame, right: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``right`` into ``left``, broadcasting ``right`` only when provably small."""
    n = right.limit(max_rows + 1).count()
    side = F.broadcast(right) if n <= max_rows else right
    return left.join(side, on=on, how=how)


def with_category(df: DataFrame, catalog: DataFrame, cause_col: str = "killed_by",
                  out_col: str = "category") -> DataFrame:
    """Attach the weapon category of a normalised cause; ``unknown`` if none.

    The stored cause is trimmed and lower-cased before matching
    ``weapon_code`` exactly.
    """
    codes = catalog.select(F.col("weapon_code").alias("_code"), F.col("category").alias("_category"))
    keyed = df.withColumn("_code", cause_key(cause_col))
    joined = join_small(keyed, codes.dropDuplicates(["_code"]), on="_code", how="left")
    return joined.withColumn(out_col, F.coalesce(F.col("_category"), F.lit("unknown"))).drop("_code", "_category")


def with_area(df: DataFrame, maps: DataFrame, x: str, y: str, out_col: str = "area_bin",
              map_col: str = "map") -> DataFrame:
    """Attach the map area of point (x, y), looking the map up by exact name.

    Points on uncatalogued or missing maps, with missing coordinates or off
    the map get a null area.
    """
    dims = maps.select(F.col("map_name").alias("_map"), F.col("extent_cm").alias("_extent"),
                       F.col("grid_size").alias("_grid"))
    joined = join_small(df.withColumn("_map", F.col(map_col)), dims, on="_map", how="left")
    return joined.withColumn(out_col, area_bin(x, y, "_extent", "_grid")).drop("_map", "_grid")


def with_extent(df: DataFrame, maps: DataFrame, map_col: str = "map") -> DataFrame:
    """Attach ``extent_cm`` and ``grid_size`` of the map, matched by exact name."""
    dims = maps.select(F.col("map_name").alias("_map"), "extent_cm", "grid_size")
    return join_small(df.withColumn("_map", F.col(map_col)), dims, on="_map", how="left").drop("_map")
