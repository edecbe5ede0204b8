"""Locating the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def kill_log(spark: SparkSession, base: str) -> DataFrame:
    """The death feed: one row per delivery of a death event."""
    return read_table(spark, base, "kill_log")


def match_player_stats(spark: SparkSession, base: str) -> DataFrame:
    """The player-match statistics, both text shards."""
    return read_table(spark, base, "match_player_stats")


def death_export(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the enriched death export files."""
    return read_table(spark, base, "death_export")


def arena_maps(spark: SparkSession, base: str) -> DataFrame:
    """The map catalog (extent and area grid of each map)."""
    return read_table(spark, base, "arena_maps")


def weapon_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The weapon catalog (canonical cause codes and categories)."""
    return read_table(spark, base, "weapon_catalog")


def read_csv_text(spark: SparkSession, paths: list[str], escape: str = '"') -> DataFrame:
    """Read header CSV files with every column as text (no schema inference).

    Missing trailing fields become null; ``escape='"'`` reads doubled quotes
    inside quoted fields.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("escape", escape)
            .option("mode", "PERMISSIVE").csv(paths))
