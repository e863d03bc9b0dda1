"""Readers for the catalog tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Readers
return lazy DataFrames, so Catalyst pushes filters and column pruning into the
scan of whatever the calling job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("tracks", "track_feed", "playlists", "playlist_items", "seed_requests", "genres")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def track_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_feed")


def playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "playlists")


def playlist_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "playlist_items")


def seed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seed_requests")


def genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "genres")
