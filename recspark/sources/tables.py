"""Readers for the project's Parquet tables.

Each table lives as ``<folder>/<name>.parquet``. Readers declare nothing
beyond the name: Parquet carries the schema, and Catalyst prunes columns and
pushes filters into the scan for whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTION_COLUMNS = ["user_key", "item_key", "action_ts", "action", "ingest_ts", "client_info"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def news_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw action log: user_key, item_key, action_ts, action, ingest_ts, client_info."""
    return table(spark, folder, "news_actions")


def news_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The news catalog, one row per data line, ordered by line_no."""
    return table(spark, folder, "news_catalog")


def candidate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate user list, one raw line per row with its line_no."""
    return table(spark, folder, "candidate_lines")


def target_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The target user list, one raw 'user_key,date' line per row."""
    return table(spark, folder, "target_lines")


def user_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Saved user vectors: user_key, features array<float>."""
    return table(spark, folder, "user_factors")


def item_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Saved item vectors: item_key, features array<float>."""
    return table(spark, folder, "item_factors")


def archive_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Item vectors of the whole news archive: item_key, features array<float>."""
    return table(spark, folder, "archive_factors")


def movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit film ratings: user_id, item_id, rating, rated_at."""
    return table(spark, folder, "movie_ratings")


def title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The pipe-separated film title file, one raw line per row."""
    return table(spark, folder, "title_lines")
