"""Jobs over the user lists, the catalog, the film ratings and the title file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.text import before_first_comma, strip_ascii
from recspark.operators import ids, profile
from recspark.sources import tables

log = logging.getLogger("recspark")


def user_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """user_key -> user_id from the candidate list.

    The key is the line without outer ASCII white space (a blank line gives
    the empty key); the id is the last 1-based line position of the key.
    """
    lines = tables.candidate_lines(spark, folder)
    return ids.key_dictionary(lines, strip_ascii("line"), "line_no", "user_key", "user_id")


def item_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """item_key -> item_id from the catalog: the key as stored, id its last 1-based row position."""
    catalog = tables.news_catalog(spark, folder)
    return ids.key_dictionary(catalog, F.col("item_key"), "line_no", "item_key", "item_id")


def target_user_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct target keys with their first line and number of lines."""
    lines = tables.target_lines(spark, folder)
    return lines.groupBy(before_first_comma("line").alias("user_key")).agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n_lines")
    )


def explicit_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Film ratings as training rows: every row with a rating, repeats and re-ratings kept."""
    return tables.movie_ratings(spark, folder).where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")


def read_explicit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed training rows of the film ratings; logs how many rows lacked a rating."""
    dropped = tables.movie_ratings(spark, folder).agg(F.count_if(F.col("rating").isNull()).alias("n")).first()["n"]
    log.info("read_explicit_ratings: dropped %d rows without a rating", dropped)
    return explicit_training_rows(spark, folder)


def title_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Title lines split on '|' with no quoting: line_no, line, fields, and whether usable."""
    lines = tables.title_lines(spark, folder)
    fields = F.split(F.col("line"), r"\|", -1)
    first = F.get(fields, 0)
    usable = first.rlike(r"^-?[0-9]+\z") & first.try_cast("bigint").isNotNull() & (F.size(fields) >= 2)
    return lines.select("line_no", "line", fields.alias("fields"), F.coalesce(usable, F.lit(False)).alias("usable"))


def parse_title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One title per film id: field 1 of the last usable line for that id."""
    parsed = title_fields(spark, folder).where("usable")
    return parsed.groupBy(F.get("fields", 0).cast("bigint").alias("item_id")).agg(
        F.max_by(F.get("fields", 1), F.col("line_no")).alias("name")
    )


def rejected_title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Title lines that have no integer id or no title field."""
    return title_fields(spark, folder).where(~F.col("usable")).select("line_no", "line")


def _cardinality_sources(spark: SparkSession, folder: str) -> list[tuple[DataFrame, str, dict]]:
    return [
        (tables.news_actions(spark, folder), "news_actions", {"user_key": F.col("user_key"), "item_key": F.col("item_key")}),
        (tables.news_catalog(spark, folder), "news_catalog", {"item_key": F.col("item_key")}),
        (tables.candidate_lines(spark, folder), "candidate_lines", {"user_key": strip_ascii("line")}),
        (tables.target_lines(spark, folder), "target_lines", {"user_key": before_first_comma("line")}),
        (tables.movie_ratings(spark, folder), "movie_ratings", {"user_id": F.col("user_id"), "item_id": F.col("item_id")}),
    ]


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Row, null and distinct counts of each list, log and rating key, one row per key."""
    parts = [profile.key_cardinality(df, name, keys) for df, name, keys in _cardinality_sources(spark, folder)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_key_cardinality(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct-key estimates, one row per key."""
    parts = [
        profile.key_cardinality(df, name, keys, approximate=True, rsd=rsd).select(
            "source", "key_name", "n_rows", F.col("n_distinct").alias("n_distinct_estimate")
        )
        for df, name, keys in _cardinality_sources(spark, folder)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def explicit_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, range, centre, spread and ratings per user and per film of the explicit ratings."""
    return profile.full_profile(
        explicit_training_rows(spark, folder), user="user_id", item="item_id", rating_type="double", with_floors=False
    )


def explicit_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each explicit rating value."""
    return profile.rating_distribution(explicit_training_rows(spark, folder))


def parse_title_file(spark: SparkSession, folder: str) -> DataFrame:
    """One title per film id; logs how many lines were rejected."""
    rejected = rejected_title_lines(spark, folder).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    log.info("parse_title_lines: rejected %d lines", rejected)
    return parse_title_lines(spark, folder)


# Reference SQL (DuckDB, tables registered as views by name) for the jobs above.

# The ASCII white space stripped around candidate lines: space, tab, LF, VT, FF, CR.
ASCII_SPACE_SQL = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

USER_DICTIONARY_SQL = f"""
SELECT key AS user_key, CAST(MAX(pos) AS INTEGER) AS user_id
FROM (SELECT trim(line, {ASCII_SPACE_SQL}) AS key, ROW_NUMBER() OVER (ORDER BY line_no) AS pos FROM candidate_lines)
GROUP BY key
"""

ITEM_DICTIONARY_SQL = """
SELECT item_key, CAST(MAX(pos) AS INTEGER) AS item_id
FROM (SELECT item_key, ROW_NUMBER() OVER (ORDER BY line_no) AS pos FROM news_catalog)
GROUP BY item_key
"""

TARGET_USER_LIST_SQL = """
SELECT split_part(line, ',', 1) AS user_key, MIN(line_no) AS first_line, CAST(COUNT(*) AS BIGINT) AS n_lines
FROM target_lines GROUP BY 1
"""

READ_EXPLICIT_RATINGS_SQL = """
SELECT user_id, item_id, rating FROM movie_ratings WHERE rating IS NOT NULL
"""

PARSE_TITLE_LINES_SQL = """
WITH f AS (SELECT line_no, string_split(line, '|') AS fields FROM title_lines)
SELECT CAST(fields[1] AS BIGINT) AS item_id, arg_max(fields[2], line_no) AS name
FROM f
WHERE regexp_full_match(fields[1], '-?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL AND len(fields) >= 2
GROUP BY 1
"""

KEY_CARDINALITY_SQL = f"""
SELECT 'news_actions' AS source, 'user_key' AS key_name, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE user_key IS NULL) AS BIGINT) AS n_null, CAST(COUNT(DISTINCT user_key) AS BIGINT) AS n_distinct
FROM news_actions
UNION ALL
SELECT 'news_actions', 'item_key', COUNT(*), COUNT(*) FILTER (WHERE item_key IS NULL), COUNT(DISTINCT item_key) FROM news_actions
UNION ALL
SELECT 'news_catalog', 'item_key', COUNT(*), COUNT(*) FILTER (WHERE item_key IS NULL), COUNT(DISTINCT item_key) FROM news_catalog
UNION ALL
SELECT 'candidate_lines', 'user_key', COUNT(*), COUNT(*) FILTER (WHERE line IS NULL),
       COUNT(DISTINCT trim(line, {ASCII_SPACE_SQL})) FROM candidate_lines
UNION ALL
SELECT 'target_lines', 'user_key', COUNT(*), COUNT(*) FILTER (WHERE line IS NULL), COUNT(DISTINCT split_part(line, ',', 1))
FROM target_lines
UNION ALL
SELECT 'movie_ratings', 'user_id', COUNT(*), COUNT(*) FILTER (WHERE user_id IS NULL), COUNT(DISTINCT user_id) FROM movie_ratings
UNION ALL
SELECT 'movie_ratings', 'item_id', COUNT(*), COUNT(*) FILTER (WHERE item_id IS NULL), COUNT(DISTINCT item_id) FROM movie_ratings
"""

EXPLICIT_RATING_SUMMARY_SQL = """
WITH r AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL)
SELECT CAST(COUNT(rating) AS BIGINT) AS n, MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       AVG(rating) AS mean_rating, CAST(FLOOR(AVG(rating)) AS BIGINT) AS mean_floor,
       CAST(MEDIAN(rating) AS DOUBLE) AS median_rating, STDDEV_POP(rating) AS stddev_pop,
       CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT user_id), 0) AS ratings_per_user,
       CAST(COUNT(*) AS DOUBLE) / NULLIF(COUNT(DISTINCT item_id), 0) AS ratings_per_item
FROM r
"""

EXPLICIT_RATING_DISTRIBUTION_SQL = """
SELECT rating, CAST(COUNT(*) AS BIGINT) AS n, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY rating
"""
