"""Streaming jobs run over the stored action log.

Each job reads the log table as a file stream, runs until every available
file is processed (an available-now trigger), and returns the resulting
table. The checkpoint and the output live in a fresh folder of the run, so
the same calls serve a long-running deployment with a processing-time
trigger and a landing folder instead of the table file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.session import work_dir
from recspark.sources.stream import action_log_stream, table_file_pattern
from recspark.streaming import jobs


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return action_log_stream(spark, table_file_pattern(folder, "news_actions"))


def stream_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings maintained from the log read as a stream."""
    out = work_dir(spark, "stream_ratings")
    jobs.start_ratings_stream(_log_stream(spark, folder), f"{out}/ratings", f"{out}/checkpoint").awaitTermination()
    return jobs.ratings_table(spark, f"{out}/ratings")


def stream_dedup_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The log with resent duplicate rows dropped as it streams in."""
    out = work_dir(spark, "stream_dedup_actions")
    log = _log_stream(spark, folder)
    jobs.start_dedup_stream(log, f"{out}/actions", f"{out}/checkpoint").awaitTermination()
    return jobs.deduplicated(spark, f"{out}/actions", jobs.schema_ddl(log))


def stream_item_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions, views and distinct users per item and day, from the log read as a stream."""
    out = work_dir(spark, "stream_item_daily_counts")
    jobs.start_daily_counts_stream(
        _log_stream(spark, folder), f"{out}/daily", f"{out}/checkpoint", closed_root=f"{out}/closed"
    ).awaitTermination()
    return jobs.daily_counts(spark, f"{out}/daily")


def closed_item_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The (item, day) counts the daily stream has closed: days that ended four or more days
    before the latest action time it saw, which later rows can no longer change."""
    out = work_dir(spark, "closed_item_daily_counts")
    jobs.start_daily_counts_stream(
        _log_stream(spark, folder), f"{out}/daily", f"{out}/checkpoint", closed_root=f"{out}/closed"
    ).awaitTermination()
    return jobs.closed_daily_counts(spark, f"{out}/closed")


# Reference SQL (DuckDB, tables registered as views by name): the final tables of the streams.

# Usable log rows with their UTC action day.
STREAM_CTE = """
WITH usable AS (
    SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(action_ts) / 86400000000) AS INTEGER) AS DATE) AS day
    FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
),
weights(action, w) AS (VALUES ('view', 1), ('deep_view', 2), ('comment', 3), ('collect', 4), ('share', 5))
"""

STREAM_RATINGS_SQL = STREAM_CTE + """
SELECT user_key, item_key, CAST(SUM(w) AS INTEGER) AS rating
FROM (SELECT DISTINCT user_key, item_key, action FROM usable) JOIN weights USING (action)
GROUP BY user_key, item_key
"""

STREAM_DEDUP_ACTIONS_SQL = """
SELECT DISTINCT user_key, item_key, action_ts, action, ingest_ts, client_info FROM news_actions
"""

STREAM_ITEM_DAILY_COUNTS_SQL = STREAM_CTE + """
SELECT item_key, day, CAST(COUNT(*) AS BIGINT) AS n_actions,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS n_views,
       CAST(COUNT(DISTINCT user_key) AS BIGINT) AS n_users
FROM usable GROUP BY item_key, day
"""

CLOSED_ITEM_DAILY_COUNTS_SQL = STREAM_CTE + """
, mark AS (SELECT MAX(epoch_us(action_ts)) - 4 * 86400000000 AS wm FROM usable)
SELECT item_key, day, CAST(COUNT(*) AS BIGINT) AS n_actions,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS n_views,
       CAST(COUNT(DISTINCT user_key) AS BIGINT) AS n_users
FROM usable
WHERE (CAST(day - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000 <= (SELECT wm FROM mark)
GROUP BY item_key, day
"""
