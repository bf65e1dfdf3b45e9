"""Loading the raw log into a clean table, and day-by-day rating upserts."""

from __future__ import annotations

import math
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.actions import ACTION_WEIGHTS, action_bit, is_tracked_action, is_usable_action, rating_from_mask, utc_date
from recspark.session import work_dir
from recspark.sinks import files
from recspark.sinks.batches import overwrite_partitions
from recspark.sources import tables
from recspark.sources.tables import ACTION_COLUMNS

# Log rows that a task searches for copies at once.
ROWS_PER_TASK = 500_000


def malformed_reason(item: str = "item_key", action: str = "action") -> F.Column:
    """The first reason a log row is malformed, or null when it is well formed."""
    return (
        F.when(F.col(item).isNull(), "null_item")
        .when(F.col(action).isNull(), "null_action")
        .when(~is_tracked_action(action), "unknown_action")
    )


def clean_actions(log_rows: DataFrame) -> DataFrame:
    """Distinct well-formed rows (nulls equal) with their UTC action date.

    Few rows have copies, so a task that looked for them before the shuffle
    would hold nearly all it reads. Rows are dealt by all six columns instead,
    over tasks whose number grows with the log; a hot account's rows are
    spread over all of them.
    """
    well_formed = log_rows.where(is_usable_action()).select(*ACTION_COLUMNS)
    least = int(log_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, math.ceil(log_rows.count() / ROWS_PER_TASK))
    return well_formed.repartition(parts, *ACTION_COLUMNS).distinct().withColumn("action_date", utc_date("action_ts"))


def write_clean_actions(clean: DataFrame, path: str) -> str:
    """Write the clean table partitioned by action_date.

    Dynamic partition overwrite replaces exactly the dates present in
    ``clean``, so writing the same input again leaves the same table and
    never appends a second copy.
    """
    # Rebalancing clusters rows by date for few files per date, and lets
    # adaptive execution split a large date over several tasks.
    return overwrite_partitions(clean.hint("rebalance", "action_date"), path, ["action_date"])


def ingest_action_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the log into a table partitioned by action date; quarantine malformed rows by reason.

    A rerun into the same folder ``out`` replaces the dates and reasons that it finds.
    """
    out = out or work_dir(spark, "ingest_action_log")
    raw = tables.news_actions(spark, folder)
    rejected = raw.select(*ACTION_COLUMNS, malformed_reason().alias("reason")).where(F.col("reason").isNotNull())
    quarantine = spark.read.parquet(overwrite_partitions(rejected, f"{out}/quarantine", ["reason"]))
    files.report(quarantine.groupBy("reason").count(), "malformed log rows per reason")
    path = write_clean_actions(clean_actions(raw), f"{out}/actions")
    return spark.read.parquet(path).select(*ACTION_COLUMNS, "action_date")


def updates_by_arrival_day(log_rows: DataFrame) -> DataFrame:
    """One pass over the log: (user_key, item_key, mask, arrived), the actions of each pair that arrived on each UTC day."""
    usable = log_rows.where(is_usable_action()).withColumn("arrived", utc_date("ingest_ts"))
    return usable.groupBy("arrived", "user_key", "item_key").agg(F.bit_or(action_bit("action")).alias("mask"))


def apply_days(updates: DataFrame, table_root: str) -> str:
    """Merge the days of some updates into the ratings table.

    Each day is a partition, which shows that the day has been applied.
    Applying a day again, even after later ones, replaces the partition by itself.
    """
    return overwrite_partitions(updates.hint("rebalance", "arrived"), table_root, ["arrived"])


def apply_day(spark: SparkSession, log_rows: DataFrame, table_root: str, day: date) -> str:
    """Merge the usable rows that arrived on one UTC day, the daily job of a deployment.

    The day is selected by a range on ``ingest_ts``, which the Parquet scan
    uses to skip row groups of other days.
    """
    start = datetime.combine(day, time.min, tzinfo=timezone.utc)
    arrived = (F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(start + timedelta(days=1)))
    return apply_days(updates_by_arrival_day(log_rows.where(arrived)), table_root)


def ratings_with_dates(spark: SparkSession, table_root: str) -> DataFrame:
    """The ratings table: each pair's rating by all its actions so far, and the last day that brought one."""
    days = spark.read.schema("user_key string, item_key string, mask int, arrived date").parquet(table_root)
    pairs = days.groupBy("user_key", "item_key").agg(F.bit_or("mask").alias("mask"), F.max("arrived").alias("updated_on"))
    return pairs.select("user_key", "item_key", rating_from_mask("mask", ACTION_WEIGHTS).alias("rating"), "updated_on")


def upsert_ratings_by_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring a ratings table up to date with every arrival day of the log, each as its own batch, in one pass.

    With ``out``, the folder of a table that exists, its days are replaced and others stay.
    """
    out = out or f"{work_dir(spark, 'upsert_ratings_by_day')}/ratings"
    return ratings_with_dates(spark, apply_days(updates_by_arrival_day(tables.news_actions(spark, folder)), out))


# Reference SQL (DuckDB, tables registered as views by name) for the jobs above.

INGEST_ACTION_LOG_SQL = """
SELECT DISTINCT user_key, item_key, action_ts, action, ingest_ts, client_info,
       CAST(DATE '1970-01-01' + CAST(floor(epoch_us(action_ts) / 86400000000) AS INTEGER) AS DATE) AS action_date
FROM news_actions
WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
"""

UPSERT_RATINGS_BY_DAY_SQL = """
WITH usable AS (
    SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ingest_ts) / 86400000000) AS INTEGER) AS DATE) AS arrived
    FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
),
weights(action, w) AS (VALUES ('view', 1), ('deep_view', 2), ('comment', 3), ('collect', 4), ('share', 5)),
rated AS (
    SELECT user_key, item_key, CAST(SUM(w) AS INTEGER) AS rating
    FROM (SELECT DISTINCT user_key, item_key, action FROM usable) JOIN weights USING (action)
    GROUP BY user_key, item_key
),
dated AS (SELECT user_key, item_key, MAX(arrived) AS updated_on FROM usable GROUP BY user_key, item_key)
SELECT user_key, item_key, rating, updated_on FROM rated JOIN dated USING (user_key, item_key)
"""
