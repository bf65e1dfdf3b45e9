"""Structured Streaming jobs over the action log.

* ``start_ratings_stream`` keeps a ratings table current. Each micro-batch
  is folded to one action mask per (user, item); the ratings are those rows
  OR-ed per pair.
* ``start_dedup_stream`` drops resent rows. A resent row repeats the arrival
  time, so a micro-batch is compared with the rows of its arrival dates only.
* ``start_daily_counts_stream`` counts actions per item and day of action
  time. Each micro-batch adds its per (item, day, user) counts, which gives exact
  distinct users and accepts late rows of any age. Days that ended four
  days before the latest action time seen are closed, and their counts are
  written once to a table of their own.

Restarts resume from the stream checkpoint. Every micro-batch writes
partitions of its own, so one that is repeated after a stop replaces
what it wrote. All folds are order-independent, so results do not depend on
how rows are batched.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recspark.functions.actions import is_usable_action, rating_from_mask, utc_date
from recspark.operators.ratings import action_masks
from recspark.sinks.batches import BATCH, read_batches, write_batch
from recspark.sources.tables import ACTION_COLUMNS

# Rows up to this much older than the latest action time seen are always counted.
DAILY_LATENESS = timedelta(days=4)


def _start(df: DataFrame, checkpoint: str, available_now: bool, processing_time: str | None, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    for key, value in sink.items():
        writer = getattr(writer, key)(*value) if isinstance(value, tuple) else getattr(writer, key)(value)
    return writer.start()


def merge_masks(base: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Union of (user_key, item_key, mask) tables with masks OR-ed per pair."""
    both = updates if base is None else base.unionByName(updates)
    return both.groupBy("user_key", "item_key").agg(F.bit_or("mask").alias("mask"))


MASK_SCHEMA = "user_key string, item_key string, mask int"


def start_ratings_stream(
    log_stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain presence-weighted ratings of the streamed log.

    The work per micro-batch follows the batch, not the table.
    """
    usable = log_stream.where(is_usable_action()).select("user_key", "item_key", "action")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(action_masks(batch), table_root, batch_id)

    return _start(usable, checkpoint, available_now, processing_time, foreachBatch=apply)


def ratings_masks(spark: SparkSession, table_root: str) -> DataFrame:
    """The current (user_key, item_key, mask) of every pair."""
    return merge_masks(None, read_batches(spark, table_root, MASK_SCHEMA))


def ratings_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current ratings: (user_key, item_key, rating int), one row per pair."""
    return ratings_masks(spark, table_root).select("user_key", "item_key", rating_from_mask("mask").alias("rating"))


def start_dedup_stream(
    log_stream: DataFrame, table_root: str, checkpoint: str,
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Append each distinct log row once, in whatever order files arrive; nulls compare equal.

    A repeated row has the arrival time of the first, so a batch is compared
    with the stored rows of its own arrival dates only.
    """
    schema = f"{schema_ddl(log_stream)}, arrived date"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select(ACTION_COLUMNS).distinct().withColumn("arrived", utc_date("ingest_ts"))
        dates = [r[0] for r in new.select("arrived").distinct().collect()]
        earlier = read_batches(spark, table_root, schema).where(F.col(BATCH) < batch_id)
        stored = earlier.where(F.col("arrived").isin(dates) | F.col("arrived").isNull())
        same = reduce(and_, (F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*ACTION_COLUMNS, "arrived"]))
        fresh = new.alias("n").join(stored.alias("s"), same, "left_anti")
        write_batch(fresh, table_root, batch_id, partition_by="arrived")

    return _start(log_stream, checkpoint, available_now, processing_time, foreachBatch=apply)


def schema_ddl(log_stream: DataFrame) -> str:
    """The log's columns as a table of batches takes them."""
    return ", ".join(f"{c} {log_stream.schema[c].dataType.simpleString()}" for c in ACTION_COLUMNS)


def deduplicated(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """The distinct rows stored so far."""
    return read_batches(spark, table_root, schema).drop(BATCH)


DAILY_USER_SCHEMA = "item_key string, day date, user_key string, n long, n_views long"


def fold_daily(rows: DataFrame) -> DataFrame:
    """Sum appended per (item_key, day, user_key) counts."""
    return rows.groupBy("item_key", "day", "user_key").agg(F.sum("n").alias("n"), F.sum("n_views").alias("n_views"))


DAILY_SCHEMA = "item_key string, day date, n_actions bigint, n_views bigint, n_users bigint"
_DAY_US = 86_400_000_000


def start_daily_counts_stream(
    log_stream: DataFrame, table_root: str, checkpoint: str, lateness: timedelta = DAILY_LATENESS,
    available_now: bool = True, processing_time: str | None = None, closed_root: str | None = None,
) -> StreamingQuery:
    """Maintain per item, day and user action counts of the streamed log.

    With ``closed_root``, each micro-batch also writes the days that closed in
    it to a table of their own, so every day is there once, as it stood when
    it could no longer change.
    """
    usable = log_stream.where(is_usable_action()).select(
        "item_key", utc_date("action_ts").alias("day"), "user_key", "action", "action_ts"
    )
    lateness_us = int(lateness.total_seconds() * 1_000_000)

    def apply(batch: DataFrame, batch_id: int) -> None:
        updates = batch.groupBy("item_key", "day", "user_key").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("action") == "view").alias("n_views")
        )
        write_batch(updates, table_root, batch_id, partition_by="day")
        if closed_root:
            before, after = _latest_actions(batch, f"{closed_root}_latest", batch_id)
            if after is not None:
                closed = _closed_days(batch.sparkSession, table_root, batch_id, before and before - lateness_us, after - lateness_us)
                write_batch(closed, closed_root, batch_id)

    return _start(usable, checkpoint, available_now, processing_time, foreachBatch=apply)


def _latest_actions(batch: DataFrame, path: str, batch_id: int) -> tuple[int | None, int | None]:
    """The latest action time, in microseconds, seen before a micro-batch and with it; the next one finds it in a row at path."""
    spark = batch.sparkSession
    kept = read_batches(spark, path, "latest long").where(F.col(BATCH) == batch_id - 1).first()
    before, own = kept and kept["latest"], batch.agg(F.max(F.unix_micros("action_ts"))).first()[0]
    after = max((t for t in (before, own) if t is not None), default=None)
    write_batch(spark.createDataFrame([(after,)], "latest long").coalesce(1), path, batch_id)
    return before, after


def _closed_days(spark: SparkSession, table_root: str, batch_id: int, after: int | None, until: int) -> DataFrame:
    """The counts of the days that ended after one instant and until another; only their partitions are read."""
    ended = (F.unix_date("day").cast("long") + 1) * F.lit(_DAY_US)
    rows = read_batches(spark, table_root, DAILY_USER_SCHEMA).where((F.col(BATCH) <= batch_id) & (ended <= F.lit(until)))
    return _per_day(fold_daily(rows if after is None else rows.where(ended > F.lit(after))))


def _per_day(per_user: DataFrame) -> DataFrame:
    return per_user.groupBy("item_key", "day").agg(
        F.sum("n").cast("bigint").alias("n_actions"),
        F.sum("n_views").cast("bigint").alias("n_views"),
        F.count(F.lit(1)).alias("n_users"),
    )


def daily_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Per (item_key, day): n_actions, n_views and distinct n_users so far."""
    return _per_day(fold_daily(read_batches(spark, table_root, DAILY_USER_SCHEMA)))


def closed_daily_counts(spark: SparkSession, closed_root: str) -> DataFrame:
    """The emitted days: each (item_key, day) once, as it stood when its day closed."""
    return read_batches(spark, closed_root, DAILY_SCHEMA).drop(BATCH)
