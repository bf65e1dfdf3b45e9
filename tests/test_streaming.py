"""Streams survive a stop and a restart, and agree with the batch jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from recspark.operators import ratings
from recspark.sinks.batches import compact
from recspark.sources.stream import action_log_stream
from recspark.streaming import jobs


def land_in_parts(spark, folder, landing, parts):
    """Split the stored log by arrival order into ``parts`` slices; return writers for each slice."""
    log = spark.read.parquet(f"{folder}/news_actions.parquet")
    ordered = log.withColumn("_slice", F.ntile(parts).over(Window.orderBy("ingest_ts")))
    slices = []
    for i in range(1, parts + 1):
        part = ordered.where(F.col("_slice") == i).drop("_slice")
        slices.append(lambda part=part, i=i: part.coalesce(1).write.parquet(f"{landing}/batch-{i:02d}"))
    return log, slices


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def flat_landing(landing):
    return f"{landing}/batch-*"


@pytest.fixture()
def staged(spark, sf0001, scratch):
    log, slices = land_in_parts(spark, sf0001, f"{scratch}/landing", 3)
    return log, slices, scratch


def test_ratings_stream_resumes_without_loss_or_double_count(spark, staged):
    log, slices, scratch = staged
    slices[0]()
    schema = log.schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(flat_landing(f"{scratch}/landing"))
    run(jobs.start_ratings_stream(stream, f"{scratch}/ratings", f"{scratch}/cp"))
    before = sorted(tuple(r) for r in jobs.ratings_table(spark, f"{scratch}/ratings").collect())
    root = compact(spark, f"{scratch}/ratings", f"{scratch}/ratings2", jobs.MASK_SCHEMA, lambda rows: jobs.merge_masks(None, rows))
    assert sorted(tuple(r) for r in jobs.ratings_table(spark, root).collect()) == before
    slices[1]()
    slices[2]()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(flat_landing(f"{scratch}/landing"))
    run(jobs.start_ratings_stream(stream, root, f"{scratch}/cp"))
    got = {(r[0], r[1]): r[2] for r in jobs.ratings_table(spark, root).collect()}
    want = {(r[0], r[1]): r[2] for r in ratings.weighted_ratings(ratings.usable_actions(log)).collect()}
    assert got == want


def test_dedup_stream_writes_each_row_once(spark, staged):
    log, slices, scratch = staged
    slices[0]()
    schema = log.schema
    stream = spark.readStream.schema(schema).parquet(flat_landing(f"{scratch}/landing"))
    run(jobs.start_dedup_stream(stream, f"{scratch}/out", f"{scratch}/cp"))
    slices[1]()
    slices[2]()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(flat_landing(f"{scratch}/landing"))
    run(jobs.start_dedup_stream(stream, f"{scratch}/out", f"{scratch}/cp"))
    out = jobs.deduplicated(spark, f"{scratch}/out", jobs.schema_ddl(log))
    assert out.count() == out.distinct().count() == log.distinct().count()
    assert out.exceptAll(log.distinct()).count() == 0


def test_daily_counts_stream_matches_batch_and_closes_old_days(spark, staged):
    log, slices, scratch = staged
    slices[0]()
    landing = flat_landing(f"{scratch}/landing")
    paths = dict(table_root=f"{scratch}/daily", checkpoint=f"{scratch}/cp", closed_root=f"{scratch}/closed")
    run(jobs.start_daily_counts_stream(action_log_stream(spark, landing, max_files_per_trigger=1), **paths))
    paths["table_root"] = compact(spark, f"{scratch}/daily", f"{scratch}/daily2", jobs.DAILY_USER_SCHEMA, jobs.fold_daily, "day")
    slices[1]()
    slices[2]()
    run(jobs.start_daily_counts_stream(action_log_stream(spark, landing, max_files_per_trigger=1), **paths))
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.daily_counts(spark, paths["table_root"]).collect()}
    usable = ratings.usable_actions(log).withColumn("day", F.to_date(F.col("action_ts")))
    want_rows = usable.groupBy("item_key", "day").agg(
        F.count(F.lit(1)), F.count_if(F.col("action") == "view"), F.count_distinct("user_key")
    ).collect()
    assert got == {(r[0], r[1]): tuple(r[2:]) for r in want_rows}
    closed = jobs.closed_daily_counts(spark, f"{scratch}/closed").collect()
    keys = [(r[0], r[1]) for r in closed]
    assert 0 < len(keys) < len(got)
    assert len(keys) == len(set(keys))
    assert all(got[(r[0], r[1])] == tuple(r[2:]) for r in closed)


def test_stream_over_a_table_file_pattern(spark, sf0001):
    from recspark.plans import streams

    got = streams.stream_dedup_actions(spark, sf0001)
    log = spark.read.parquet(f"{sf0001}/news_actions.parquet")
    assert got.count() == log.distinct().count()


def test_dedup_stream_keeps_rows_of_files_in_any_order(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/news_actions.parquet")
    for part in range(4):
        log.where(F.pmod(F.xxhash64("user_key", "action_ts"), F.lit(4)) == part).coalesce(1).write.parquet(f"{scratch}/landing/batch-{part}")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(flat_landing(f"{scratch}/landing"))
    run(jobs.start_dedup_stream(stream, f"{scratch}/any", f"{scratch}/any-cp"))
    out = jobs.deduplicated(spark, f"{scratch}/any", jobs.schema_ddl(log))
    assert out.count() == log.distinct().count()


def test_a_batch_repeated_after_a_stop_changes_nothing(spark, staged):
    log, slices, scratch = staged
    for land in slices:
        land()
    paths = dict(table_root=f"{scratch}/daily", checkpoint=f"{scratch}/cp", closed_root=f"{scratch}/closed")
    stream = lambda: action_log_stream(spark, flat_landing(f"{scratch}/landing"), max_files_per_trigger=1)
    tables = lambda: [sorted(map(tuple, t.collect())) for t in (jobs.daily_counts(spark, paths["table_root"]), jobs.closed_daily_counts(spark, paths["closed_root"]))]
    run(jobs.start_daily_counts_stream(stream(), **paths))
    before = tables()
    # As after a stop between a batch's writes and its entry in the checkpoint.
    for name in ("2", ".2.crc"):
        (Path(paths["checkpoint"]) / "commits" / name).unlink()
    run(jobs.start_daily_counts_stream(stream(), **paths))
    assert tables() == before
