"""Reruns change nothing: day-by-day upserts and the clean log table."""

from pyspark.sql import functions as F

from recspark.functions.actions import is_usable_action, utc_date
from recspark.plans import ingest
from recspark.sources import tables


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_reapplying_a_day_is_a_no_op(spark, sf0001, scratch):
    log = tables.news_actions(spark, sf0001)
    root = f"{scratch}/ratings"
    before = snapshot(ingest.upsert_ratings_by_day(spark, sf0001, out=root))
    n_rows = spark.read.parquet(root).count()
    first = log.select(F.min(utc_date("ingest_ts"))).first()[0]
    ingest.apply_day(spark, log, root, first)
    assert spark.read.parquet(root).count() == n_rows
    assert snapshot(ingest.ratings_with_dates(spark, root)) == before


def test_day_by_day_equals_the_whole_log(spark, sf0001, scratch):
    log = tables.news_actions(spark, sf0001)
    root = f"{scratch}/by_day"
    for row in log.select(utc_date("ingest_ts")).distinct().collect():  # in any order
        ingest.apply_day(spark, log, root, row[0])
    assert snapshot(ingest.ratings_with_dates(spark, root)) == snapshot(ingest.upsert_ratings_by_day(spark, sf0001))
    usable = log.where(is_usable_action()).groupBy("user_key", "item_key").agg(F.max(utc_date("ingest_ts")))
    assert snapshot(ingest.ratings_with_dates(spark, root).drop("rating")) == snapshot(usable)


def test_ingesting_again_into_a_folder_replaces_the_tables(spark, odd, scratch):
    first = snapshot_counts(ingest.ingest_action_log(spark, odd, out=f"{scratch}/log"), spark, scratch)
    assert snapshot_counts(ingest.ingest_action_log(spark, odd, out=f"{scratch}/log"), spark, scratch) == first


def snapshot_counts(clean, spark, scratch):
    return clean.count(), clean.distinct().count(), spark.read.parquet(f"{scratch}/log/quarantine").count()


def test_clean_log_rewrite_keeps_one_copy(spark, sf0001, scratch):
    clean = ingest.clean_actions(tables.news_actions(spark, sf0001))
    path = f"{scratch}/clean"
    ingest.write_clean_actions(clean, path)
    first = spark.read.parquet(path).count()
    ingest.write_clean_actions(clean, path)
    table = spark.read.parquet(path)
    assert table.count() == first == table.distinct().count()
    assert table.where(F.col("item_key").isNull()).count() == 0
