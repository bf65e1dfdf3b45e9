"""Batch tables: a repeated batch replaces itself, and compaction keeps the content."""

from pyspark.sql import functions as F

from recspark.sinks.batches import compact, read_batches, write_batch

SCHEMA = "key string, day date, n long"


def rows(spark, data):
    return spark.createDataFrame(data, "key string, day string, n long").withColumn("day", F.to_date("day"))


def content(spark, path):
    return sorted((r.key, r.day.isoformat(), r.n, r.batch) for r in read_batches(spark, path, SCHEMA).collect())


def test_a_repeated_batch_replaces_itself(spark, scratch):
    path = f"{scratch}/t"
    assert content(spark, path) == []
    write_batch(rows(spark, [("a", "2026-03-01", 1)]), path, 0, "day")
    write_batch(rows(spark, [("a", "2026-03-02", 2), ("b", "2026-03-01", 3)]), path, 1, "day")
    write_batch(rows(spark, [("a", "2026-03-01", 1)]), path, 0, "day")
    assert content(spark, path) == [("a", "2026-03-01", 1, 0), ("a", "2026-03-02", 2, 1), ("b", "2026-03-01", 3, 1)]


def test_compaction_leaves_the_last_batch_to_be_repeated(spark, scratch):
    for batch in range(4):
        write_batch(rows(spark, [("a", "2026-03-01", 10**batch)]), f"{scratch}/t", batch)
    fold = lambda df: df.groupBy("key", "day").agg(F.sum("n").alias("n"))
    path = compact(spark, f"{scratch}/t", f"{scratch}/new", SCHEMA, fold)
    assert content(spark, path) == [("a", "2026-03-01", 111, -1), ("a", "2026-03-01", 1000, 3)]
    write_batch(rows(spark, [("a", "2026-03-01", 1000)]), path, 3)
    assert content(spark, path) == [("a", "2026-03-01", 111, -1), ("a", "2026-03-01", 1000, 3)]
    assert content(spark, compact(spark, f"{scratch}/none", f"{scratch}/none2", SCHEMA, fold)) == []
