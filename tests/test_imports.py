"""Raw files in, recommendations from a saved model out."""

import csv

from pyspark.sql import functions as F

from recspark.plans import als, build, imports


def write_raw_files(spark, tables, folder):
    """The given tables as the text files they came from."""
    log = spark.read.parquet(f"{tables}/news_actions.parquet").select("user_key", "item_key", F.lit("a,b"), "action")
    with open(f"{folder}/log.csv", "w", newline="") as f:
        csv.writer(f, quoting=csv.QUOTE_NOTNULL).writerows(map(tuple, log.collect()))
    catalog = spark.read.parquet(f"{tables}/news_catalog.parquet").orderBy("line_no").select("item_key", "title")
    with open(f"{folder}/catalog.csv", "w", newline="") as f:
        csv.writer(f, quoting=csv.QUOTE_NOTNULL).writerows([("key", "title"), *map(tuple, catalog.collect())])
    lines = spark.read.parquet(f"{tables}/candidate_lines.parquet").orderBy("line_no").select("line")
    with open(f"{folder}/users.txt", "w", newline="") as f:
        f.writelines(f"{r[0]}\n" for r in lines.collect())


def test_raw_files_give_the_same_ratings_and_a_saved_model_recommends(spark, sf0001, scratch, monkeypatch):
    write_raw_files(spark, sf0001, scratch)
    tables = imports.import_text_files(
        spark, f"{scratch}/tables", f"{scratch}/log.csv", f"{scratch}/catalog.csv", f"{scratch}/users.txt"
    )
    als.train_als_news(spark, tables, out=f"{scratch}/model")
    imported = spark.read.parquet(f"{scratch}/model/ratings")
    expected = build.encoded_ratings(spark, sf0001).select(imported.columns)
    assert sorted(imported.collect()) == sorted(expected.collect())

    monkeypatch.setattr(als, "fit_als", None)
    recs = als.recommend_with_saved_model(spark, f"{scratch}/model")
    assert recs.select("user_key").distinct().count() > 100
    assert recs.agg(F.max("rank")).first()[0] == 5
