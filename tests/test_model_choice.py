"""Choosing settings by later ratings, and using an old model with a newer log."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from recspark.plans import als, build
from recspark.sinks import files
from recspark.sources import tables


def test_the_best_setting_is_fitted_on_everything(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(als, "work_dir", lambda *_: f"{scratch}/tuned")
    found = als.tune_als_explicit(spark, odd).collect()
    assert [(r["rank"], r.regularization) for r in found] == [(10, 0.01), (10, 0.1), (50, 0.01), (50, 0.1)]
    rated = tables.movie_ratings(spark, odd).where("rating is not null").withColumn("early", F.col("rated_at") < F.lit(als.CUTOFF))
    early, late = rated.where("early"), rated.where("not early")
    n_test = late.join(early, "user_id", "left_semi").join(early, "item_id", "left_semi").count()
    assert {r.n_test for r in found} == {n_test}
    best = min(found, key=lambda r: (r.rmse, r["rank"], r.regularization))
    assert [r for r in found if r.best] == [best]
    model = ALSModel.load(f"{scratch}/tuned/model")
    assert model.rank == best["rank"]
    assert model.userFactors.count() == rated.select("user_id").distinct().count()


def test_no_later_ratings_give_no_best_setting(spark, odd):
    found = als.tune_als_explicit(spark, odd, cutoff=datetime(2100, 1, 1, tzinfo=timezone.utc), ranks=(2,), regularizations=(0.1,)).collect()
    assert [tuple(r) for r in found] == [(2, 0.1, 0, None, False)]


def test_an_old_model_offers_nothing_read_since(spark, odd, scratch, monkeypatch):
    log = tables.news_actions(spark, odd)
    files.write_table(log.where("ingest_ts < timestamp '2026-03-25 00:00:00'"), f"{scratch}/then/news_actions.parquet")
    for name in ("news_catalog", "candidate_lines"):
        files.write_table(tables.table(spark, odd, name), f"{scratch}/then/{name}.parquet")
    als.train_als_news(spark, f"{scratch}/then", out=f"{scratch}/saved")
    monkeypatch.setattr(als, "fit_als", None)
    now = als.recommend_with_saved_model(spark, f"{scratch}/saved", odd)
    users, items = (spark.read.parquet(f"{scratch}/saved/{side}_dictionary") for side in ("user", "item"))
    read = build.encoded_ratings(spark, odd).join(users, "user_id").join(items, "item_id")
    assert now.count() > 100
    assert now.join(read, ["user_key", "item_key"], "left_semi").count() == 0
    # Without today's log, some of what was read since is offered again.
    assert als.recommend_with_saved_model(spark, f"{scratch}/saved").join(read, ["user_key", "item_key"], "left_semi").count() > 0


def test_the_best_method_is_fitted_on_the_whole_log(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(als, "work_dir", lambda *_: f"{scratch}/chosen")
    found = als.choose_news_model(spark, odd).collect()
    assert [r.method for r in found] == ["explicit", "implicit", "popularity"]
    weights = {"view": 1, "deep_view": 2, "comment": 3, "collect": 4, "share": 5}
    log = tables.news_actions(spark, odd).where("item_key is not null").withColumn("early", F.col("action_ts") < F.lit(als.CUTOFF))
    early, late = defaultdict(set), defaultdict(set)
    for r in log.collect():
        if r.action in weights:
            (early if r.early else late)[r.user_key].add(r.item_key)
    users = early.keys() & late.keys()
    assert {r.n_users for r in found} == {len(users)}
    readers = Counter(item for items in early.values() for item in items)
    ranking = sorted(readers, key=lambda i: (-readers[i], i))
    total = 0.0
    for user in users:
        offered = [i for i in ranking if i not in early[user]][:10]
        places = [k for k, i in enumerate(offered, 1) if i in late[user]]
        total += sum(n / k for n, k in enumerate(places, 1)) / min(len(late[user]), 10)
    assert found[2].map_at_10 == pytest.approx(total / len(users))
    (best,) = [r for r in found if r.best]
    assert best.map_at_10 == max(r.map_at_10 for r in found)
    if best.method == "popularity":
        everyone = spark.read.parquet(f"{scratch}/chosen/popular_items")
        assert everyone.count() == len({i for side in (early, late) for items in side.values() for i in items})
    else:
        assert ALSModel.load(f"{scratch}/chosen/model").userFactors.count() == len(early.keys() | late.keys())


def test_no_later_actions_choose_no_method(spark, odd):
    found = als.choose_news_model(spark, odd, cutoff=datetime(1970, 1, 2, tzinfo=timezone.utc)).collect()
    assert [tuple(r) for r in found] == [(m, 0, None, False) for m in ("explicit", "implicit", "popularity")]
