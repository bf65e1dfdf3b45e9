"""Laws of the alternating-least-squares fit and of the jobs built on it."""

import random

import numpy as np
import pytest
from recspark.plans import als, build, news


def sample_ratings(spark):
    """Made-up ratings shaped like the project's rating sample: 15 users with 5 to 52
    ratings each over about 330 items, scores mostly 3 and 1 with a few 2, 6 and 7."""
    rng = random.Random(5)
    users = [u for u in range(1, 18) if u not in (7, 8)]
    scores = [3] * 290 + [1] * 62 + [2] + [6] + [7] * 5
    rows, seen = [], set()
    for u in users:
        for _ in range(rng.randint(5, 52)):
            item = rng.randint(1, 330)
            if (u, item) not in seen:
                seen.add((u, item))
                rows.append((u, item, rng.choice(scores)))
    return spark.createDataFrame(rows, "user_id int, item_id int, rating int")


@pytest.fixture(scope="module")
def fitted(spark):
    rated = sample_ratings(spark)
    return rated, als.fit_als(rated)


def test_fewer_item_blocks_leave_the_factors_as_they_are(spark, fitted, monkeypatch):
    rated, model = fitted
    fit = als.ALS.fit
    monkeypatch.setattr(als.ALS, "fit", lambda self, rows: (self, rows))
    settings, rows = als.fit_als(rated, blocks=10)
    # Every user vector is sent to nearly every item block.
    assert (settings.getNumUserBlocks(), settings.getNumItemBlocks()) == (10, 5)
    square = fit(settings.setNumItemBlocks(10), rows)
    for ours, other in ((model.userFactors, square.userFactors), (model.itemFactors, square.itemFactors)):
        found, expected = (np.array([r["features"] for r in side.orderBy("id").collect()]) for side in (ours, other))
        assert found == pytest.approx(expected, abs=1e-4)


def test_one_vector_of_rank_length_per_rated_id(fitted):
    rated, model = fitted
    users = {r["id"]: r["features"] for r in model.userFactors.collect()}
    items = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    assert set(users) == {r["user_id"] for r in rated.select("user_id").distinct().collect()}
    assert set(items) == {r["item_id"] for r in rated.select("item_id").distinct().collect()}
    assert {len(v) for v in users.values()} | {len(v) for v in items.values()} == {50}


def test_user_vectors_solve_the_regularized_normal_equations(fitted):
    rated, model = fitted
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.itemFactors.collect()}
    by_user = {}
    for r in rated.collect():
        by_user.setdefault(r["user_id"], []).append((r["item_id"], float(r["rating"])))
    for user, pairs in by_user.items():
        y = np.stack([items[i] for i, _ in pairs])
        r = np.array([v for _, v in pairs])
        lhs = (y.T @ y + 0.01 * len(pairs) * np.eye(50)) @ users[user]
        rhs = y.T @ r
        assert np.linalg.norm(lhs - rhs) <= 1e-4 * np.linalg.norm(rhs)


def test_same_input_gives_same_factors(spark, fitted):
    rated, model = fitted
    again = als.fit_als(rated.repartition(3))
    first = {r["id"]: r["features"] for r in model.userFactors.collect()}
    second = {r["id"]: r["features"] for r in again.userFactors.collect()}
    assert first.keys() == second.keys()
    assert max(abs(a - b) for k in first for a, b in zip(first[k], second[k])) < 1e-5


def test_candidate_recommendations_are_unrated_and_ranked(spark, sf0001):
    recs = als.recommend_for_candidates(spark, sf0001)
    users, items = build.user_dictionary(spark, sf0001), build.item_dictionary(spark, sf0001)
    rated = build.encoded_ratings(spark, sf0001).join(users, "user_id").join(items, "item_id")
    assert recs.join(rated, ["user_key", "item_key"]).count() == 0
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_key"], []).append((r["rank"], r["score"]))
    assert by_user
    for ranks in by_user.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_target_submission_lists_distinct_unrated_items(spark, sf0001):
    sub = als.recommend_targets_als(spark, sf0001).collect()
    seen = {(r["user_key"], r["item_key"]) for r in news.news_ratings(spark, sf0001).collect()}
    for row in sub:
        assert len(set(row["items"])) == len(row["items"]) <= 5
        assert not any((row["user_key"], item) in seen for item in row["items"])


def test_film_neighbours_start_with_the_query(spark, sf0001):
    rows = als.item_neighbours_explicit(spark, sf0001).orderBy("rank").collect()
    assert 0 < len(rows) <= 10
    assert rows[0]["item_id"] == 567 and rows[0]["similarity"] == pytest.approx(1.0)
    sims = [r["similarity"] for r in rows]
    assert all(-1 - 1e-9 <= s <= 1 + 1e-9 for s in sims)
    assert all(a >= b for a, b in zip(sims, sims[1:]))


def test_explicit_factors_keep_64_bit_ids(spark, sf0001):
    factors = als.train_als_explicit(spark, sf0001)
    ratings = spark.read.parquet(f"{sf0001}/movie_ratings.parquet").where("rating IS NOT NULL")
    got = {(r["side"], r["id"]) for r in factors.select("side", "id").collect()}
    want = {("user", r[0]) for r in ratings.select("user_id").distinct().collect()} | {
        ("item", r[0]) for r in ratings.select("item_id").distinct().collect()
    }
    assert got == want


def test_evaluations_report_bounded_metrics(spark, sf0001):
    for job in (als.evaluate_als_holdout, als.evaluate_als_in_sample):
        row = job(spark, sf0001).first().asDict()
        assert row["n_pairs"] > 0 and row["mse"] >= 0 and row["rmse"] == pytest.approx(row["mse"] ** 0.5)
        assert 0 <= row["map"] <= 1
