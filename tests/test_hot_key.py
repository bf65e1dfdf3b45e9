"""A made-up log in which one account holds a third of all rows, checked against brute force."""

import random

from recspark.functions.actions import ACTION_WEIGHTS
from recspark.operators import profile, ratings
from recspark.operators.scoring import top_k_scores

ACTIONS = list(ACTION_WEIGHTS)


def made_up_log(rng):
    # Made-up rows: a crawler-like account "hot" with a third of the log, mostly views.
    rows = []
    for _ in range(2000):
        rows.append((f"u{rng.randrange(200)}", f"i{rng.randrange(60):02d}", rng.choice(ACTIONS)))
    for _ in range(1000):
        rows.append(("hot", f"i{rng.randrange(60):02d}", "view" if rng.random() < 0.9 else rng.choice(ACTIONS)))
    return rows


def test_hot_account_ratings_and_counts_match_brute_force(spark):
    rng = random.Random(8)
    rows = made_up_log(rng)
    log = spark.createDataFrame(rows, "user_key string, item_key string, action string").repartition(6)
    seen = {}
    for user, item, action in rows:
        seen.setdefault((user, item), set()).add(action)
    want = {pair: sum(ACTION_WEIGHTS[a] for a in acts) for pair, acts in seen.items()}
    got = {(r[0], r[1]): r[2] for r in ratings.weighted_ratings(log).collect()}
    assert got == want
    per_user = {r[0]: r[1] for r in profile.activity_counts(ratings.weighted_ratings(log)).collect()}
    assert per_user["hot"] == len({i for u, i in seen if u == "hot"})


def test_hot_account_gets_only_unseen_items(spark):
    rng = random.Random(9)
    rows = made_up_log(rng)
    log = spark.createDataFrame(rows, "user_key string, item_key string, action string")
    users = spark.createDataFrame(
        [(u, [rng.uniform(-1, 1) for _ in range(4)]) for u in sorted({r[0] for r in rows})], "user_key string, features array<float>"
    )
    items = spark.createDataFrame(
        [(f"i{j:02d}", [rng.uniform(-1, 1) for _ in range(4)]) for j in range(80)], "item_key string, features array<float>"
    )
    pairs = log.select("user_key", "item_key").distinct()
    recs = top_k_scores(users, items, "user_key", "item_key", 5, exclude=pairs, block_size=16).collect()
    hot_seen = {i for u, i, _ in rows if u == "hot"}
    hot = [r for r in recs if r["user_key"] == "hot"]
    assert len(hot) == 5 and not {r["item_key"] for r in hot} & hot_seen
    vectors = {r["item_key"]: r["features"] for r in items.collect()}
    hot_vec = [r["features"] for r in users.collect() if r["user_key"] == "hot"][0]
    brute = sorted(
        ((sum(a * b for a, b in zip(hot_vec, v)), k) for k, v in vectors.items() if k not in hot_seen),
        key=lambda t: (-t[0], t[1]),
    )[:5]
    assert [r["item_key"] for r in sorted(hot, key=lambda r: r["rank"])] == [k for _, k in brute]
