"""Small hand-built cases for the operators, with expected values worked out by hand."""

import glob
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from recspark.functions.text import strip_ascii
from recspark.operators import ids, profile, ratings, scoring
from recspark.operators.scoring import pair_ranks, ranking_scores_from_ranks, top_k_scores
from recspark.sinks import batches, files

# A made-up action log: user, item, an unused field, action.
LOG = [
    ("u-a", "n10", "x", "view"),
    ("u-a", "n10", "x", "view"),
    ("u-a", "n10", "x", "deep_view"),
    ("u-a", "n20", "x", "share"),
    ("u-b", "n10", "x", "view"),
    ("u-b", "n10", "x", "deep_view"),
    ("u-b", "n10", "x", "collect"),
    ("u-c", "n30", "x,y", "comment"),
]


@pytest.fixture()
def log(spark):
    return spark.createDataFrame(LOG, "user_key string, item_key string, other string, action string")


@pytest.fixture()
def dictionaries(spark):
    users = spark.createDataFrame([(1, "u-a"), (2, "u-b"), (3, "u-a"), (4, "u-c")], "line_no long, line string")
    catalog = spark.createDataFrame([(2, "n10"), (3, "n20"), (4, "n30")], "line_no long, item_key string")
    user_dict = ids.key_dictionary(users, strip_ascii("line"), "line_no", "user_key", "user_id")
    item_dict = ids.key_dictionary(catalog, F.col("item_key"), "line_no", "item_key", "item_id")
    return user_dict, item_dict


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_user_ids_take_the_last_position(dictionaries):
    users, items = dictionaries
    assert as_dict(users, "user_key", "user_id") == {"u-a": 3, "u-b": 2, "u-c": 4}
    assert as_dict(items, "item_key", "item_id") == {"n10": 1, "n20": 2, "n30": 3}


def test_user_keys_are_stripped_of_ascii_space_only(spark):
    # Made-up list lines with tabs, CR, a blank line and a non-ASCII space.
    lines = spark.createDataFrame(
        [(1, " \tk1\r"), (5, ""), (7, "k1"), (9, " k2"), (12, "   ")], "line_no long, line string"
    )
    got = as_dict(ids.key_dictionary(lines, strip_ascii("line"), "line_no", "k", "id"), "k", "id")
    assert got == {"k1": 3, "": 5, " k2": 4}


def test_positions_follow_order_under_any_partitioning(spark):
    rng = random.Random(3)
    numbers = rng.sample(range(1, 10**9), 5000)
    df = spark.createDataFrame([(n,) for n in numbers], "line_no long").repartition(7)
    got = {r["line_no"]: r["position"] for r in ids.ordinal_positions(df, "line_no", num_partitions=5).collect()}
    expected = {n: i + 1 for i, n in enumerate(sorted(numbers))}
    assert got == expected


def test_encode_and_decode_round_trip(spark, dictionaries):
    users, _ = dictionaries
    df = spark.createDataFrame([("u-a", 1), ("u-c", 2), ("zz", 3)], "user_key string, v int")
    encoded = ids.encode_ids(df, users, "user_key", "user_id")
    assert sorted((r["user_id"], r["v"]) for r in encoded.collect()) == [(3, 1), (4, 2)]
    decoded = ids.decode_ids(encoded, users, "user_id", "user_key")
    assert sorted((r["user_key"], r["v"]) for r in decoded.collect()) == [("u-a", 1), ("u-c", 2)]
    with pytest.raises(Exception):
        ids.encode_ids(df, users, "user_key", "user_id", on_unknown="error").collect()


def test_presence_and_true_count_ratings(log):
    presence = {(r[0], r[1]): r[2] for r in ratings.weighted_ratings(log).collect()}
    assert presence == {("u-a", "n10"): 3, ("u-a", "n20"): 5, ("u-b", "n10"): 7, ("u-c", "n30"): 3}
    counted = {(r[0], r[1]): r[2] for r in ratings.weighted_ratings_from_counts(log).collect()}
    assert counted == {("u-a", "n10"): 4, ("u-a", "n20"): 5, ("u-b", "n10"): 7, ("u-c", "n30"): 3}
    triples = ratings.action_counts(log).where("user_key = 'u-a' AND action = 'view'").collect()
    assert triples[0]["n"] == 2
    assert {r["n"] for r in ratings.action_presence(log).collect()} == {1}


def test_count_lines_sort_actions_by_name(spark, log, dictionaries):
    users, items = dictionaries
    masks = ratings.action_masks(log).join(users, "user_key").join(items, "item_key")
    lines = masks.select(files.action_count_line("user_id", "item_id", files.presence_entries("mask")).alias("line"))
    assert sorted(r["line"] for r in lines.collect()) == sorted(
        ["3|1|deep_view:1|view:1", "3|2|share:1", "2|1|collect:1|deep_view:1|view:1", "4|3|comment:1"]
    )
    rated = ratings.weighted_ratings(log).join(users, "user_key").join(items, "item_key")
    text = rated.select(files.rating_line("user_id", "item_id", "rating").alias("line"))
    assert sorted(r["line"] for r in text.collect()) == sorted(["3,1,3", "3,2,5", "2,1,7", "4,3,3"])


def test_summary_median_and_distribution(log):
    rated = ratings.weighted_ratings(log)
    s = profile.rating_summary(rated).first()
    assert (s["n"], s["min_rating"], s["max_rating"], s["mean_rating"], s["mean_floor"]) == (4, 3, 7, 4.5, 4)
    assert s["stddev_pop"] == pytest.approx(math.sqrt(2.75))
    assert profile.rating_median(rated).first()["median_rating"] == 4.0
    shares = {r["rating"]: r["share"] for r in profile.rating_distribution(rated).collect()}
    assert shares == {3: 0.5, 5: 0.25, 7: 0.25}


def test_two_bin_histogram(log):
    counts = profile.activity_counts(ratings.weighted_ratings(log))
    hist = profile.activity_histogram(counts, bins=2).orderBy("bin").collect()
    assert [r["n"] for r in hist] == [2, 1]
    assert [r["density"] for r in hist] == pytest.approx([4 / 3, 2 / 3])
    assert sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in hist) == pytest.approx(1.0)


def test_histogram_of_equal_values_uses_the_middle_bin(spark):
    counts = spark.createDataFrame([(5,), (5,), (5,)], "n_ratings long")
    hist = profile.activity_histogram(counts, bins=200).collect()
    assert len(hist) == 200
    middle = [r for r in hist if r["n"] > 0]
    assert [(r["bin"], r["n"]) for r in middle] == [(100, 3)]
    assert min(r["bin_lo"] for r in hist) == 4.5 and max(r["bin_hi"] for r in hist) == pytest.approx(5.5)


def test_empty_ratings(spark):
    empty = spark.createDataFrame([], "user_key string, item_key string, rating int")
    s = profile.rating_summary(empty).first()
    assert s["n"] == 0 and s["mean_rating"] is None and s["stddev_pop"] is None
    assert profile.activity_histogram(profile.activity_counts(empty), bins=200).count() == 0
    per = profile.ratings_per_entity(empty).first()
    assert per["ratings_per_user"] is None


@pytest.fixture()
def vectors(spark):
    users = spark.createDataFrame([("u", [1.0, 0.0])], "user_key string, features array<float>")
    items = spark.createDataFrame(
        [("1", [3.0, 4.0]), ("2", [6.0, 8.0]), ("3", [4.0, 3.0]), ("4", [-4.0, 3.0]), ("5", [0.0, 0.0])],
        "item_key string, features array<float>",
    )
    seen = spark.createDataFrame([("u", "2")], "user_key string, item_key string")
    return users, items, seen


def ranked(df, key="item_key"):
    return [r[key] for r in df.orderBy("rank").collect()]


def test_top_k_with_and_without_seen_items(vectors):
    users, items, seen = vectors
    assert ranked(top_k_scores(users, items, "user_key", "item_key", 2)) == ["2", "3"]
    assert ranked(top_k_scores(users, items, "user_key", "item_key", 2, exclude=seen)) == ["3", "1"]
    assert len(ranked(top_k_scores(users, items, "user_key", "item_key", 5, exclude=seen))) == 4


def test_cosine_neighbours_and_legacy_similarity(vectors):
    _, items, _ = vectors
    query = items.where("item_key = '1'")
    near = top_k_scores(query, items, "item_key", "item_key", 2, metric="cosine", query_out="q", cand_out="item_key")
    assert ranked(near) == ["1", "2"]
    every = top_k_scores(query, items, "item_key", "item_key", None, metric="cosine", query_out="q", cand_out="item_key")
    cos = {r["item_key"]: r["score"] for r in every.collect()}
    assert cos["1"] == pytest.approx(1) and cos["3"] == pytest.approx(0.96) and cos["4"] == pytest.approx(0)
    assert cos["5"] is None
    assert ranked(every)[-1] == "5"
    legacy = top_k_scores(query, items, "item_key", "item_key", None, metric="legacy_cosine", query_out="q", cand_out="item_key")
    sim = {r["item_key"]: r["score"] for r in legacy.collect()}
    assert sim["1"] == pytest.approx(25) and sim["3"] == pytest.approx(24) and sim["5"] is None


def test_scores_do_not_depend_on_block_size(spark):
    rng = random.Random(11)
    users = spark.createDataFrame(
        [(f"u{i}", [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)], "user_key string, features array<float>"
    )
    items = spark.createDataFrame(
        [(f"i{i:03d}", [rng.uniform(-1, 1) for _ in range(8)]) for i in range(250)], "item_key string, features array<float>"
    )
    seen = spark.createDataFrame([(f"u{i}", f"i{(i * 7) % 250:03d}") for i in range(300)], "user_key string, item_key string")
    small = top_k_scores(users, items, "user_key", "item_key", 5, exclude=seen, block_size=16).collect()
    large = top_k_scores(users, items, "user_key", "item_key", 5, exclude=seen, block_size=4096).collect()
    def flat(rows):
        return [(r["user_key"], r["rank"], r["item_key"], round(r["score"], 9)) for r in sorted(rows, key=lambda r: (r["user_key"], r["rank"]))]

    assert flat(small) == flat(large)
    seen_pairs = {(s[0], s[1]) for s in seen.collect()}
    assert not any((r["user_key"], r["item_key"]) in seen_pairs for r in small)


def test_ties_keep_key_order_in_any_blocks(spark):
    # Many items share a vector, and one user's scores are all zero.
    rng = random.Random(5)
    kinds = [[rng.uniform(-1, 1) for _ in range(7)] for _ in range(6)]
    vector = {f"i{i:03d}": kinds[i % 6] for i in range(200)}
    items = spark.createDataFrame(list(vector.items()), "item_key string, features array<double>")
    people = {f"u{i}": [rng.uniform(-1, 1) for _ in range(7)] for i in range(40)} | {"none": [0.0] * 7}
    users = spark.createDataFrame(list(people.items()), "user_key string, features array<double>")
    seen = spark.createDataFrame([("u1", "i000"), ("none", "i001"), ("absent", "i002")], "user_key string, item_key string")
    hidden = {(r[0], r[1]) for r in seen.collect()}

    def score(user, item):
        total = 0.0
        for a, b in zip(people[user], vector[item]):
            total += a * b
        return total

    expected = {
        u: sorted((i for i in vector if (u, i) not in hidden), key=lambda i: (-score(u, i), i))[:40] for u in people
    }
    for size in (16, 50, None):
        rows = top_k_scores(users, items, "user_key", "item_key", 40, exclude=seen, block_size=size).orderBy("user_key", "rank").collect()
        got = {u: [r["item_key"] for r in rows if r["user_key"] == u] for u in people}
        assert got == expected
        assert all(r["score"] == score(r["user_key"], r["item_key"]) for r in rows)
    # Without excluded pairs the few users are sent to the items.
    rows = top_k_scores(users, items, "user_key", "item_key", 3).orderBy("user_key", "rank").collect()
    assert [r["item_key"] for r in rows if r["user_key"] == "none"] == ["i000", "i001", "i002"]


def test_few_queries_are_scored_without_shuffling_the_candidates(vectors):
    users, items, _ = vectors
    plan = top_k_scores(users, items, "user_key", "item_key", 2)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("metric", ["dot", "cosine"])
def test_whole_rankings_are_made_without_shuffling_pairs(spark, metric):
    # Items share vectors, one has zeros only, and two rows of users have the same key.
    rng = random.Random(4)
    kinds = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(9)] + [[0.0] * 5]
    people = [(f"u{i % 29:02d}", [rng.uniform(-1, 1) for _ in range(5)]) for i in range(30)]
    things = [(f"i{i:03d}", kinds[i % 10]) for i in range(70)]
    users = spark.createDataFrame(people, "user_key string, features array<double>")
    items = spark.createDataFrame(things, "item_key string, features array<double>")
    every = top_k_scores(users, items, "user_key", "item_key", None, metric=metric)
    plan = every._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")] and "Window" not in plan

    def score(a, b):
        dots, qn, cn = (sum(x * y for x, y in zip(*pair)) for pair in ((a, b), (a, a), (b, b)))
        return dots if metric == "dot" else dots / (math.sqrt(qn) * math.sqrt(cn)) if cn else None

    expected = {}
    for user, vector in people:
        expected.setdefault(user, []).extend((score(vector, other), item) for item, other in things)
    rows = every.orderBy("user_key", "rank").collect()
    for user, found in expected.items():
        found.sort(key=lambda f: (f[0] is None, -(f[0] or 0), f[1]))
        own = [r for r in rows if r["user_key"] == user]
        assert [r["rank"] for r in own] == list(range(1, len(found) + 1))
        assert [r["item_key"] for r in own] == [f[1] for f in found]
        assert [r["score"] for r in own] == pytest.approx([f[0] for f in found])


def test_user_who_rated_every_item_gets_exact_ranks(spark):
    rng = random.Random(8)
    items = spark.createDataFrame(
        [(i, [float(rng.randrange(-3, 4)) for _ in range(4)]) for i in range(5000)], "item_id int, features array<float>"
    )
    users = spark.createDataFrame([(1, [1.0, 2.0, 0.5, -1.0]), (2, [0.0] * 4)], "id int, features array<float>")
    pairs = users.select("id").crossJoin(items.select("item_id"))
    ranks = {(r[0], r[1]): r[2] for r in pair_ranks(users, items, pairs, "id", "item_id", block_size=700).collect()}
    vector = {r["item_id"]: r["features"] for r in items.collect()}
    for user in users.collect():
        order = sorted(vector, key=lambda i: (-sum(a * b for a, b in zip(user["features"], vector[i])), i))
        assert [ranks[user["id"], i] for i in order] == list(range(1, 5001))


RANKING_CASES = [
    # predicted, actual, AP@2, AP, precision@2, legacy AP
    (["1", "9", "2"], ["1", "2", "3"], 1 / 2, 5 / 9, 1 / 2, 1 / 6),
    (["4"], ["4", "5"], 1 / 2, 1 / 2, 1 / 2, 1 / 4),
    (["1", "2"], [], 0.0, 0.0, 0.0, 1.0),
    (["1", "2"], ["1", "2"], 1.0, 1.0, 1.0, 0.0),
    (["8", "9"], ["1", "2", "3"], 0.0, 0.0, 0.0, 3 / 2),
]


def test_line_writers_use_exact_endings(spark, scratch):
    df = spark.createDataFrame([("a,b",), ("c",)], "line string").coalesce(1)
    files.write_lines(df, f"{scratch}/crlf", files.CRLF)
    files.write_lines(df, f"{scratch}/lf", files.LF)
    crlf = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/crlf/part-*")))
    lf = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/lf/part-*")))
    assert crlf == b"a,b\r\nc\r\n"
    assert lf == b"a,b\nc\n"


def test_versioned_merge_skips_applied_tags(spark, scratch):
    from recspark.streaming.jobs import merge_masks

    root = f"{scratch}/table"
    one = spark.createDataFrame([("u", "i", 1)], "user_key string, item_key string, mask int")
    two = spark.createDataFrame([("u", "i", 4), ("v", "i", 2)], "user_key string, item_key string, mask int")
    for number, batch in ((0, one), (1, two), (0, one)):
        batches.write_batch(batch, root, number)
    stored = batches.read_batches(spark, root, "user_key string, item_key string, mask int")
    assert stored.count() == 3
    got = {(r[0], r[1]): r[2] for r in merge_masks(None, stored).collect()}
    assert got == {("u", "i"): 5, ("v", "i"): 2}


def test_pair_ranks_equal_positions_in_full_rankings(spark):
    rng = random.Random(1)
    users = spark.createDataFrame([(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(120)], "id int, features array<float>")
    items = spark.createDataFrame(
        [(j, [rng.uniform(-1, 1) for _ in range(6)]) for j in range(90)] + [(90, [0.0] * 6), (91, [0.0] * 6)],
        "item_id int, features array<float>",
    )
    pairs = spark.createDataFrame([(i, rng.randrange(92)) for i in range(120) for _ in range(5)], "id int, item_id int").distinct()
    got = {(r[0], r[1]): r[2] for r in pair_ranks(users, items, pairs, "id", "item_id", block_size=16).collect()}
    full = {(r["id"], r["item_id"]): r["rank"] for r in top_k_scores(users, items, "id", "item_id", None).collect()}
    assert len(got) == pairs.count()
    assert got == {k: full[k] for k in got}


def test_ranking_scores_from_ranks(spark):
    # Relevant items at full-list ranks 1 and 3 (AP (1/1 + 2/3) / 2) and at rank 2 (AP 1/2).
    ranks = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "user string, rank long")
    row = ranking_scores_from_ranks(ranks, "user", k=2).first()
    assert row["n_users"] == 2
    assert row["map"] == pytest.approx(((1 + 2 / 3) / 2 + 1 / 2) / 2)
    assert row["precision_at_2"] == pytest.approx((1 / 2 + 1 / 2) / 2)


def test_quick_product_leaves_few_candidates():
    rng = np.random.default_rng(4)
    queries, candidates = rng.normal(size=(200, 50)), rng.normal(size=(5000, 50))
    rows = np.concatenate([r for r, _ in scoring._near_best(5, queries, candidates, scoring.NO_PAIRS)])
    counts = np.bincount(rows, minlength=200)
    assert counts.min() >= 5 and counts.mean() < 10


def test_equal_scores_and_excluded_pairs_in_a_large_block(spark):
    """The quick product only narrows down: equal vectors tie by key, excluded ones never come back, and far-off lengths do no harm."""
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(300, 5)), 3, axis=0) * np.where(np.arange(900) % 7 == 0, 1e-9, 1)[:, None]
    users = rng.normal(size=(40, 5)) * 1e20
    seen = {(u, int(c)) for u in range(40) for c in np.argsort(-(vectors @ users[u]))[: u % 9]}
    table = lambda rows, key: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], f"{key} int, features array<double>")
    exclude = spark.createDataFrame(sorted(seen), "u int, c int")
    found = top_k_scores(table(users, "u"), table(vectors, "c"), "u", "c", 4, exclude=exclude, block_size=1000).collect()
    ordered = sum(users[:, None, d] * vectors[None, :, d] for d in range(5))
    for u in range(40):
        best = sorted((c for c in range(900) if (u, c) not in seen), key=lambda c: (-ordered[u, c], c))[:4]
        assert [r["c"] for r in sorted((r for r in found if r["u"] == u), key=lambda r: r["rank"])] == best


def test_ranks_without_near_ties_need_no_second_scoring(monkeypatch):
    rng = np.random.default_rng(6)
    queries, candidates = rng.normal(size=(20, 8)), rng.normal(size=(500, 8))
    own = sum(queries[:, None, d] * candidates[None, :, d] for d in range(8))
    pairs = [(q, c) for q in range(20) for c in range(q, 500, 97)]
    rows = [("q", q, -1, 0.0, v) for q, v in enumerate(queries)] + [("c", -1, c, 0.0, v) for c, v in enumerate(candidates)]
    rows += [("x", q, c, own[q, c], None) for q, c in pairs]
    monkeypatch.setattr(scoring, "_above", None)
    found = scoring._rank_counts(pd.DataFrame(rows, columns=["kind", "q", "c", "s", "f"]))
    assert {(r.q, r.c): r.above for r in found.itertuples()} == {(q, c): (own[q] > own[q, c]).sum() for q, c in pairs}


def test_pairs_reach_python_without_null_vectors(vectors, monkeypatch):
    def filled(score):
        def check(pdf: pd.DataFrame) -> pd.DataFrame:
            assert pdf["f"].notna().all()
            return score(pdf)

        return check

    users, items, *_ = vectors
    pairs = users.select("user_key").crossJoin(items.select("item_key").limit(1))
    block_scores, rank_counts = scoring._block_scores, scoring._rank_counts
    monkeypatch.setattr(scoring, "_block_scores", lambda *settings: filled(block_scores(*settings)))
    monkeypatch.setattr(scoring, "_rank_counts", filled(rank_counts))
    assert top_k_scores(users, items, "user_key", "item_key", 2, exclude=pairs).count() > 0
    assert pair_ranks(users, items, pairs, "user_key", "item_key").count() == pairs.count()
