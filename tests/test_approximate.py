"""Approximate summaries stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from recspark.plans import factors, lists, news


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {(r["source"], r["key_name"]): r for r in lists.key_cardinality(spark, sf001).collect()}
    approx = lists.approx_key_cardinality(spark, sf001).collect()
    assert len(approx) == 7
    for r in approx:
        e = exact[(r["source"], r["key_name"])]
        assert r["n_rows"] == e["n_rows"]
        assert abs(r["n_distinct_estimate"] - e["n_distinct"]) <= 0.05 * e["n_distinct"]


def test_quantiles_within_one_percent_rank(spark, sf001):
    values = sorted(r["rating"] for r in news.news_ratings(spark, sf001).collect())
    n = len(values)
    got = news.approx_rating_quantiles(spark, sf001).orderBy("q").collect()
    for r in got:
        v, q = r["value"], r["q"]
        at_most = sum(1 for x in values if x <= v) / n
        below = sum(1 for x in values if x < v) / n
        assert below - 0.01 <= q <= at_most + 0.01
    assert [r["value"] for r in got] == sorted(r["value"] for r in got)


def test_top_items_within_one_percent(spark, sf001):
    usable = news.usable_log(spark, sf001)
    exact = {r["item_key"]: r["n"] for r in usable.groupBy("item_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = news.approx_top_items(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r["n_estimate"] - exact[r["item_key"]]) <= 0.01 * exact[r["item_key"]]
    cut = sorted(exact.values(), reverse=True)[20]
    must = {k for k, v in exact.items() if v >= 1.02 * cut}
    assert must <= {r["item_key"] for r in got}


def test_approximate_neighbours_recall(spark, sf001):
    exact = factors.similar_items_fixed(spark, sf001).where(F.col("cosine").isNotNull())
    want = {(r["query_key"], r["item_key"]) for r in exact.collect()}
    got = factors.approx_similar_items(spark, sf001).collect()
    pairs = {(r["query_key"], r["item_key"]) for r in got}
    assert len(pairs & want) >= 0.9 * len(want)
    assert all(r["cosine"] is not None for r in got)
