"""Scoring, recommendation and similarity with a saved factor model.

The model is two tables of 50-value vectors keyed by raw key
(``user_factors``, ``item_factors``). A score is a dot product in double
precision. All user-by-item scoring goes through the blocked scorer, which
never materializes the user-by-item table; seen items are removed inside the
scoring tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.text import fixed_decimals, strip_ascii
from recspark.functions.vectors import dot, norm
from recspark.operators.fold_in import fold_in_users
from recspark.operators.long_first import top_k_long_first
from recspark.operators.scoring import best_per_query, grouped_scores, pair_scores, top_k_scores
from recspark.plans.lists import ASCII_SPACE_SQL
from recspark.plans.news import news_ratings, target_keys, usable_log
from recspark.session import work_dir
from recspark.sinks import files
from recspark.sources import tables

# The popular news items: keys 100003, 100010, ... (first key, step, count).
POPULAR_FIRST, POPULAR_STEP, POPULAR_COUNT = 100003, 7, 200
# The query item of the single-item similarity reports.
QUERY_ITEM = "100003"
RECOMMENDATIONS_PER_USER = 5
NEIGHBOURS_PER_ITEM = 10
# Regularization of vectors for new users, as in the model's fit.
NEW_USER_REGULARIZATION = 0.01


def popular_keys(spark: SparkSession) -> DataFrame:
    """The popular item keys as strings."""
    key = (F.lit(POPULAR_FIRST) + F.lit(POPULAR_STEP) * F.col("id")).cast("string")
    return spark.range(POPULAR_COUNT).select(key.alias("item_key"))


def seen_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user_key, item_key) pairs of the usable action log."""
    return usable_log(spark, folder).select("user_key", "item_key").distinct()


def lookup_item_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The stored vectors of the popular items, with their Euclidean length."""
    items = tables.item_factors(spark, folder).join(popular_keys(spark), "item_key", "left_semi")
    return items.select("item_key", "features", norm("features").alias("norm"))


def predict_pairs_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Dot-product prediction for every acted-on pair whose user and item both have a vector."""
    return pair_scores(seen_pairs(spark, folder), tables.user_factors(spark, folder), tables.item_factors(spark, folder), "user_key", "item_key")


def recommend_top5_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-scored items per user, seen ones included."""
    return top_k_scores(
        tables.user_factors(spark, folder), tables.item_factors(spark, folder), "user_key", "item_key",
        RECOMMENDATIONS_PER_USER,
    )


def recommend_unseen_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-scored items per user among the items the user has not acted on."""
    return top_k_scores(
        tables.user_factors(spark, folder), tables.item_factors(spark, folder), "user_key", "item_key",
        RECOMMENDATIONS_PER_USER, exclude=seen_pairs(spark, folder),
    )


def _target_factors(spark: SparkSession, folder: str) -> DataFrame:
    return tables.user_factors(spark, folder).join(target_keys(spark, folder), "user_key", "left_semi")


def recommend_targets_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Five unseen items for each target user that has a vector.

    Only the targets' seen pairs are sent to the scoring tasks.
    """
    targets = _target_factors(spark, folder)
    seen = seen_pairs(spark, folder).join(targets.select("user_key"), "user_key", "left_semi")
    return top_k_scores(
        targets, tables.item_factors(spark, folder), "user_key", "item_key", RECOMMENDATIONS_PER_USER, exclude=seen,
    )


def recommend_for_candidates_large_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Five unseen items of the whole news archive for each candidate user that has a vector.

    The archive is far larger than the current catalog; items too short to reach a user's best five aren't scored.
    """
    candidates = tables.candidate_lines(spark, folder).select(strip_ascii("line").alias("user_key"))
    users = tables.user_factors(spark, folder).join(candidates, "user_key", "left_semi")
    seen = seen_pairs(spark, folder).join(users.select("user_key"), "user_key", "left_semi")
    return top_k_long_first(users, tables.archive_factors(spark, folder), "user_key", "item_key", RECOMMENDATIONS_PER_USER, seen)


def recommend_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Five unseen items for each acting user whom the saved model lacks.

    Their vectors are solved from the saved item vectors and written as ``user_factors``, in the saved table's form.
    """
    items = tables.item_factors(spark, folder)
    rated = news_ratings(spark, folder).join(tables.user_factors(spark, folder).select("user_key"), "user_key", "left_anti")
    out = work_dir(spark, "recommend_new_users")
    rated = spark.read.parquet(files.write_table(rated, f"{out}/ratings"))
    solved = spark.read.parquet(files.write_table(fold_in_users(rated, items, NEW_USER_REGULARIZATION), f"{out}/solved"))
    files.write_table(solved.select("user_key", F.col("features").cast("array<float>").alias("features")), f"{out}/user_factors")
    seen = rated.select("user_key", "item_key")
    return top_k_scores(solved, items, "user_key", "item_key", RECOMMENDATIONS_PER_USER, exclude=seen)


def rank_all_items_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every item scored and ranked for each target user with a vector, seen items included.

    The output has targets x items rows by definition; it is meant for
    target lists, not for the whole user base.
    """
    return top_k_scores(
        _target_factors(spark, folder), tables.item_factors(spark, folder), "user_key", "item_key", None
    )


def ranked_lists(recs: DataFrame, users: DataFrame, user: str, item: str, as_items: str = "items") -> DataFrame:
    """One array of items, best first, for each row of ``users`` (user, distinct).

    A user who has nothing left to recommend has no row in ``recs`` and gets
    an empty list.
    """
    ordered = F.array_sort(F.collect_list(F.struct("rank", item)))
    lists = recs.groupBy(user).agg(F.transform(ordered, lambda e: e[item]).alias(as_items))
    none = F.array().cast(lists.schema[as_items].dataType)
    return users.select(user).join(lists, user, "left").select(user, F.coalesce(as_items, none).alias(as_items))


def recommendation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """'user|item:score|...' per user with unseen recommendations, best first, 6 decimals."""
    recs = recommend_unseen_fixed(spark, folder)
    entries = F.array_sort(F.collect_list(F.struct("rank", "item_key", "score")))
    parts = F.transform(entries, lambda e: F.concat(e["item_key"], F.lit(":"), fixed_decimals(e["score"])))
    return recs.groupBy("user_key").agg(
        F.concat_ws("|", F.col("user_key"), F.array_join(parts, "|")).alias("line")
    )


def submission_lines(sub: DataFrame) -> DataFrame:
    """'user_key,item item item item item' lines of a submission."""
    return sub.select(F.concat(F.col("user_key"), F.lit(","), F.array_join("items", " ")).alias("value"))


def export_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five unseen items per target user with a vector by the saved model, as raw keys."""
    return ranked_lists(recommend_targets_fixed(spark, folder), _target_factors(spark, folder), "user_key", "item_key")


def _query_item(spark: SparkSession, folder: str) -> DataFrame:
    return tables.item_factors(spark, folder).where(F.col("item_key") == QUERY_ITEM)


def item_cosine_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of every item with the query item; null for all-zero vectors."""
    scored = top_k_scores(
        _query_item(spark, folder), tables.item_factors(spark, folder), "item_key", "item_key", None,
        metric="cosine", query_out="query_key", cand_out="item_key", score_out="cosine",
    )
    return scored.select("item_key", "cosine")


def item_cosine_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy unparenthesized similarity dot(v, q) / |v| * |q| = cosine * |q|^2."""
    scored = top_k_scores(
        _query_item(spark, folder), tables.item_factors(spark, folder), "item_key", "item_key", None,
        metric="legacy_cosine", query_out="query_key", cand_out="item_key", score_out="similarity",
    )
    return scored.select("item_key", "similarity")


def popular_item_factors(spark: SparkSession, folder: str) -> DataFrame:
    return tables.item_factors(spark, folder).join(popular_keys(spark), "item_key", "left_semi")


def similar_items_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items of highest cosine per popular item, the query itself included."""
    return top_k_scores(
        popular_item_factors(spark, folder), tables.item_factors(spark, folder), "item_key", "item_key",
        NEIGHBOURS_PER_ITEM, metric="cosine", query_out="query_key", cand_out="item_key", score_out="cosine",
    )


def catalog_titles(spark: SparkSession, folder: str) -> DataFrame:
    """item_key -> title of the catalog row with the largest line_no for that exact key."""
    return tables.news_catalog(spark, folder).groupBy("item_key").agg(F.max_by("title", "line_no").alias("title"))


def similar_items_named(spark: SparkSession, folder: str) -> DataFrame:
    """Popular items' ten nearest items with the catalog titles of both sides."""
    neighbours = similar_items_fixed(spark, folder)
    titles = catalog_titles(spark, folder)
    named = neighbours.join(titles, "item_key", "left").join(
        titles.select(F.col("item_key").alias("query_key"), F.col("title").alias("query_title")), "query_key", "left"
    )
    return named.select("query_key", "query_title", "rank", "item_key", "title", "cosine")


def approx_similar_items(
    spark: SparkSession, folder: str, clusters: int | None = None, probes: int | None = None,
    probe_share: float = 0.65, seed: int = 7, block_size: int = 1024,
) -> DataFrame:
    """Approximate ten nearest items per popular item, by an inverted-file search.

    Unit vectors are clustered with k-means under cosine distance (about
    sqrt(items) clusters). Each query is compared only with the items of its
    ``probes`` nearest clusters (by default ``probe_share`` of all clusters),
    and the cosines of those pairs are exact. Factor spaces with little
    cluster structure need a large share for high recall: on the project's
    saved model, 65 % of the clusters return about 95 % of the exact top-10
    pairs, and half of them about 90 %.
    The comparisons run in the blocked scorer, grouped by (cluster,
    sub-block), so a large cluster is split into blocks of bounded size and
    no candidate pair is ever materialized as a row. Work per query grows
    with probes x cluster size instead of with the catalog. Zero vectors have
    no cosine and are left out.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    out = work_dir(spark, "approx_similar_items")
    length = norm("features")
    unit = tables.item_factors(spark, folder).where(length > 0).select(
        "item_key", "features",
        array_to_vector(F.transform("features", lambda x: F.coalesce(F.try_divide(x.cast("double"), length), F.lit(0.0)))).alias("unit"),
    )
    # k-means passes over the vectors many times; a written copy cuts the lineage.
    unit = spark.read.parquet(files.write_table(unit, f"{out}/unit"))
    n = unit.count()
    k = clusters or max(1, round(math.sqrt(n)))
    probes = probes or max(1, math.ceil(probe_share * k))
    model = KMeans(
        k=k, seed=seed, featuresCol="unit", predictionCol="cluster", distanceMeasure="cosine", maxIter=20
    ).fit(unit)
    # One row per cluster centre; their number is the k chosen above.
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, features array<double>"
    )
    assigned = model.transform(unit).select("item_key", F.col("features").cast("array<double>").alias("features"), "cluster")
    assigned = spark.read.parquet(files.write_table(assigned, f"{out}/assigned"))
    blocks = assigned.groupBy("cluster").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_size))).cast("int").alias("n_blocks")
    )
    queries = assigned.join(popular_keys(spark), "item_key", "left_semi")
    nearest = top_k_scores(
        queries, centres, "item_key", "cluster", probes, metric="cosine", query_out="q", cand_out="cluster"
    )
    # `blocks` has one row per cluster, so its broadcast is bounded by k.
    probe_rows = nearest.join(F.broadcast(blocks), "cluster").join(
        queries.select(F.col("item_key").alias("q"), F.col("features").alias("f")), "q"
    )
    q_rows = probe_rows.select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), "q", "f"
    )
    c_rows = assigned.join(F.broadcast(blocks), "cluster").select(
        "cluster", F.pmod(F.xxhash64("item_key"), F.col("n_blocks")).cast("int").alias("block"),
        F.col("item_key").alias("c"), F.col("features").alias("f"),
    )
    scored = grouped_scores(q_rows, c_rows, ["cluster", "block"], NEIGHBOURS_PER_ITEM, metric="cosine")
    return best_per_query(scored, NEIGHBOURS_PER_ITEM, "query_key", "item_key", "cosine")


def write_recommendation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unseen-recommendation lines as CRLF text and return (user_key, line)."""
    out = work_dir(spark, "recommendation_lines")
    table = spark.read.parquet(files.write_table(recommendation_lines(spark, folder), f"{out}/table"))
    files.write_lines(table, f"{out}/total_recommend", files.CRLF)
    return table


def write_export_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Write the submission lines 'user_key,item item ...' (LF) and return (user_key, items)."""
    out = work_dir(spark, "export_submission")
    table = spark.read.parquet(files.write_table(export_submission(spark, folder), f"{out}/table"))
    files.write_lines(submission_lines(table), f"{out}/submission", files.LF, column="value")
    return table


# Reference SQL (DuckDB, tables registered as views by name) for the jobs above.

# Double-precision dot products of user and item vectors, seen pairs and targets.
SCORES_CTE = """
WITH usable AS (
    SELECT * FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
),
seen AS (SELECT DISTINCT user_key, item_key FROM usable),
targets AS (SELECT DISTINCT split_part(line, ',', 1) AS user_key FROM target_lines),
scores AS (
    SELECT u.user_key, i.item_key,
           list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
    FROM user_factors u CROSS JOIN item_factors i
)
"""

# The popular keys and cosines of every item pair with a popular query item.
COSINE_CTE = """
WITH popular AS (SELECT CAST(100003 + 7 * range AS VARCHAR) AS item_key FROM range(200)),
v AS (
    SELECT item_key, CAST(features AS DOUBLE[]) AS f,
           sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS nrm
    FROM item_factors
),
pairs AS (
    SELECT q.item_key AS query_key, c.item_key,
           CASE WHEN q.nrm = 0 OR c.nrm = 0 THEN NULL ELSE list_dot_product(q.f, c.f) / (q.nrm * c.nrm) END AS cosine,
           CASE WHEN q.nrm = 0 OR c.nrm = 0 THEN NULL ELSE list_dot_product(c.f, q.f) / c.nrm * q.nrm END AS legacy
    FROM v q CROSS JOIN v c
),
titles AS (SELECT item_key, arg_max(title, line_no) AS title FROM news_catalog GROUP BY item_key)
"""

LOOKUP_ITEM_FACTORS_SQL = """
SELECT item_key, features, sqrt(list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[]))) AS norm
FROM item_factors
WHERE item_key IN (SELECT CAST(100003 + 7 * range AS VARCHAR) FROM range(200))
"""

PREDICT_PAIRS_FIXED_SQL = SCORES_CTE + """
SELECT s.user_key, s.item_key, s.score AS prediction FROM scores s JOIN seen USING (user_key, item_key)
"""

RECOMMEND_TOP5_FIXED_SQL = SCORES_CTE + """
SELECT user_key, CAST(rank AS INTEGER) AS rank, item_key, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_key ORDER BY score DESC, item_key) AS rank FROM scores
) WHERE rank <= 5
"""

RECOMMEND_UNSEEN_FIXED_SQL = SCORES_CTE + """
SELECT user_key, CAST(rank AS INTEGER) AS rank, item_key, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_key ORDER BY score DESC, item_key) AS rank
    FROM scores s WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_key = s.user_key AND seen.item_key = s.item_key)
) WHERE rank <= 5
"""

RECOMMEND_TARGETS_FIXED_SQL = SCORES_CTE + """
SELECT user_key, CAST(rank AS INTEGER) AS rank, item_key, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_key ORDER BY score DESC, item_key) AS rank
    FROM scores s
    WHERE user_key IN (SELECT user_key FROM targets)
      AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_key = s.user_key AND seen.item_key = s.item_key)
) WHERE rank <= 5
"""

RANK_ALL_ITEMS_TARGETS_SQL = SCORES_CTE + """
SELECT user_key, CAST(ROW_NUMBER() OVER (PARTITION BY user_key ORDER BY score DESC, item_key) AS INTEGER) AS rank,
       item_key, score
FROM scores WHERE user_key IN (SELECT user_key FROM targets)
"""

RECOMMENDATION_LINES_SQL = "WITH recs AS (" + RECOMMEND_UNSEEN_FIXED_SQL + """)
SELECT user_key, user_key || '|' || string_agg(item_key || ':' || printf('%.6f', score), '|' ORDER BY rank) AS line
FROM recs GROUP BY user_key
"""

EXPORT_SUBMISSION_SQL = "WITH recs AS (" + RECOMMEND_TARGETS_FIXED_SQL + """)
SELECT f.user_key, COALESCE(LIST(r.item_key ORDER BY r.rank) FILTER (WHERE r.item_key IS NOT NULL), []) AS items
FROM user_factors f LEFT JOIN recs r USING (user_key)
WHERE f.user_key IN (SELECT split_part(line, ',', 1) FROM target_lines)
GROUP BY f.user_key
"""

ITEM_COSINE_FIXED_SQL = COSINE_CTE + """
SELECT item_key, cosine FROM pairs WHERE query_key = '100003'
"""

ITEM_COSINE_LEGACY_SQL = COSINE_CTE + """
SELECT item_key, legacy AS similarity FROM pairs WHERE query_key = '100003'
"""

SIMILAR_ITEMS_FIXED_SQL = COSINE_CTE + """
SELECT query_key, CAST(rank AS INTEGER) AS rank, item_key, cosine FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY query_key ORDER BY cosine DESC NULLS LAST, item_key) AS rank
    FROM pairs WHERE query_key IN (SELECT item_key FROM popular)
) WHERE rank <= 10
"""

SIMILAR_ITEMS_NAMED_SQL = "WITH near AS (" + SIMILAR_ITEMS_FIXED_SQL + """),
titles AS (SELECT item_key, arg_max(title, line_no) AS title FROM news_catalog GROUP BY item_key)
SELECT n.query_key, q.title AS query_title, n.rank, n.item_key, t.title, n.cosine
FROM near n LEFT JOIN titles t ON t.item_key = n.item_key LEFT JOIN titles q ON q.item_key = n.query_key
"""

RECOMMEND_FOR_CANDIDATES_LARGE_CATALOG_SQL = f"""
WITH seen AS (
    SELECT DISTINCT user_key, item_key FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
),
scores AS (
    SELECT user_key, item_key, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
    FROM user_factors u CROSS JOIN archive_factors i
    WHERE user_key IN (SELECT trim(line, {ASCII_SPACE_SQL}) FROM candidate_lines)
)
SELECT user_key, CAST(rank AS INTEGER) AS rank, item_key, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_key ORDER BY score DESC, item_key) AS rank
    FROM scores s ANTI JOIN seen USING (user_key, item_key)
) WHERE rank <= 5
"""
