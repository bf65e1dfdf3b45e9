"""Held-out evaluation of the saved factor model.

Usable log rows before the cutoff instant (by action time, so late arrivals
stay where they happened) are training; the rest are truth. Predictions are
scored against held-out ratings; rankings of unseen items are scored against
each user's held-out items.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.functions import ranking
from recspark.operators import ids, ratings
from recspark.operators.scoring import pair_scores, top_k_scores
from recspark.plans.factors import ranked_lists
from recspark.plans.news import usable_log
from recspark.session import work_dir
from recspark.sinks import files
from recspark.sources import tables

# Training rows happened before this instant; later rows are the truth.
CUTOFF = datetime(2026, 3, 25, tzinfo=timezone.utc)
RANKING_DEPTH = 10


def _split(spark: SparkSession, folder: str, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    usable = usable_log(spark, folder)
    return usable.where(F.col("action_ts") < F.lit(cutoff)), usable.where(F.col("action_ts") >= F.lit(cutoff))


def join_predictions_fixed(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Each held-out rating with the saved model's dot-product prediction."""
    _, truth = _split(spark, folder, cutoff)
    held_out = ratings.weighted_ratings(truth)
    return pair_scores(held_out, tables.user_factors(spark, folder), tables.item_factors(spark, folder), "user_key", "item_key")


def regression_metrics(scored: DataFrame, rating: str = "rating", prediction: str = "prediction") -> DataFrame:
    """n, mean squared error and its root; null errors when there are no pairs."""
    err = F.pow(F.col(rating).cast("double") - F.col(prediction), 2)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse")).select(
        "n", "mse", F.sqrt("mse").alias("rmse")
    )


def regression_metrics_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """MSE and RMSE of the saved model on held-out ratings."""
    return regression_metrics(join_predictions_fixed(spark, folder))


def holdout_truth_lists(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Each user's distinct items acted on at or after the cutoff, ascending."""
    _, truth = _split(spark, folder, cutoff)
    lists = ratings.seen_items(truth.select("user_key", "item_key"))
    return lists.select("user_key", "items", F.size("items").cast("int").alias("n_items"))


def pair_sides(spark: SparkSession, folder: str, cutoff: datetime) -> DataFrame:
    """The log folded to its pairs and the sides of the cutoff on which they occur, written once."""
    pairs = usable_log(spark, folder).groupBy("user_key", "item_key").agg(
        F.bool_or(F.col("action_ts") < F.lit(cutoff)).alias("in_train"), F.bool_or(F.col("action_ts") >= F.lit(cutoff)).alias("in_truth")
    )
    return spark.read.parquet(files.write_table(pairs, f"{work_dir(spark, 'ranking_lists')}/pairs"))


def ranking_lists_fixed(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, depth: int = RANKING_DEPTH) -> DataFrame:
    """Per user with a vector and held-out items: top unseen ranking and the truth list."""
    pairs = pair_sides(spark, folder, cutoff)
    truth = ratings.seen_items(pairs.where("in_truth").select("user_key", "item_key"))
    users = tables.user_factors(spark, folder).join(truth.select("user_key"), "user_key", "left_semi")
    seen = pairs.where("in_train").select("user_key", "item_key").join(users.select("user_key"), "user_key", "left_semi")
    recs = top_k_scores(users, tables.item_factors(spark, folder), "user_key", "item_key", depth, exclude=seen)
    predicted = ranked_lists(recs, users, "user_key", "item_key", as_items="predicted")
    return predicted.join(truth.select("user_key", F.col("items").alias("actual")), "user_key").select(
        "user_key", "predicted", "actual"
    )


def ap_at_k_fixed(spark: SparkSession, folder: str, k: int = RANKING_DEPTH) -> DataFrame:
    """Per-user average precision at k of the saved model's unseen rankings."""
    lists = ranking_lists_fixed(spark, folder)
    return lists.select(
        "user_key",
        ranking.hits_at_k("predicted", "actual", k).cast("int").alias("hits"),
        ranking.average_precision("predicted", "actual", k).alias("ap"),
    )


def ap_at_k_legacy(spark: SparkSession, folder: str, k: int = RANKING_DEPTH) -> DataFrame:
    """The legacy per-user score at k, kept to compare with recorded runs."""
    lists = ranking_lists_fixed(spark, folder)
    return lists.select("user_key", ranking.legacy_average_precision("predicted", "actual", k).alias("legacy_ap"))


def ranking_means(lists: DataFrame, k: int = RANKING_DEPTH) -> DataFrame:
    """n_users, MAP over whole lists, MAP@k and precision@k in one row."""
    return lists.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(ranking.average_precision("predicted", "actual")).alias("map"),
        F.avg(ranking.average_precision("predicted", "actual", k)).alias("map_at_k"),
        F.avg(ranking.precision_at_k("predicted", "actual", k)).alias("precision_at_k"),
    )


def mean_average_precision_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AP over the whole ranked lists."""
    return ranking_means(ranking_lists_fixed(spark, folder)).select("n_users", "map")


def precision_at_k_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean precision at 10."""
    return ranking_means(ranking_lists_fixed(spark, folder)).select(
        "n_users", F.col("precision_at_k").alias("precision_at_10")
    )


def map_at_k_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AP at 10."""
    return ranking_means(ranking_lists_fixed(spark, folder)).select("n_users", F.col("map_at_k").alias("map_at_10"))


def evaluate_popularity_baseline(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, depth: int = RANKING_DEPTH) -> DataFrame:
    """MAP@10 and precision@10 of recommending the items with most users before the cutoff, which any model must beat."""
    return popularity_scores(pair_sides(spark, folder, cutoff), tables.user_factors(spark, folder).select("user_key"), depth)


def popular_items(pairs: DataFrame) -> DataFrame:
    """(item_key, n, rank) of the items of distinct (user_key, item_key) pairs, those with most users first."""
    popular = pairs.groupBy("item_key").agg(F.count(F.lit(1)).alias("n"))
    placed = ids.ordinal_positions(popular.select("item_key", "n", F.struct(-F.col("n"), "item_key").alias("order")), "order", "rank")
    return placed.select("item_key", "n", "rank")


def popularity_scores(pairs: DataFrame, users: DataFrame, depth: int = RANKING_DEPTH) -> DataFrame:
    """n_users, MAP and precision at ``depth`` of recommending popular unseen items to those users who have truth.

    ``pairs`` has (user_key, item_key, in_train, in_truth). All users share one
    ranking of the items. An unseen item's place in a user's own list is its
    shared rank less the number of better-ranked items that the user has seen,
    so no list is ever built: the work is one row per pair of the log.
    """
    ranks = popular_items(pairs.where("in_train"))
    ranked = pairs.join(users, "user_key", "left_semi").join(ranks.select("item_key", "rank"), "item_key", "left")
    seen_before = F.count_if("in_train").over(Window.partitionBy("user_key").orderBy("rank", "item_key"))
    place = F.when(~F.col("in_train"), F.col("rank") - seen_before)
    hit = F.when(F.col("in_truth") & (F.col("place") <= depth), F.col("place"))
    per_user = ranked.withColumn("place", place).groupBy("user_key").agg(
        F.count_if("in_truth").alias("n_actual"), F.array_sort(F.collect_list(hit)).alias("hits")
    ).where("n_actual > 0")
    gained = F.aggregate(F.transform("hits", lambda p, i: (i + 1) / p), F.lit(0.0), lambda total, x: total + x)
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(gained / F.least("n_actual", F.lit(depth))).alias(f"map_at_{depth}"),
        F.avg(F.size("hits") / F.lit(depth)).alias(f"precision_at_{depth}"),
    )


# Reference SQL (DuckDB, tables registered as views by name) for the jobs above.

# Training and truth rows around the cutoff, held-out ratings, top-10 unseen rankings and truth.
HOLDOUT_CTE = """
WITH usable AS (
    SELECT * FROM news_actions
    WHERE item_key IS NOT NULL AND action IN ('view', 'deep_view', 'comment', 'collect', 'share')
),
weights(action, w) AS (VALUES ('view', 1), ('deep_view', 2), ('comment', 3), ('collect', 4), ('share', 5)),
train AS (SELECT DISTINCT user_key, item_key FROM usable WHERE action_ts < TIMESTAMPTZ '2026-03-25 00:00:00+00'),
truth_rows AS (SELECT * FROM usable WHERE action_ts >= TIMESTAMPTZ '2026-03-25 00:00:00+00'),
truth AS (SELECT DISTINCT user_key, item_key FROM truth_rows),
held_out AS (
    SELECT user_key, item_key, CAST(SUM(w) AS INTEGER) AS rating
    FROM (SELECT DISTINCT user_key, item_key, action FROM truth_rows) JOIN weights USING (action)
    GROUP BY user_key, item_key
),
truth_lists AS (
    SELECT user_key, LIST(item_key ORDER BY item_key) AS items, CAST(COUNT(*) AS INTEGER) AS n_items
    FROM truth GROUP BY user_key
),
scores AS (
    SELECT u.user_key, i.item_key,
           list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
    FROM user_factors u CROSS JOIN item_factors i
    WHERE u.user_key IN (SELECT user_key FROM truth)
),
recs AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_key ORDER BY score DESC, item_key) AS rank
        FROM scores s
        WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_key = s.user_key AND t.item_key = s.item_key)
    ) WHERE rank <= 10
),
marked AS (
    SELECT r.user_key, r.rank, r.item_key, t.item_key IS NOT NULL AS hit FROM recs r
    LEFT JOIN truth t ON t.user_key = r.user_key AND t.item_key = r.item_key
),
cumulative AS (
    SELECT *, SUM(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY user_key ORDER BY rank) AS hits_so_far FROM marked
),
listed AS (SELECT * FROM truth_lists WHERE user_key IN (SELECT user_key FROM user_factors)),
ap AS (
    SELECT l.user_key, CAST(SUM(CASE WHEN hit THEN 1 ELSE 0 END) AS INTEGER) AS hits,
           SUM(CASE WHEN hit THEN hits_so_far / rank ELSE 0 END) AS s, MAX(l.n_items) AS n_actual
    FROM listed l LEFT JOIN cumulative c USING (user_key) GROUP BY l.user_key
)
"""

JOIN_PREDICTIONS_FIXED_SQL = HOLDOUT_CTE + """
SELECT h.user_key, h.item_key, h.rating,
       list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS prediction
FROM held_out h JOIN user_factors u USING (user_key) JOIN item_factors i USING (item_key)
"""

REGRESSION_METRICS_FIXED_SQL = "WITH p AS (" + JOIN_PREDICTIONS_FIXED_SQL + """)
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(power(rating - prediction, 2)) AS mse,
       sqrt(AVG(power(rating - prediction, 2))) AS rmse
FROM p
"""

HOLDOUT_TRUTH_LISTS_SQL = HOLDOUT_CTE + """
SELECT user_key, items, n_items FROM truth_lists
"""

RANKING_LISTS_FIXED_SQL = HOLDOUT_CTE + """
SELECT l.user_key, COALESCE(LIST(r.item_key ORDER BY r.rank) FILTER (WHERE r.item_key IS NOT NULL), []) AS predicted,
       MAX(l.items) AS actual
FROM listed l LEFT JOIN recs r USING (user_key) GROUP BY l.user_key
"""

AP_AT_K_FIXED_SQL = HOLDOUT_CTE + """
SELECT user_key, hits, CASE WHEN n_actual = 0 THEN 0.0 ELSE s / LEAST(n_actual, 10) END AS ap FROM ap
"""

AP_AT_K_LEGACY_SQL = HOLDOUT_CTE + """
, walked AS (
    SELECT l.user_key, t.item_key, ROW_NUMBER() OVER (PARTITION BY l.user_key ORDER BY t.item_key) AS pos
    FROM listed l JOIN truth t USING (user_key)
),
kept AS (SELECT * FROM walked WHERE pos <= 11),
flagged AS (
    SELECT k.*, NOT EXISTS (SELECT 1 FROM recs r WHERE r.user_key = k.user_key AND r.item_key = k.item_key) AS miss
    FROM kept k
),
running AS (
    SELECT *, SUM(CASE WHEN miss THEN 1 ELSE 0 END) OVER (PARTITION BY user_key ORDER BY pos) AS misses FROM flagged
)
SELECT user_key, SUM(CASE WHEN miss THEN misses / pos ELSE 0 END) / LEAST(COUNT(*), 10) AS legacy_ap
FROM running GROUP BY user_key
"""

MEAN_AVERAGE_PRECISION_FIXED_SQL = HOLDOUT_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS n_users, AVG(CASE WHEN n_actual = 0 THEN 0.0 ELSE s / n_actual END) AS map FROM ap
"""

PRECISION_AT_K_FIXED_SQL = HOLDOUT_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS n_users, AVG(hits / 10.0) AS precision_at_10 FROM ap
"""

MAP_AT_K_FIXED_SQL = HOLDOUT_CTE + """
SELECT CAST(COUNT(*) AS BIGINT) AS n_users, AVG(CASE WHEN n_actual = 0 THEN 0.0 ELSE s / LEAST(n_actual, 10) END) AS map_at_10
FROM ap
"""

EVALUATE_POPULARITY_BASELINE_SQL = HOLDOUT_CTE + """
, popular AS (SELECT item_key, COUNT(*) AS n FROM train GROUP BY item_key),
lists AS (
    SELECT * FROM (
        SELECT l.user_key, p.item_key, ROW_NUMBER() OVER (PARTITION BY l.user_key ORDER BY p.n DESC, p.item_key) AS rank
        FROM listed l CROSS JOIN popular p
        WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_key = l.user_key AND t.item_key = p.item_key)
    ) WHERE rank <= 10
),
found AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_key ORDER BY rank) AS so_far FROM lists SEMI JOIN truth USING (user_key, item_key)
),
scored AS (
    SELECT l.user_key, COALESCE(SUM(so_far / rank), 0) / LEAST(MAX(n_items), 10) AS ap, COUNT(rank) / 10 AS hit_share
    FROM listed l LEFT JOIN found USING (user_key) GROUP BY l.user_key
)
SELECT COUNT(*) AS n_users, AVG(ap) AS map_at_10, AVG(hit_share) AS precision_at_10 FROM scored
"""
