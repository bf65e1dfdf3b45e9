"""Jobs that fit an explicit alternating-least-squares model and use it.

The fit is Spark ML's ALS with the project's settings: explicit feedback,
rank 50, 10 iterations and regularization 0.01 scaled by each user's or
item's rating count. The seed and the block counts are pinned, because the
factors depend on both; factor values are never golden data, only the laws
they satisfy. Models are saved next to the dictionaries that decode them.

Scoring with a fitted model goes through the same blocked scorer as the
saved-model jobs, so every score is the double-precision dot product of the
returned vectors and ties are broken by ascending item id.
"""

from __future__ import annotations

import itertools
from datetime import datetime

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions import ranking
from recspark.functions.text import before_first_comma, fixed_decimals
from recspark.operators import ids, ratings
from recspark.operators.scoring import pair_ranks, pair_scores, ranking_scores_from_ranks, top_k_scores
from recspark.plans import build, lists
from recspark.plans.factors import ranked_lists, submission_lines
from recspark.plans.holdout import CUTOFF, RANKING_DEPTH, pair_sides, popular_items, popularity_scores, regression_metrics
from recspark.plans.news import usable_log
from recspark.session import checkpoint_root, work_dir
from recspark.sinks import files
from recspark.sources import tables

# The fit settings of the project's training and similarity scripts.
ALS_SETTINGS = {"rank": 50, "maxIter": 10, "regParam": 0.01, "implicitPrefs": False}
# Pinned so that the same input gives the same factors.
ALS_SEED = 42
ALS_BLOCKS = 10
BLOCKS_SETTING = "spark.recspark.als.blocks"
# The query film of the similarity script.
QUERY_FILM = 567
RECOMMENDATIONS = 5
NEIGHBOURS = 10
# Settings that are compared for the film model.
TUNED_RANKS = (10, 50)
TUNED_REGULARIZATIONS = (0.01, 0.1)


def als_blocks(spark: SparkSession) -> int:
    """The number of user blocks that this session's fits use."""
    return int(spark.conf.get(BLOCKS_SETTING, str(ALS_BLOCKS)))


def save_model(model: ALSModel, path: str) -> None:
    """Save a model, and beside it (path_settings) the number of user blocks of its fit."""
    spark = model.userFactors.sparkSession
    model.write().save(path)
    spark.createDataFrame([(als_blocks(spark),)], "blocks int").coalesce(1).write.json(f"{path}_settings")


def fit_als(
    ratings_df: DataFrame, user: str = "user_id", item: str = "item_id", rating: str = "rating",
    seed: int = ALS_SEED, blocks: int | None = None, **settings,
) -> ALSModel:
    """Fit explicit ALS on (user int, item int, rating) rows.

    The factors depend on the number of user blocks, which bounds how many
    tasks fit them. It comes from the session setting BLOCKS_SETTING unless given.
    Each iteration sends every user vector to nearly every item block, and
    users far outnumber items, so there are half as many item blocks. The fit
    starts from the user vectors: item blocks change its factors by rounding only.

    Iterations are checkpointed to the shared checkpoint folder, which cuts
    the lineage ALS builds up across iterations.
    """
    checkpoint_root(ratings_df.sparkSession)
    blocks = blocks or als_blocks(ratings_df.sparkSession)
    params = {"checkpointInterval": 5, **ALS_SETTINGS, **settings}
    als = ALS(
        userCol=user, itemCol=item, ratingCol=rating, seed=seed, numUserBlocks=blocks, numItemBlocks=-(-blocks // 2),
        nonnegative=False, coldStartStrategy="nan", **params,
    )
    return als.fit(ratings_df.select(user, item, F.col(rating).cast("float").alias(rating)))


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor sides in one table: side ('user' or 'item'), id, features."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def _report_factors(model: ALSModel) -> None:
    for side, df in (("user", model.userFactors), ("item", model.itemFactors)):
        files.report(df.agg(F.count(F.lit(1)).alias("n_factors")), f"{side} factor count")
        files.report(df.orderBy("id").limit(2), f"{side} factor first rows")


def _news_model(spark: SparkSession, folder: str, job: str, out: str | None = None) -> tuple[str, DataFrame, ALSModel]:
    """Build ratings and dictionaries, fit, and save the model with the dictionaries."""
    out = out or work_dir(spark, job)
    rated = build.build_ratings_job(spark, folder, out=out, with_files=False)
    model = fit_als(rated)
    save_model(model, f"{out}/model")
    return out, rated, model


def train_als_news(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit on the built news ratings; save the model with both dictionaries; return the factors.

    ``out`` is a new folder for them, which recommend_with_saved_model takes.
    """
    out, _, model = _news_model(spark, folder, "train_als_news", out)
    _report_factors(model)
    return spark.read.parquet(files.write_table(factor_table(model), f"{out}/factors"))


def model_factor_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of user and item vectors of the fitted news model, and their length."""
    _, _, model = _news_model(spark, folder, "model_factor_sizes")
    users = model.userFactors.agg(F.count(F.lit(1)).alias("n_user_factors"))
    items = model.itemFactors.agg(F.count(F.lit(1)).alias("n_item_factors"))
    return users.select(
        "n_user_factors", items.scalar().alias("n_item_factors"), F.lit(model.rank).cast("int").alias("rank")
    )


def recommend_top5_als(spark: SparkSession, folder: str) -> DataFrame:
    """The five best items per user from the fitted model, rated ones included."""
    _, _, model = _news_model(spark, folder, "recommend_top5_als")
    return top_k_scores(
        model.userFactors, model.itemFactors, "id", "id", RECOMMENDATIONS, query_out="user_id", cand_out="item_id"
    )


def predict_ratings_als(spark: SparkSession, folder: str) -> DataFrame:
    """Every rated pair with the fitted model's dot-product prediction."""
    _, rated, model = _news_model(spark, folder, "predict_ratings_als")
    return _predict(rated, model)


def _predict(rated: DataFrame, model: ALSModel) -> DataFrame:
    users, items = model.userFactors.withColumnRenamed("id", "user_id"), model.itemFactors.withColumnRenamed("id", "item_id")
    return pair_scores(rated.select("user_id", "item_id", "rating"), users, items, "user_id", "item_id")


def _unseen_top(model: ALSModel, users: DataFrame, rated: DataFrame, k: int) -> DataFrame:
    """Top-k unrated items for the given (id, features) user rows, as (user_id, rank, item_id, score)."""
    return top_k_scores(
        users, model.itemFactors.withColumnRenamed("id", "item_id"), "id", "item_id", k,
        exclude=rated.select(F.col("user_id").alias("id"), "item_id"), query_out="user_id", cand_out="item_id",
    )


def recommend_for_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Five unrated news items per candidate user with a vector, decoded to raw keys.

    Also writes the result lines 'user_id|item_id:score|...' (CRLF) and the
    submission of raw keys.
    """
    saved, rated, model = _news_model(spark, folder, "recommend_for_candidates")
    return _recommend_all(spark, saved, rated, model, saved)


def recommend_with_saved_model(spark: SparkSession, saved: str, folder: str | None = None) -> DataFrame:
    """As recommend_for_candidates, with the model and dictionaries that train_als_news left in the folder ``saved``.

    ``folder`` holds today's tables. All that their log shows as acted on is
    left out, however much newer than the model it is. Without it, only the
    ratings that the model was fitted on are.
    """
    if folder is None:
        rated = spark.read.parquet(f"{saved}/ratings")
    else:
        dictionaries = tuple(spark.read.parquet(f"{saved}/{side}_dictionary") for side in ("user", "item"))
        rated = build.encoded_masks(spark, folder, dictionaries)
    return _recommend_all(spark, saved, rated, ALSModel.load(f"{saved}/model"), work_dir(spark, "recommend_with_saved_model"))


def _recommend_all(spark: SparkSession, saved: str, rated: DataFrame, model: ALSModel, out: str) -> DataFrame:
    users = spark.read.parquet(f"{saved}/user_dictionary")
    items = spark.read.parquet(f"{saved}/item_dictionary")
    recs = spark.read.parquet(files.write_table(_unseen_top(model, model.userFactors, rated, RECOMMENDATIONS), f"{out}/recommendations"))
    entries = F.array_sort(F.collect_list(F.struct("rank", "item_id", "score")))
    parts = F.transform(entries, lambda e: F.concat(e["item_id"].cast("string"), F.lit(":"), fixed_decimals(e["score"])))
    lines = recs.groupBy("user_id").agg(F.concat_ws("|", F.col("user_id").cast("string"), F.array_join(parts, "|")).alias("line"))
    files.write_lines(lines, f"{out}/total_recommend", files.CRLF)
    decoded = recs.join(users, "user_id").join(items, "item_id")
    served = users.join(model.userFactors.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    files.write_lines(submission_lines(ranked_lists(decoded, served, "user_key", "item_key")), f"{out}/submission", files.LF, column="value")
    return decoded.select("user_key", "rank", "item_key", "score")


def recommend_targets_als(spark: SparkSession, folder: str) -> DataFrame:
    """Five unrated items per served target user, as raw keys; writes the submission file."""
    out, rated, model = _news_model(spark, folder, "recommend_targets_als")
    users = spark.read.parquet(f"{out}/user_dictionary")
    items = spark.read.parquet(f"{out}/item_dictionary")
    targets = tables.target_lines(spark, folder).select(before_first_comma("line").alias("user_key")).distinct()
    served = targets.join(users, "user_key").join(model.userFactors.withColumnRenamed("id", "user_id"), "user_id")
    files.report(
        targets.join(served.select("user_key"), "user_key", "left_anti").agg(F.count(F.lit(1)).alias("n_not_served")),
        "targets not served",
    )
    served_rated = rated.join(served.select("user_id"), "user_id", "left_semi")
    recs = _unseen_top(model, served.select(F.col("user_id").alias("id"), "features"), served_rated, RECOMMENDATIONS)
    decoded = recs.join(users, "user_id").join(items, "item_id")
    result = spark.read.parquet(files.write_table(ranked_lists(decoded, served, "user_key", "item_key"), f"{out}/submission_table"))
    files.write_lines(submission_lines(result), f"{out}/submission", files.LF, column="value")
    return result


def dense_ids(values: DataFrame, column: str, dense: str) -> DataFrame:
    """Map each distinct value of a 64-bit id column to a dense 1-based int, ascending."""
    distinct = values.select(column).distinct()
    return ids.ordinal_positions(distinct, column, position=dense).select(column, F.col(dense).cast("int").alias(dense))


def _film_model(spark: SparkSession, folder: str, out: str) -> tuple[ALSModel, DataFrame, DataFrame]:
    rows = lists.explicit_training_rows(spark, folder)
    users = spark.read.parquet(files.write_table(dense_ids(rows, "user_id", "u"), f"{out}/user_ids"))
    items = spark.read.parquet(files.write_table(dense_ids(rows, "item_id", "i"), f"{out}/item_ids"))
    encoded = rows.join(users, "user_id").join(items, "item_id").select("u", "i", "rating")
    model = fit_als(encoded, user="u", item="i")
    save_model(model, f"{out}/model")
    return model, users, items


def train_als_explicit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the film ratings; factors keyed by the original 64-bit ids."""
    out = work_dir(spark, "train_als_explicit")
    model, users, items = _film_model(spark, folder, out)
    u = model.userFactors.join(users, model.userFactors["id"] == users["u"]).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "features"
    )
    i = model.itemFactors.join(items, model.itemFactors["id"] == items["i"]).select(
        F.lit("item").alias("side"), F.col("item_id").alias("id"), "features"
    )
    return spark.read.parquet(files.write_table(u.unionByName(i), f"{out}/factors"))


def tune_als_explicit(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, ranks: tuple = TUNED_RANKS, regularizations: tuple = TUNED_REGULARIZATIONS
) -> DataFrame:
    """Which rank and regularization predict later film ratings best? The best setting is fitted on all rows and saved.

    Returns rank, regularization, n_test, rmse and best per setting. Test rows
    count if their user and film have earlier ratings.
    """
    out = work_dir(spark, "tune_als_explicit")
    rows = tables.movie_ratings(spark, folder).where("rating is not null")
    users = spark.read.parquet(files.write_table(dense_ids(rows, "user_id", "u"), f"{out}/user_ids"))
    items = spark.read.parquet(files.write_table(dense_ids(rows, "item_id", "i"), f"{out}/item_ids"))
    encoded = rows.join(users, "user_id").join(items, "item_id").select(
        F.col("u").alias("user_id"), F.col("i").alias("item_id"), "rating", (F.col("rated_at") < F.lit(cutoff)).alias("earlier")
    )
    encoded = spark.read.parquet(files.write_table(encoded, f"{out}/ratings"))
    train, test = encoded.where("earlier"), encoded.where("not earlier")
    found = []
    for rank, reg in itertools.product(ranks, regularizations):
        errors = regression_metrics(_predict(test, fit_als(train, rank=rank, regParam=reg))).first() if train.take(1) else None
        found.append((rank, reg, errors["n"] if errors else 0, errors["rmse"] if errors else None))
    scored = [f for f in found if f[3] is not None]
    best = min(scored, key=lambda f: (f[3], f[0], f[1]), default=None)
    if best:
        save_model(fit_als(encoded, rank=best[0], regParam=best[1]), f"{out}/model")
    schema = "rank int, regularization double, n_test bigint, rmse double, best boolean"
    return spark.createDataFrame([(*f, f is best) for f in found], schema)


def item_neighbours_explicit(spark: SparkSession, folder: str, query: int = QUERY_FILM) -> DataFrame:
    """The ten films most similar to the query film by cosine, with titles."""
    out = work_dir(spark, "item_neighbours_explicit")
    model, _, items = _film_model(spark, folder, out)
    vectors = model.itemFactors.join(items, model.itemFactors["id"] == items["i"]).select("item_id", "features")
    files.report(
        lists.rejected_title_lines(spark, folder).agg(F.count(F.lit(1)).alias("n_rejected")), "rejected title lines"
    )
    fields = lists.title_fields(spark, folder)
    names = fields.where(F.size("fields") >= 2).groupBy(F.get("fields", 0).alias("id_text")).agg(
        F.max_by(F.get("fields", 1), F.col("line_no")).alias("name")
    )
    near = top_k_scores(
        vectors.where(F.col("item_id") == query), vectors, "item_id", "item_id", NEIGHBOURS, metric="cosine",
        query_out="query_id", cand_out="item_id", score_out="similarity",
    )
    named = near.join(names, F.col("item_id").cast("string") == F.col("id_text"), "left").drop("id_text")
    named = named.join(
        names.select(F.col("id_text").alias("q_text"), F.col("name").alias("query_name")),
        F.col("query_id").cast("string") == F.col("q_text"), "left",
    )
    return named.select("rank", "item_id", "similarity", "name", "query_name")


def _encoded_split(spark: SparkSession, folder: str, cutoff: datetime, out: str) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encoded presence ratings before and at-or-after the cutoff."""
    users = spark.read.parquet(files.write_table(lists.user_dictionary(spark, folder), f"{out}/user_dictionary"))
    items = spark.read.parquet(files.write_table(lists.item_dictionary(spark, folder), f"{out}/item_dictionary"))
    usable = usable_log(spark, folder)

    def encode(rows: DataFrame) -> DataFrame:
        masks = ratings.weighted_ratings(rows)
        return masks.join(users, "user_key").join(items, "item_key").select("user_id", "item_id", "rating")

    train = encode(usable.where(F.col("action_ts") < F.lit(cutoff)))
    truth = encode(usable.where(F.col("action_ts") >= F.lit(cutoff)))
    return (
        spark.read.parquet(files.write_table(train, f"{out}/train")),
        spark.read.parquet(files.write_table(truth, f"{out}/truth")),
    )


def _ranking_scores(model: ALSModel, users: DataFrame, exclude: DataFrame | None, truth: DataFrame, depth: int) -> DataFrame:
    """One row: n_users, MAP over the lists, MAP@depth and precision@depth."""
    items = model.itemFactors.withColumnRenamed("id", "item_id")
    recs = top_k_scores(users, items, "id", "item_id", depth, exclude=exclude, query_out="user_id", cand_out="item_id")
    listed = users.select(F.col("id").alias("user_id"))
    predicted = ranked_lists(recs, listed, "user_id", "item_id", as_items="predicted")
    actual = truth.groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("actual"))
    lists_ = predicted.join(actual, "user_id")
    return lists_.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(ranking.average_precision("predicted", "actual")).alias("map"),
        F.avg(ranking.average_precision("predicted", "actual", depth)).alias(f"map_at_{depth}"),
        F.avg(ranking.precision_at_k("predicted", "actual", depth)).alias(f"precision_at_{depth}"),
    )


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns of two one-row tables side by side; the right row enters as one scalar subquery."""
    packed = right.select(F.struct(*right.columns).alias("s")).scalar()
    return left.select("*", packed.alias("s")).select(*left.columns, "s.*")


def evaluate_als_holdout(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, depth: int = RANKING_DEPTH) -> DataFrame:
    """Fit before the cutoff; MSE and RMSE on later ratings, and MAP, MAP@10 and
    precision@10 of unseen recommendations against later items."""
    out = work_dir(spark, "evaluate_als_holdout")
    train, truth = _encoded_split(spark, folder, cutoff, out)
    model = fit_als(train)
    errors = regression_metrics(_predict(truth, model)).select(
        F.col("n").alias("n_pairs"), "mse", "rmse"
    )
    users = model.userFactors.join(truth.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    exclude = train.select(F.col("user_id").alias("id"), "item_id")
    scores = _ranking_scores(model, users, exclude, truth, depth)
    return _beside(errors, scores)


def choose_news_model(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, depth: int = RANKING_DEPTH) -> DataFrame:
    """Do explicit scores, implicit signals or plain popularity foretell best what readers open later?

    Each method sees the log before the cutoff and is scored by MAP@10 on the
    users who also have later actions. The best one is then fitted on the whole
    log and saved: ``model`` with ``user_ids`` and ``item_ids``, or ``popular_items``.
    Without such users none is best and nothing is saved.
    """
    out = work_dir(spark, "choose_news_model")
    usable = usable_log(spark, folder)
    users = spark.read.parquet(files.write_table(dense_ids(usable, "user_key", "user_id"), f"{out}/user_ids"))
    items = spark.read.parquet(files.write_table(dense_ids(usable, "item_key", "item_id"), f"{out}/item_ids"))

    def encoded(rows: DataFrame, name: str) -> DataFrame:
        rated = ratings.weighted_ratings(rows).join(users, "user_key").join(items, "item_key").select("user_id", "item_id", "rating")
        return spark.read.parquet(files.write_table(rated, f"{out}/{name}"))

    train = encoded(usable.where(F.col("action_ts") < F.lit(cutoff)), "train")
    pairs = pair_sides(spark, folder, cutoff)
    truth = pairs.where("in_truth").join(users, "user_key").join(items, "item_key").select("user_id", "item_id")
    fits = {"explicit": {}, "implicit": {"implicitPrefs": True, "alpha": 1.0}}
    scored = []
    for method, settings in fits.items():
        if not train.take(1):
            scored.append((method, 0, None))
            continue
        model = fit_als(train, **settings)
        tested = model.userFactors.join(truth.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
        row = _ranking_scores(model, tested, train.select(F.col("user_id").alias("id"), "item_id"), truth, depth).first()
        scored.append((method, row["n_users"], row[f"map_at_{depth}"]))
    known = pairs.where("in_train").select("user_key").distinct()
    row = popularity_scores(pairs, known, depth).first()
    scored.append(("popularity", row["n_users"], row[f"map_at_{depth}"]))
    # Of equal scores, max keeps the first.
    best = max((s for s in scored if s[2] is not None), key=lambda s: s[2], default=None)
    if best and best[0] in fits:
        save_model(fit_als(encoded(usable, "ratings"), **fits[best[0]]), f"{out}/model")
    elif best:
        files.write_table(popular_items(pairs), f"{out}/popular_items")
    return spark.createDataFrame([(*s, s is best) for s in scored], f"method string, n_users bigint, map_at_{depth} double, best boolean")


def evaluate_als_in_sample(spark: SparkSession, folder: str, depth: int = RANKING_DEPTH) -> DataFrame:
    """Fit on all ratings and score against the same ratings, as the legacy evaluation did:
    MSE and RMSE, and MAP over each user's ranking of every item and precision@10, with
    rated items as the relevant ones.

    The full rankings are never built: each rated pair's position among all
    items is counted inside the scoring blocks, so the work output is one
    row per rating rather than one per user and item.
    """
    out, rated, model = _news_model(spark, folder, "evaluate_als_in_sample")
    errors = regression_metrics(_predict(rated, model)).select(F.col("n").alias("n_pairs"), "mse", "rmse")
    ranks = pair_ranks(
        model.userFactors, model.itemFactors.withColumnRenamed("id", "item_id"),
        rated.select(F.col("user_id").alias("id"), "item_id"), "id", "item_id",
    )
    ranks = spark.read.parquet(files.write_table(ranks, f"{out}/rated_item_ranks"))
    scores = ranking_scores_from_ranks(ranks, "id", depth)
    return _beside(errors, scores)


# Reference SQL (DuckDB, tables registered as views by name): the factor counts do not depend on the fit.
MODEL_FACTOR_SIZES_SQL = "WITH r AS (" + build.BUILD_RATINGS_SQL + """)
SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS n_user_factors, CAST(COUNT(DISTINCT item_id) AS BIGINT) AS n_item_factors,
       CAST(50 AS INTEGER) AS rank
FROM r
"""
