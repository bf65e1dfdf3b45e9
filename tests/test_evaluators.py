"""Our metrics agree with Spark's evaluators, and our scorer with ALSModel's own top-k."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F
from recspark.operators.scoring import top_k_scores
from recspark.plans import als, build, holdout


def test_regression_metrics_match_spark(spark, sf001):
    scored = holdout.join_predictions_fixed(spark, sf001).withColumn("rating", F.col("rating").cast("double"))
    ours = holdout.regression_metrics(scored).first()
    for metric in ("mse", "rmse"):
        spark_value = RegressionEvaluator(metricName=metric, labelCol="rating", predictionCol="prediction").evaluate(scored)
        assert ours[metric] == pytest.approx(spark_value, rel=1e-9)


def test_blocked_scorer_matches_the_model_top_k(spark, sf0001):
    rated = build.encoded_ratings(spark, sf0001)
    model = als.fit_als(rated)
    ours = top_k_scores(model.userFactors, model.itemFactors, "id", "id", 5, query_out="user_id", cand_out="item_id")
    native = model.recommendForAllUsers(5).select("user_id", F.posexplode("recommendations").alias("pos", "rec"))
    got = {(r["user_id"], r["item_id"]): r["score"] for r in ours.collect()}
    want = {(r["user_id"], r["rec"]["item_id"]): r["rec"]["rating"] for r in native.collect()}
    # Single-precision scores in the model path can swap near-ties at the cut-off.
    agreement = len(set(got) & set(want)) / len(want)
    assert agreement >= 0.98
    assert all(got[k] == pytest.approx(want[k], rel=1e-4, abs=1e-4) for k in set(got) & set(want))
