"""Guards on the physical plans and on partitioning independence."""

import math
import re

import pytest

from recspark.operators import ratings
from recspark.plans import build, factors, holdout, ingest, lists, news
from recspark.sources import tables


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_usable_row_filter_reaches_the_scan(spark, sf001):
    text = plan_text(news.weighted_ratings(spark, sf001))
    assert "PushedFilters: [IsNotNull(item_key), In(action, [collect,comment,deep_view,share,view])]" in text
    assert "ReadSchema: struct<user_key:string,item_key:string,action:string>" in text


def test_ratings_aggregate_map_side_before_one_shuffle(spark, sf001):
    text = plan_text(news.weighted_ratings(spark, sf001))
    assert text.count("Exchange (") == 1
    assert "partial_bit_or" in text


@pytest.mark.parametrize(
    "job",
    [news.weighted_ratings, news.user_profiles, news.user_activity_histogram, build.encoded_ratings,
     lists.key_cardinality, holdout.regression_metrics_fixed, factors.predict_pairs_fixed],
    ids=lambda j: j.__name__,
)
def test_no_row_at_a_time_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scoring_uses_grouped_arrow_batches_only(spark, sf001):
    text = plan_text(factors.recommend_unseen_fixed(spark, sf001))
    assert "FlatMapGroupsInPandas" in text
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize(
    "job", [news.weighted_ratings, lists.user_dictionary, factors.similar_items_fixed, news.user_activity_histogram],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, sf001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(1) == run(13)


def test_dates_are_utc_whatever_the_session_time_zone(spark, sf0001):
    from recspark.plans import ingest, streams

    def run(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            clean = ingest.clean_actions(spark.read.parquet(f"{sf0001}/news_actions.parquet"))
            days = sorted((r[0], r[1].isoformat()) for r in clean.select("ingest_ts", "action_date").collect())
            daily = sorted(tuple(str(v) for v in r) for r in streams.stream_item_daily_counts(spark, sf0001).collect())
            return [(ts.timestamp(), d) for ts, d in days], daily
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    assert run("UTC") == run("America/Los_Angeles")


def test_log_is_read_once_for_rankings_and_twice_for_ratings(spark, sf0001, monkeypatch):
    from recspark.plans import build, holdout
    from recspark.sinks import files

    plans = []
    write = files.write_table

    def noted(df, path, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, path, *args, **kwargs)

    def log_scans():
        # No other table has this column.
        return sum(line.count("client_info") for plan in plans for line in plan.splitlines() if "Relation [" in line)

    monkeypatch.setattr(files, "write_table", noted)
    lists = holdout.ranking_lists_fixed(spark, sf0001)
    plans.append(lists._jdf.queryExecution().optimizedPlan().toString())
    assert log_scans() == 1
    plans.clear()
    build.build_ratings(spark, sf0001)
    assert log_scans() == 2


def test_rejected_rows_are_found_without_a_shuffle_of_the_log(spark, sf0001, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = build.quarantined_rows(spark, sf0001)
        text = plan_text(sent)
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text and "hashpartitioning" not in text
        # Too many unknown keys to send them: the same rows by a shuffle.
        monkeypatch.setattr(build, "BROADCAST_KEYS", 0)
        shuffled = build.quarantined_rows(spark, sf0001)
        assert "SortMergeJoin" in plan_text(shuffled)
        assert sorted(map(str, shuffled.collect())) == sorted(map(str, sent.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [factors.predict_pairs_fixed, holdout.join_predictions_fixed], ids=lambda j: j.__name__)
def test_predictions_never_sort_pairs_with_their_vectors(spark, sf0001, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(job(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One sort for each side of the join with the users.
    assert "ShuffledHashJoin" in text and len(re.findall(r"^\(\d+\) Sort$", text, re.M)) == 2


def test_copies_in_the_log_are_sought_after_the_shuffle_in_bounded_parts(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    log = tables.news_actions(spark, sf0001)
    text = plan_text(ingest.clean_actions(log))
    assert f", {math.ceil(log.count() / 100)}), REPARTITION_BY_NUM" in text
    tree = text[: text.index("\n(1) ")]
    assert tree.rindex("HashAggregate") < tree.rindex("Exchange")


def test_rejection_reasons_are_counted_without_moving_log_rows(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(build.quarantine_reason_counts(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the counts are shuffled, and nothing is sorted.
    assert text.count("hashpartitioning(") == 1 and "Sort" not in text


def test_true_counts_serve_the_check_for_unknown_keys(spark, sf0001):
    log = tables.news_actions(spark, sf0001)
    folded = ratings.action_counts(news.usable_log(spark, sf0001))
    users, items = lists.user_dictionary(spark, sf0001), lists.item_dictionary(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = build.rejection_reason(log, users, items, folded)
        assert "hashpartitioning(" not in plan_text(checked) and "SortMergeJoin" not in plan_text(checked)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(str, checked.where("reason is not null").collect())) == sorted(map(str, build.quarantined_rows(spark, sf0001).collect()))
