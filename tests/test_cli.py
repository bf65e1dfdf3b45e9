"""The command-line runner finds the jobs and writes a result table."""

import os

from recspark.__main__ import jobs, main


def test_lists_the_main_jobs():
    names = set(jobs())
    assert {"weighted_ratings", "build_ratings", "recommend_for_candidates", "stream_ratings", "upsert_ratings_by_day"} <= names
    assert "build_dictionary_job" not in names


def test_writes_the_result_table(spark, sf0001, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["rating_summary", sf0001, out]) == 0
    assert spark.read.parquet(out).first()["n"] > 0
