"""Files as other programs read them."""

from pathlib import Path

from recspark.plans.factors import ranked_lists, submission_lines
from recspark.sinks import files


def content(folder: str) -> bytes:
    return b"".join(p.read_bytes() for p in sorted(Path(folder).glob("part-*")))


def test_csv_keeps_outer_spaces_of_keys(spark, scratch):
    df = spark.createDataFrame([(" u1", 1), ("u1 ", 2)], "userID string, n10 int").coalesce(1)
    files.write_csv(df, f"{scratch}/matrix")
    assert content(f"{scratch}/matrix") == b"userID,n10\n u1,1\nu1 ,2\n"


def test_a_user_with_nothing_left_to_recommend_has_an_empty_list(spark, scratch):
    users = spark.createDataFrame([("a",), ("b",)], "user_key string")
    recs = spark.createDataFrame([("a", 2, "n2", 0.1), ("a", 1, "n1", 0.2)], "user_key string, rank int, item_key string, score double")
    lists = ranked_lists(recs, users, "user_key", "item_key")
    assert {r.user_key: r["items"] for r in lists.collect()} == {"a": ["n1", "n2"], "b": []}
    files.write_lines(submission_lines(lists).orderBy("value").coalesce(1), f"{scratch}/submission", files.LF, column="value")
    assert content(f"{scratch}/submission") == b"a,n1 n2\nb,\n"
