"""Readers of the raw text formats, on exact made-up file contents."""

import os
from datetime import datetime

import pytest

from recspark.functions.text import strip_ascii
from recspark.operators import ids
from recspark.sources import text


def write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_user_list_lines_keep_file_order_across_files_and_splits(spark, scratch):
    # Made-up user keys: CRLF and LF endings, a blank line, tabs, no final newline.
    write(f"{scratch}/users", "a.txt", b"u-a\r\nu-b\n\n\tu-a \r\n")
    write(f"{scratch}/users", "b.txt", b"u-c\nu-d")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8")
    try:
        lines = text.read_user_list(spark, f"{scratch}/users").orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [(r["line_no"], r["line"]) for r in lines] == [
        (1, "u-a"), (2, "u-b"), (3, ""), (4, "\tu-a "), (5, "u-c"), (6, "u-d"),
    ]
    users = ids.key_dictionary(text.read_user_list(spark, f"{scratch}/users"), strip_ascii("line"), "line_no", "k", "id")
    assert {r["k"]: r["id"] for r in users.collect()} == {"u-a": 4, "u-b": 2, "": 3, "u-c": 5, "u-d": 6}


def test_many_lines_split_into_many_partitions(spark, scratch):
    body = "".join(f"key{i:05d}\n" for i in range(3000)).encode()
    write(f"{scratch}/big", "list.txt", body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {r["line"]: r["line_no"] for r in text.read_lines(spark, f"{scratch}/big").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {f"key{i:05d}": i + 1 for i in range(3000)}


def test_action_log_csv_keeps_fields_0_1_and_3(spark, scratch):
    # Made-up log rows: a quoted comma, a doubled quote, an extra field, CRLF.
    write(f"{scratch}/log", "train.csv", b'u-a,n10,x,view\r\nu-c,n30,"x,y",comment\r\n"u ""q""",n20,x,share,extra\r\n')
    rows = text.read_action_log(spark, f"{scratch}/log").collect()
    assert [(r["user_key"], r["item_key"], r["action"]) for r in rows] == [
        ("u-a", "n10", "view"), ("u-c", "n30", "comment"), ('u "q"', "n20", "share"),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_quoted_line_break_stays_in_its_record(spark, scratch, end):
    # Made-up log rows; the second line of the first record looks like a record of its own.
    records = ['" u-a","n10","2026-03-01 10:00:00.000001","view","one\r\nu-b,n20,x,share,\ntwo"', 'u-b,"",soon,"comment",""', '"u-c ","n30",,"view\n",']
    write(f"{scratch}/log", "train.csv", (end.join(records) + end).encode())
    rows = [tuple(r) for r in text.read_full_action_log(spark, f"{scratch}/log").collect()]
    happened = datetime(2026, 3, 1, 10, 0, 0, 1)
    assert [(*r[:2], *r[3:]) for r in rows] == [
        (" u-a", "n10", "view", "one\r\nu-b,n20,x,share,\ntwo"), ("u-b", None, "comment", None), ("u-c ", "n30", "view\n", None),
    ]
    assert [r[2] and r[2].replace(tzinfo=None) for r in rows] == [happened, None, None]


def test_catalog_drops_the_header_and_keeps_record_order(spark, scratch):
    # Made-up catalog with a newline and a comma inside quoted titles.
    write(f"{scratch}/cat", "news_info.csv", b'id,title\nn10,"a, b"\nn20,"two\nlines"\nn10,again\n')
    rows = text.read_item_catalog(spark, f"{scratch}/cat").orderBy("line_no").collect()
    assert [(r["line_no"], r["item_key"]) for r in rows] == [(1, "n10"), (2, "n20"), (3, "n10")]


@pytest.mark.parametrize("sep,data", [(",", b"1,10,3\r\n2,11,7,extra\r\n2,12,1"), ("\t", b"1\t10\t3\t881250949\n2\t11\t7\t0\n")])
def test_rating_lines(spark, scratch, sep, data):
    write(f"{scratch}/r", "ratings.txt", data)
    rows = sorted(tuple(r) for r in text.read_ratings(spark, f"{scratch}/r", sep).collect())
    assert rows[:2] == [(1, 10, 3.0), (2, 11, 7.0)]


def test_title_file_in_latin1_last_line_wins(spark, scratch):
    # Made-up titles: a Latin-1 accent, a lone quote, an id repeated later, a line without a pipe.
    data = "1|Café (1990)|01-Jan-1990||0\n2|It's \"odd (1991)|x\nno pipe here\n1|Later (1992)|y\n".encode("latin-1")
    write(f"{scratch}/t", "u.item", data)
    names = {r["item_id"]: r["name"] for r in text.read_item_names(spark, f"{scratch}/t", encoding="ISO-8859-1").collect()}
    assert names == {1: "Later (1992)", 2: "It's \"odd (1991)"}
    lines = text.read_title_lines(spark, f"{scratch}/t", encoding="ISO-8859-1").orderBy("line_no").collect()
    assert lines[0]["line"].startswith("1|Café")


def test_rating_file_round_trip(spark, scratch):
    from recspark.sinks import files

    ratings = spark.createDataFrame([(3, 1, 3), (3, 2, 5), (2, 1, 7)], "user_id int, item_id int, rating int")
    files.write_lines(ratings.select(files.rating_line("user_id", "item_id", "rating").alias("line")), f"{scratch}/out")
    back = text.read_ratings(spark, f"{scratch}/out")
    assert sorted(tuple(r) for r in back.collect()) == [(2, 1, 7.0), (3, 1, 3.0), (3, 2, 5.0)]
    raw = b"".join(open(os.path.join(f"{scratch}/out", p), "rb").read() for p in sorted(os.listdir(f"{scratch}/out")) if p.startswith("part-"))
    assert sorted(raw.split(b"\r\n")) == sorted([b"", b"3,1,3", b"3,2,5", b"2,1,7"])


def test_target_file_keys_are_text_before_the_first_comma(spark, scratch):
    # Made-up target lines: a date field, no comma, extra commas, a leading comma, a repeat, CRLF.
    write(f"{scratch}/targets", "test.txt", b"u-a,2026-04-01\r\nu-b\nu-c,x,y\n,2026-04-02\nu-a,2026-04-01\n")
    rows = text.read_target_users(spark, f"{scratch}/targets").orderBy("line_no").collect()
    assert [(r["line_no"], r["user_key"]) for r in rows] == [(1, "u-a"), (2, "u-b"), (3, "u-c"), (4, ""), (5, "u-a")]


def test_a_short_first_line_costs_the_log_no_column(spark, scratch):
    # Made-up log rows.
    write(f"{scratch}/short", "train.csv", b"u-x,n1\nu-a,n10,x,view\n")
    rows = text.read_action_log(spark, f"{scratch}/short").collect()
    assert [tuple(r) for r in rows] == [("u-x", "n1", None), ("u-a", "n10", "view")]


def test_item_names_skip_ids_beyond_64_bits(spark, scratch):
    write(f"{scratch}/names", "u.item", b"1|One|\n99999999999999999999|Too long|\n1|Uno|\n")
    assert [tuple(r) for r in text.read_item_names(spark, f"{scratch}/names").collect()] == [(1, "Uno")]
