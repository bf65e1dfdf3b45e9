"""Readers for the project's raw delimited text files.

Each reader returns the same columns as the corresponding Parquet table, so
every job also runs on the original files: lists come back as
(line_no, line), the log as user_key, item_key and action, ratings as typed
rows.

File order matters for the dictionaries. Line numbers are computed without
a single-task pass: within one file split, rows arrive in file order and
``monotonically_increasing_id`` increases along them; a small table with one
row per (file, split) gives each split its offset, in file-name then
split order. Its size is bounded by the number of splits, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(df: DataFrame, line_no: str = "line_no") -> DataFrame:
    """Add 1-based ``line_no`` in file order (files by path, then position) to a file-backed DataFrame."""
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = tagged.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["_file", "_block"])
    return numbered.withColumn(line_no, F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).drop(
        "_file", "_block", "_row", "_first", "_offset"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) for every line of the text files at ``path``, blank lines included.

    LF and CRLF endings are both removed; a final line without a newline is kept.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(F.regexp_replace("value", r"\r\z", "").alias("line"), "_metadata")
    return number_lines(lines).select("line_no", "line")


def read_user_list(spark: SparkSession, path: str) -> DataFrame:
    """The candidate user list as (line_no, line); keys are stripped later by the dictionary."""
    return read_lines(spark, path)


def read_target_users(spark: SparkSession, path: str) -> DataFrame:
    """The target user file as (line_no, line, user_key); the key is the text before the first
    comma, or the whole line, untrimmed. Repeated keys are kept, one row per line."""
    return read_lines(spark, path).withColumn("user_key", F.substring_index("line", ",", 1))


def read_title_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The pipe-separated film title file as (line_no, line), in the given encoding."""
    if encoding.upper().replace("-", "") == "UTF8":
        return read_lines(spark, path)
    raw = spark.read.option("encoding", encoding).option("lineSep", "\n").csv(path, sep="\u0000", quote="")
    lines = raw.select(F.regexp_replace(F.col("_c0"), r"\r\z", "").alias("line"), "_metadata")
    return number_lines(lines).select("line_no", "line")


def line_end(spark: SparkSession, path: str) -> str:
    """How the records of text files end, CRLF or LF: what most of the first thousand lines do.

    Fields may hold line breaks of the other kind, so one line alone can't tell.
    """
    first = spark.read.option("lineSep", "\n").text(path).limit(1000)
    found = first.agg(F.count(F.lit(1)), F.count_if(F.endswith("value", F.lit("\r")))).first()
    return "\r\n" if 2 * found[1] > found[0] else "\n"


def _read_csv(spark: SparkSession, path: str, schema: str | None, header: bool) -> DataFrame:
    """Quoted CSV whose fields may hold commas, line breaks and outer spaces; a doubled quote is a literal quote.

    Only a reader of the whole file can tell a line break in a field from the
    end of a record, so each file is read by one task. Large logs should come in many files.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.csv(path, header=header, escape='"', quote='"', multiLine=True, lineSep=line_end(spark, path), mode="PERMISSIVE")


def read_full_action_log(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The action log CSV: user_key, item_key, action_ts, action, client_info; fields beyond the fifth are unread.

    An empty item or action is null, and so is a time that isn't one. A record with few fields has nulls for the rest.
    """
    # A fixed schema: the width of the first line says nothing about the others.
    fields = "user_key string, item_key string, action_ts string, action string, client_info string"
    named = lambda name: F.nullif(F.col(name), F.lit("")).alias(name)
    return _read_csv(spark, path, fields, header).select(
        "user_key", named("item_key"), F.try_to_timestamp("action_ts").alias("action_ts"), named("action"), named("client_info")
    )


def read_action_log(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The user, item and action of each record of the action log CSV."""
    return read_full_action_log(spark, path, header).select("user_key", "item_key", "action")


def read_item_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The news catalog CSV: a header line, then one item per record; field 0 is the key.

    Returns (line_no, item_key) with line_no the record's order in the file;
    fields may hold quoted commas and newlines.
    """
    raw = _read_csv(spark, path, None, header=True)
    first = raw.columns[0]
    numbered = number_lines(raw.select(F.col(first).alias("item_key"), "_metadata"))
    return numbered.select("line_no", "item_key")


def read_ratings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Rating lines 'user<sep>item<sep>rating[<sep>...]': the first three fields, cast.

    Extra fields are ignored; a short line or a bad number fails the job, as
    an unguarded cast should.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.length(F.regexp_replace("value", r"\s", "")) > 0)
    fields = F.split(F.regexp_replace("value", r"\r\z", ""), sep if sep != "|" else r"\|")
    return lines.select(
        F.element_at(fields, 1).cast("int").alias("user_id"),
        F.element_at(fields, 2).cast("int").alias("item_id"),
        F.element_at(fields, 3).cast("double").alias("rating"),
    )


def read_item_names(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Film titles from 'id|title|...' lines, no quoting; the last line for an id wins."""
    lines = read_title_lines(spark, path, encoding)
    fields = F.split("line", r"\|", -1)
    item_id = F.get(fields, 0).try_cast("bigint")
    usable = lines.where(F.get(fields, 0).rlike(r"^-?[0-9]+\z") & item_id.isNotNull() & (F.size(fields) >= 2))
    return usable.groupBy(item_id.alias("item_id")).agg(
        F.max_by(F.get(fields, 1), F.col("line_no")).alias("name")
    )
