"""Distributed writers for the project's text formats and tables.

Every writer runs as a Spark write of part files; nothing passes through
the driver. Folders are always new (``errorifexists``) unless a caller
passes a folder it created itself in the same run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.actions import ACTION_WEIGHTS

log = logging.getLogger("recspark")

CRLF = "\r\n"
LF = "\n"


def write_lines(lines: DataFrame, path: str, line_sep: str = CRLF, column: str = "line", mode: str = "errorifexists") -> str:
    """Write one text line per row of ``column``."""
    lines.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write a Parquet table."""
    if partition_by:
        # Few files per partition value; adaptive execution splits large values over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True, line_sep: str = LF) -> str:
    """Write CSV part files with a header line in each part."""
    # Keys with outer spaces are other keys.
    untrimmed = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").option("header", header).option("lineSep", line_sep).options(**untrimmed).csv(path)
    return path


def report(df: DataFrame, name: str) -> DataFrame:
    """Log a small report table (counts per reason, sizes) and return it.

    Only for tables whose size is bounded by construction.
    """
    rows = df.collect()
    log.info("%s: %s", name, [r.asDict() for r in rows])
    return df


def action_count_line(user_id: str, item_id: str, entries: F.Column) -> F.Column:
    """'user|item|action:n|...' from an array of (action, n) structs already in name order."""
    parts = F.transform(entries, lambda e: F.concat(e["action"], F.lit(":"), e["n"].cast("string")))
    return F.concat_ws("|", F.col(user_id).cast("string"), F.col(item_id).cast("string"), F.array_join(parts, "|"))


def presence_entries(mask: str) -> F.Column:
    """(action, 1) structs for the bits set in ``mask``, in ascending action name order."""
    positions = {name: pos for pos, name in enumerate(ACTION_WEIGHTS)}
    entries = [
        F.when(F.col(mask).bitwiseAND(F.lit(1 << positions[name])) != 0,
               F.struct(F.lit(name).alias("action"), F.lit(1).cast("bigint").alias("n")))
        for name in sorted(ACTION_WEIGHTS)
    ]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def rating_line(user_id: str, item_id: str, rating: str) -> F.Column:
    """'user,item,rating' in plain decimal integers."""
    return F.concat_ws(",", *[F.col(c).cast("bigint").cast("string") for c in (user_id, item_id, rating)])
