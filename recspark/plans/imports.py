"""From the raw text files of a deployment to the tables that all jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.plans.build import build_ratings_job
from recspark.session import work_dir
from recspark.sinks import files
from recspark.sources import text
from recspark.sources.tables import ACTION_COLUMNS


def import_text_files(
    spark: SparkSession, out: str, actions: str, catalog: str, users: str, targets: str | None = None, header: bool = False,
) -> str:
    """Write the action log, the catalog and the user lists as tables into the folder ``out``, and return it.

    The rating, model and recommendation jobs then take that folder. The log
    file doesn't say when its records arrived, so they count as arriving when
    they happened. ``header`` says that the log starts with a header line.
    Existing tables are never overwritten.
    """
    log = text.read_full_action_log(spark, actions, header).withColumn("ingest_ts", F.col("action_ts")).select(*ACTION_COLUMNS)
    found = {
        "news_actions": log,
        "news_catalog": text.read_item_catalog(spark, catalog),
        "candidate_lines": text.read_user_list(spark, users),
    }
    if targets:
        found["target_lines"] = text.read_target_users(spark, targets).select("line_no", "line")
    for name, df in found.items():
        files.write_table(df, f"{out.rstrip('/')}/{name}.parquet")
    return out


def build_ratings_from_files(spark: SparkSession, actions: str, catalog: str, users: str, out: str | None = None) -> DataFrame:
    """The ratings job on the three raw files: dictionaries, quarantine, count and rating lines, and the ratings table.

    Everything goes into a new folder ``out``; the imported tables are in its folder ``tables``.
    """
    out = out or work_dir(spark, "build_ratings_from_files")
    return build_ratings_job(spark, import_text_files(spark, f"{out}/tables", actions, catalog, users), out=out)
