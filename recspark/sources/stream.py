"""The action log read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def action_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the action log files at ``path``.

    ``path`` is a folder that new log files land in, or a glob pattern. The
    schema is taken from the files present when the stream is declared, so
    nothing is inferred per batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_file_pattern(folder: str, name: str) -> str:
    """A glob that matches exactly ``<folder>/<name>.parquet``.

    A file stream source reads folders or patterns, not a single file, and
    the table folder holds other tables too; bracketing the last letter of
    the name turns the path into a pattern that matches only that file.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
