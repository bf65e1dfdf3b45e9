"""Tables that are fed in batches: each batch is a partition, and reads fold them all.

A batch is written with dynamic partition overwrite, so writing it again
replaces it and never adds a second copy. That is all a stream or a daily job
needs to survive a restart at any point. Every batch adds a few files; to bound
them, ``compact`` copies a table into a new folder where the feeding job then goes on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"
# Holds what compaction has folded; real batches are numbered from 0.
FOLDED = -1


def overwrite_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace the partitions that occur in some rows, and leave all others as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return path


def write_batch(rows: DataFrame, path: str, batch: int, partition_by: str | None = None) -> str:
    """Write a batch, or write it again. With another partition column, filters on that prune batches too."""
    return overwrite_partitions(rows.withColumn(BATCH, F.lit(batch).cast("long")), path, [*filter(None, [partition_by]), BATCH])


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches, with the column ``batch``; none before the first one."""
    columns = [*StructType.fromDDL(schema).fieldNames(), BATCH]
    try:
        return spark.read.schema(f"{schema}, {BATCH} long").parquet(path).select(columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} long")


def compact(spark: SparkSession, path: str, new_path: str, schema: str, fold: Callable[[DataFrame], DataFrame], partition_by: str | None = None) -> str:
    """Copy a table into a new folder, all batches but the last folded into one.

    The last keeps its number, as a stream that stopped within it writes it again.
    """
    rows = read_batches(spark, path, schema)
    last = rows.agg(F.max(BATCH)).first()[0]
    if last is not None:
        write_batch(fold(rows.where(F.col(BATCH) < last).drop(BATCH)), new_path, FOLDED, partition_by)
        write_batch(rows.where(F.col(BATCH) == last).drop(BATCH), new_path, last, partition_by)
    return new_path
