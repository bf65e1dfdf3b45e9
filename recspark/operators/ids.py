"""Key-to-id dictionaries built from file order.

A dictionary gives each distinct key the 1-based position of its last line
in file order, so a repeated key leaves a gap. Positions are computed
without a single-partition window: rows are range-partitioned on the order
column and sorted inside each partition, each row gets its index within the
partition, and a small table of partition sizes (one row per partition, so
its size is bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recspark.session import checkpoint_root

# monotonically_increasing_id keeps the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def ordinal_positions(df: DataFrame, order_col: str, position: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 1-based rank of each row by ascending ``order_col``.

    ``order_col`` must be unique and non-null.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, F.col(order_col).asc()).sortWithinPartitions(order_col)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)
    )
    # The tags are read twice (sizes and rows); a reliable checkpoint in the
    # shared folder computes the range shuffle once and keeps the tags fixed
    # if a task is retried.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + F.col("_local") + 1)
        .drop("_part", "_local", "_offset")
    )


def key_dictionary(
    lines: DataFrame, key: Column, order_col: str = "line_no", key_name: str = "key", id_name: str = "id"
) -> DataFrame:
    """One row per distinct key with the largest 1-based position of any of its lines."""
    positioned = ordinal_positions(lines.select(F.col(order_col), key.alias(key_name)), order_col)
    return positioned.groupBy(key_name).agg(F.max("position").cast("int").alias(id_name))


def encode_ids(
    df: DataFrame, dictionary: DataFrame, key: str, id_name: str, on_unknown: str = "drop"
) -> DataFrame:
    """Replace ``key`` by its id. ``on_unknown`` is 'drop' (inner join) or 'error'.

    The dictionary is joined, not broadcast: it grows with the user base, and
    adaptive execution broadcasts it at runtime only when it is small.
    """
    if on_unknown == "drop":
        return df.join(dictionary.select(key, id_name), on=key, how="inner").drop(key)
    if on_unknown == "error":
        joined = df.join(dictionary.select(key, id_name), on=key, how="left")
        checked = F.when(F.col(id_name).isNull(), F.raise_error(F.concat(F.lit("unknown key: "), F.col(key).cast("string"))))
        return joined.withColumn(id_name, F.coalesce(F.col(id_name), checked.cast("int"))).drop(key)
    raise ValueError(f"on_unknown must be 'drop' or 'error', not {on_unknown!r}")


def decode_ids(df: DataFrame, dictionary: DataFrame, id_name: str, key: str) -> DataFrame:
    """Replace the id column by the key it encodes."""
    return df.join(dictionary.select(id_name, key), on=id_name, how="inner").drop(id_name)
