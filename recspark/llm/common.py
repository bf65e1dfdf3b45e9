"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from recspark.session import work_dir


def per_text(schema: str, compute: Callable[[list], dict]) -> Callable[..., Column]:
    """A column function that sends batches of values to Python and returns one struct per row.

    compute gets a list per argument and returns a list per field of the
    schema. Only the argument columns travel; all others stay in the JVM.
    """
    kind = StructType.fromDDL(schema)
    arrow = to_arrow_type(kind)

    def run(*columns: pa.Array) -> pa.Array:
        found = compute(*(c.to_pylist() for c in columns))
        arrays = [pa.array(found[f.name], type=f.type) for f in arrow]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow))

    # One argument and two argument functions need their own signatures for Spark to see the type of call.
    def one(a: pa.Array) -> pa.Array:
        return run(a)

    def two(a: pa.Array, b: pa.Array) -> pa.Array:
        return run(a, b)

    def call(*columns: Column | str) -> Column:
        # Without this mark a filter on a field would compute everything a second time.
        return F.arrow_udf(one if len(columns) == 1 else two, kind).asNondeterministic()(*columns)

    return call


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read back, which cuts the lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
