"""Compare a Spark result with the same query written in DuckDB SQL.

Both sides are reduced to sorted lists of plain Python values: doubles are
rounded to 6 places, arrays become tuples, maps become sorted item tuples,
structs and maps become sorted (name, value) tuples, and timestamps become microseconds since the epoch.
Column names and types are compared as well.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "news_actions", "news_catalog", "candidate_lines", "target_lines",
    "user_factors", "item_factors", "archive_factors", "movie_ratings", "title_lines", "orders", "lineitem",
]

_DUCK_TYPES = {
    "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp", "FLOAT": "float", "BOOLEAN": "boolean",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duck_type(t: str) -> str:
    t = t.upper()
    if t.endswith("[]"):
        return f"array<{duck_type(t[:-2])}>"
    if t.startswith("MAP(") or t.startswith("STRUCT("):
        return "nested"
    return _DUCK_TYPES.get(t, t.lower())


def spark_type(t) -> str:
    s = t.simpleString()
    if s.startswith("map<") or s.startswith("struct<"):
        return "nested"
    return s


def _epoch_us(v: dt.datetime) -> int:
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return int(round(v.timestamp() * 1_000_000))


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        return _epoch_us(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=repr)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query; empty when they agree."""
    problems = []
    rel = con.sql(sql)
    d_names, d_types = rel.columns, [duck_type(str(t)) for t in rel.types]
    s_names = spark_df.columns
    s_types = [spark_type(f.dataType) for f in spark_df.schema.fields]
    if list(d_names) != list(s_names):
        problems.append(f"columns differ: spark {s_names} duckdb {list(d_names)}")
    if d_types != s_types:
        problems.append(f"types differ: spark {s_types} duckdb {d_types}")
    s_rows = _sorted([norm(tuple(r)) for r in spark_df.collect()])
    d_rows = _sorted([norm(tuple(r)) for r in rel.fetchall()])
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}")
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_rows if r not in d_set][:3]
        only_d = [r for r in d_rows if r not in s_set][:3]
        problems.append(f"rows differ: only spark {only_s} only duckdb {only_d}")
    return problems
