"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("video_history", "topic_messages", "snapshot_files", "api_responses", "watchlist",
          "channel_history", "documents")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A non-UTC zone proves the reference statements state their UTC rules.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    return v


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    exprs = []
    for f in df.schema.fields:
        if f.name not in cols:
            continue
        if isinstance(f.dataType, T.TimestampType):
            exprs.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            exprs.append(F.col(f.name).cast("string").alias(f.name))
        else:
            exprs.append(F.col(f.name))
    rows = df.select(*exprs).select(*cols).collect()
    return [tuple(_norm_value(v) for v in r) for r in rows]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm_value(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = ""):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert _rows_equal(x, y), f"{label}: {x} != {y}"


def _rows_equal(x, y):
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (int, float)):
            if not math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True


def check_against_sql(df: DataFrame, base: str, sql: str, label: str = ""):
    cols = df.columns
    assert_same_rows(spark_rows(df), duck_rows(duck(base), sql, cols), label)
