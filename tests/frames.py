"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("image_files", "annotation_files", "code_map_files", "sidecar_files", "score_results",
          "job_events", "model_weights", "tracking_runs", "tracking_metrics")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(con, sql, columns)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
