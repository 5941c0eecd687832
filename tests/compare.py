"""Comparing a Spark result with DuckDB rows, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["acct_records", "cdr_lines", "outage_list", "stats_history", "session_counts",
          "element_scores", "events"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dict):
        return ("list", tuple(_norm(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if hasattr(value, "asDict"):
        return ("list", tuple(_norm(v) for v in value))
    if value is None:
        return ("null",)
    return ("str", str(value))


def _key(row):
    return tuple(_sort_key(v) for v in row)


def _sort_key(v):
    if v[0] == "num":
        return (v[0], round(v[1], 6))
    if v[0] == "list":
        return (v[0], tuple(_sort_key(x) for x in v[1]))
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False,
                     rel: float = 1e-9) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    s_norm = [tuple(_norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s_norm.sort(key=_key)
        d_norm.sort(key=_key)
    for i, (a, b) in enumerate(zip(s_norm, d_norm)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark {a}\n   sql {b}")
    return len(s_rows)
