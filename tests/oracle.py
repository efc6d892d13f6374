"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(tables_dir: str, sql: str) -> tuple[list, list[str]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(norm(x) for x in r) for r in rel.fetchall()]
    return rows, cols


def _coarse(x):
    if isinstance(x, float):
        return float(f"{x:.5g}")
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, repr(_coarse(x))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str) -> int:
    got = rows_of_spark(df)
    want, cols = rows_of_sql(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    if len(got_sorted) != len(want_sorted) or not all(_close(g, w) for g, w in zip(got_sorted, want_sorted)):
        extra = [r for r in got_sorted if r not in want_sorted][:5]
        missing = [r for r in want_sorted if r not in got_sorted][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
