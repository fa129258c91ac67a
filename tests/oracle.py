"""Compare a Spark result with a DuckDB statement over the same bronze tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0,) if v is None else (1, _norm(v) if not isinstance(v, float) else round(v, 4)) for v in row)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, tables_dir: str, sql: str, check_columns: bool = True):
    """Same column names (in order) and the same multiset of rows, floats within 1e-9."""
    got_cols = spark_df.columns
    want_cols, want = duck_rows(tables_dir, sql)
    if check_columns:
        assert got_cols == want_cols, (got_cols, want_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_sorted, want_sorted = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert same_value(a, b), f"row {g} differs from expected {w}"
