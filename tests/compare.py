"""Comparison of Spark results with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from marketlens.sources.tables import TABLE_SPECS

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for spec in TABLE_SPECS:
        path = os.path.join(folder, f"{spec.source}.parquet")
        con.execute(f"CREATE VIEW {spec.source} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def same_value(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_rows_equal(actual, expected, ordered=False, tol=1e-9):
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert same_value(x, y, tol), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, sql, folder=SF, ordered=False, tol=1e-9):
    """Compare a Spark result with a plain SQL statement run by DuckDB."""
    con = duck_for(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == names, f"{df.columns} != {names}"
    assert_rows_equal([tuple(r) for r in df.collect()], expected, ordered=ordered, tol=tol)
