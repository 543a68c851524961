"""Comparing a Spark result with an expected pandas frame, keyed and float-tolerant."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same key set and, per key, equal values (floats within tolerance, nulls equal)."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(want.columns)
    g = {tuple(_norm(x) for x in r[key]): r for _, r in got[cols].iterrows()}
    w = {tuple(_norm(x) for x in r[key]): r for _, r in want[cols].iterrows()}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(w), (sorted(set(g) - set(w), key=str)[:5], sorted(set(w) - set(g), key=str)[:5])
    for k, row in w.items():
        for c in cols:
            a, b = _norm(g[k][c]), _norm(row[c])
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None), (k, c, a, b)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``base_dir`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con
