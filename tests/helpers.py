"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ("pair_history", "older_history", "pairs", "tokens", "pool_snapshots", "api_pages", "archive_lines")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, floats: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    for c in floats:
        df["_r_" + c] = df[c].astype(float).round(6)
    keys = [c for c in df.columns if c not in floats]
    return df.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    """Equal as multisets of rows: same columns, NULLs where NULLs, floats within tolerance."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    floats = [c for c in got.columns if str(got[c].dtype).startswith("float")
              or str(expected[c].dtype).startswith("float")]
    g, e = _normalise(got, floats), _normalise(expected, floats)
    for c in got.columns:
        a, b = g[c], e[c]
        if c in floats:
            a, b = a.astype(float), b.astype(float)
            ok = (a.isna() & b.isna()) | ((a - b).abs() <= rtol * b.abs() + atol)
        else:
            ok = (a == b) | (a.isna() & b.isna())
        assert ok.all(), f"column {c}: {(~ok).sum()} rows differ, first {a[~ok].iloc[0]!r} vs {b[~ok].iloc[0]!r}"


def compare_with_sql(df, folder: str, sql: str, **kw):
    assert_same(df.toPandas(), duck(folder, sql), **kw)
