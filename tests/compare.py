"""Compare a Spark result with the same result stated in DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["county_returns", "acs_county", "acs_payloads", "prior_mart"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ignore=()) -> None:
    """Multiset equality of two result tables; doubles compare with a tolerance."""
    cols = [c for c in expected.columns if c not in ignore]
    assert [c for c in actual.columns if c not in ignore] == cols, (list(actual.columns), cols)
    a = sorted(rows_of(actual, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_matches_sql(df, folder: str, sql: str, **kw) -> None:
    assert_same_rows(df.toPandas(), duck(folder, sql), **kw)
