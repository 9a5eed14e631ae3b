"""Comparing a Spark result with a DuckDB result row by row, with a float tolerance."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "order_history",
    "manual_trades",
    "deposit_history",
    "usd_rates",
    "api_responses",
    "listing_pages",
    "token_rules",
    "bridge_routes",
)


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return f"{base.rstrip('/')}/{sf}"


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], tol: float = 1e-6, max_report: int = 5) -> None:
    """Assert a Spark DataFrame equals ``expected`` as a set of rows keyed by ``key``."""
    actual = spark_df.toPandas()
    cols = list(actual.columns)
    assert set(cols) == set(expected.columns), (sorted(cols), sorted(expected.columns))
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs expected {len(expected)}"
    a = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
    e = expected[cols].sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in cols:
            if not _close(a.at[i, c], e.at[i, c], tol):
                bad.append((c, {k: _norm(a.at[i, k]) for k in key}, _norm(a.at[i, c]), _norm(e.at[i, c])))
                break
        if len(bad) >= max_report:
            break
    assert not bad, f"mismatches (column, key, spark, expected): {bad}"
