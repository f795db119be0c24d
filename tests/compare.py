"""Helpers to compare a Spark job's result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["marketing_customers", "profile_requests", "segment_models", "segment_catalog"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is pd.NA or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[list]:
    return [[_norm(v) for v in row] for row in df[columns].itertuples(index=False, name=None)]


def compare(spark_df, expected: pd.DataFrame, keys: list[str] | None = None,
            rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Differences between a Spark result and expected rows (empty when equal)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    cols = list(got.columns)
    keys = keys or cols
    def sort_key(r):
        return [(x is None, str(x)) for x in (r[cols.index(k)] for k in keys)]
    a = sorted(rows_of(got, cols), key=sort_key)
    b = sorted(rows_of(expected, cols), key=sort_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            problems.append(f"row {ra} != {rb}")
            if len(problems) > 5:
                break
    return problems
