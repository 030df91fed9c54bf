"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from fieldops.sources.schemas import TABLE_NAMES


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:  # DuckDB hands dates over as midnight stamps
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]

    def key(r):
        out = []
        for v in r:
            if v is None:
                out.append((1, "", 0))
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                out.append((0, "num", v))
            else:
                out.append((0, type(v).__name__, v))
        return tuple(out)
    return sorted(rows, key=key)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9,
                   show: int = 5) -> list[str]:
    """Differences between two result sets (empty when they hold the same rows)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        cols = [c for c in want.columns if c in got.columns]
    else:
        cols = list(want.columns)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g, w = _rows(got, cols), _rows(want, cols)
    bad = 0
    for rg, rw in zip(g, w):
        if not all(_same(x, y, tol) for x, y in zip(rg, rw)):
            bad += 1
            if bad <= show:
                problems.append(f"got {rg}\n    want {rw}")
    if bad:
        problems.append(f"{bad} differing rows (after sorting)")
    return problems


def spark_vs_sql(spark_df, sql: str, sf_dir: str, tol: float = 1e-9) -> list[str]:
    got = spark_df.toPandas()
    want = duck_connection(sf_dir).execute(sql).df()
    return compare_frames(got, want, tol)
