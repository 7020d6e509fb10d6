"""Shared test helpers: DuckDB runs of reference SQL and tolerant frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "user_actions",
    "follower_tsv",
    "post_json",
    "creator_factors",
    "user_factors",
    "candidate_lists",
    "creator_pool",
    "unfollow_log",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b)
        )
    num = (int, float)
    if isinstance(a, num) and isinstance(b, num) and not isinstance(a, bool) and not isinstance(b, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float) and x.is_integer() and abs(x) < 2**53:
            x = int(x)
        out.append((x is None, f"{x:.6e}" if isinstance(x, float) else str(x)))
    return tuple(out)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9, key: list[str] | None = None):
    """Rows of ``got`` and ``want`` agree as multisets, floats within ``tol``."""
    cols = list(want.columns)
    assert list(got.columns) == cols, f"columns {list(got.columns)} != {cols}"
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows != {len(w)} rows"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
    for a, b in zip(g, w):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"row {a} != {b}"
