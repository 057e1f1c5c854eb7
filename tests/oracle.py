"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("raw_listings", "score_requests", "prediction_logs", "feature_logs", "user_feedback",
          "log_lines", "object_keys", "host_samples")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        return [_norm(x) for x in v] if isinstance(v, list) else _norm(v)
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:030.9f}")
                 for v in row)


def _naive(x):
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    return x.replace(tzinfo=None) if getattr(x, "tzinfo", None) is not None else x


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        a, b = _naive(a), _naive(b)
        if hasattr(a, "date") and not hasattr(b, "date"):
            a = a.date()
        if hasattr(b, "date") and not hasattr(a, "date"):
            b = b.date()
        return a == b
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, key=None, tol: float = 1e-6):
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duck_frame(data_dir, sql)
    cols = list(spark_df.columns)
    assert sorted(want.columns) == sorted(cols), (list(want.columns), cols)
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        g.sort(key=_sort_key)
        w.sort(key=_sort_key)
    for a, b in zip(g, w):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"\nspark : {a}\nduckdb: {b}"
