"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bar_extracts", "market_bars", "intake_payloads", "sync_responses", "synced_records",
          "workflow_runs", "backup_catalog"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(cols)].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def compare(spark_df, expected: pd.DataFrame, ordered: bool = False, max_report: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame (empty when equal).

    Rows compare as a multiset unless ``ordered``; floats compare with a relative tolerance.
    """
    cols = spark_df.columns
    got = _rows(spark_df.toPandas(), cols)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"expected frame lacks columns {missing}"]
    want = _rows(expected, cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != expected {len(want)}")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(got, want)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: got {a} expected {b}")
            if len(problems) >= max_report:
                break
    return problems
