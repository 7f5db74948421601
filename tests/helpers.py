"""Order-free comparison of Spark results with expected rows or DuckDB results."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_frame(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(norm(x) for x in seq)
        v = seq
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.itertuples(index=False))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    assert g == w, f"spark-only {extra}; expected-only {missing}"


def collect(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]
