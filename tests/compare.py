"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "shops", "sellout_lines", "products", "sales_channels", "campaigns", "campaign_products",
    "promotions", "promotion_products", "city_events", "national_holidays", "indicator_values",
    "indicator_lags",
)


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if pd.isna(v) if not isinstance(v, (str, bytes, tuple)) else False:
        return None
    return v


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base: str, sql: str) -> int:
    """Assert equal multisets of rows (doubles rounded); return the row count."""
    got = spark_df.toPandas()
    want = duck(base, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    gr, wr = rows(got, cols), rows(want, cols)
    assert len(gr) == len(wr), (len(gr), len(wr))
    diffs = [(a, b) for a, b in zip(gr, wr) if a != b]
    assert not diffs, diffs[:5]
    return len(gr)
