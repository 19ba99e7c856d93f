"""Helpers: compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import inspect
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck_tables(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(df: pd.DataFrame) -> Counter:
    cols = list(df.columns)
    out = Counter()
    for rec in df.itertuples(index=False, name=None):
        out[tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec)] += 1
    return out


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, sql: str, root: str, columns: list[str] | None = None) -> None:
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    got = spark_df.toPandas()
    con = duck_tables(root)
    want = con.execute(sql).fetchdf()
    cols = columns or list(got.columns)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    got_rows, want_rows = rows_of(got[cols]), rows_of(want[cols])
    missing = want_rows - got_rows
    extra = got_rows - want_rows
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
