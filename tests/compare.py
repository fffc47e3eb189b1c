"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("raw_txn", "cardholders", "merchant_directory")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]


def _key(r):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in r)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _sort_value(x):
    return (x is not None, x if x is not None else 0)


def assert_ordered(pdf: pd.DataFrame, order: list[tuple[str, bool]]) -> None:
    """Check rows are sorted by (column, descending) pairs, nulls first."""
    cols = [c for c, _ in order]
    keys = rows(pdf[cols])
    for i in range(1, len(keys)):
        for (c, desc), a, b in zip(order, keys[i - 1], keys[i]):
            ka, kb = _sort_value(a), _sort_value(b)
            if ka == kb:
                continue
            assert (ka > kb) if desc else (ka < kb), (i, c, a, b)
            break


def assert_same(spark_df, con, sql: str, order: list[tuple[str, bool]] | None = None) -> int:
    """Same multiset of rows (doubles within tolerance); with ``order``, sorted by it."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    if order:
        assert_ordered(got, order)
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    g, w = sorted(g, key=_key), sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b)
        for c, x, y in zip(got.columns, a, b):
            assert _close(x, y), (i, c, x, y, a, b)
    return len(g)
