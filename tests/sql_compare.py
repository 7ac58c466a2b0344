"""Comparing a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

SHOP_TABLES = ("shop_events", "loose_month", "event_files", "catalog_rows")


def data_folder(scale: str) -> str:
    """Folder of one scale's tables, under the root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0.0))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, "n", float(v)))
        else:
            out.append((0, str(type(v)), str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when the Spark frame and the SQL agree on columns and rows, else a message."""
    got = spark_df.toPandas()
    want = duckdb_rows(sql, folder)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = _rows(got), _rows(want)
    if len(g) != len(w):
        return f"row counts differ: spark {len(g)} vs sql {len(w)}"
    if not ordered:
        g = sorted(g, key=_key)
        w = sorted(w, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"row {i} differs: spark {a} vs sql {b}"
    return None
