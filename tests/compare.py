"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movies", "rating_feed", "rating_uploads", "rec_requests", "user_factors", "item_factors"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x)) else x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None,
                digits: int = 6) -> int:
    """Assert equal multisets of rows (floats rounded to ``digits``); returns the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    columns = columns or list(got.columns)
    assert list(want.columns)[:len(columns)] == columns or set(columns) <= set(want.columns), \
        f"columns {list(want.columns)} vs {columns}"
    g, w = rows_of(got, columns, digits), rows_of(want, columns, digits)
    if g != w:
        gs, ws = set(g), set(w)
        missing = [r for r in w if r not in gs][:5]
        extra = [r for r in g if r not in ws][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; missing {missing}; extra {extra}")
    return len(g)
