"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["accounts", "listing_pages", "activity_details", "landed_documents", "activity_detail_bronze"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:limit]
        only_b = [r for r in b if r not in sa][:limit]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} sql rows;\n"
                             f" only in spark: {only_a}\n only in sql: {only_b}")
