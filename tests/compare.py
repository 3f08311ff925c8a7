"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("match_rows", "page_fetches", "squad_sheets", "done_reports", "forecasts")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(records, places: int = 9):
    return Counter(tuple(_norm(v, places) for v in r) for r in records)


def assert_same(spark_df, sql: str, data_dir: str, places: int = 9):
    got = spark_df.collect()
    cur = duck(data_dir).execute(sql)
    want = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    a, b = rows(got, places), rows(want, places)
    extra, missing = a - b, b - a
    assert not extra and not missing, f"extra {list(extra.items())[:3]} missing {list(missing.items())[:3]}"
