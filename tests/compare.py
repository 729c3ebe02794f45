"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import duckdb

FEED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
               "lap_times", "qualifying")
RUN_TIME_COLUMNS = {"ingestion_date", "created_date"}


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(columns, rows, skip=RUN_TIME_COLUMNS, digits: int = 6):
    idx = [i for i, c in enumerate(columns) if c not in skip]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6):
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert [c for c in s_cols if c not in RUN_TIME_COLUMNS] == [
        c for c in d_cols if c not in RUN_TIME_COLUMNS
    ], (s_cols, d_cols)
    a = normalized(s_cols, s_rows, digits=digits)
    b = normalized(d_cols, d_rows, digits=digits)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows; "
            f"only in spark: {only_s}; only in reference: {only_d}"
        )
