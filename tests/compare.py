"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "company_facts", "fact_documents", "price_bars", "index_members", "ticker_directory",
    "sector_records", "membership_history", "identifier_registry", "member_lists",
    "member_versions", "refresh_ledger", "fetch_log",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return "0"
        return f"{v:.{digits}g}"
    if isinstance(v, int):
        return f"{float(v):.{digits}g}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "item"):
        return canon(v.item(), digits)
    return str(v)


def rows_of_spark(df, columns):
    return [tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(canon(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_df, con, sql, columns=None, ignore=()):
    """Return (only_in_spark, only_in_sql) multiset differences; empty lists mean equal."""
    columns = [c for c in (columns or spark_df.columns) if c not in ignore]
    a = Counter(rows_of_spark(spark_df, columns))
    b = Counter(rows_of_duck(con, sql, columns))
    return list((a - b).elements()), list((b - a).elements())
