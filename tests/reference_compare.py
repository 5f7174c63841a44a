"""Run a query's reference SQL in DuckDB and compare it with the Spark result.

Rows are compared as multisets after normalising values: structs become
tuples, aware timestamps become naive UTC, floats are rounded.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("case_reports", "api_pages", "topic_messages", "case_store", "saved_queries", "repeat_crawls")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter, list, list]:
    """(missing from Spark, extra in Spark, Spark columns, reference columns)."""
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    want = rows_of(ref.fetchall())
    got = rows_of(spark_df.collect())
    return want - got, got - want, spark_df.columns, ref_cols
