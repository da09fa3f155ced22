"""Compare Spark results with plain SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "clickstream",
    "page_views",
    "page_views_archive",
    "widget_contents",
    "deal_views",
    "order_financials",
    "deals",
    "deal_attributes",
)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return decimal.Decimal(repr(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, normalise(cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, normalise(tuple(r) for r in df.collect())


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert a DataFrame equals a SQL result as a multiset with the same column names."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = sql_rows(con, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    only_spark = s_rows - d_rows
    only_sql = d_rows - s_rows
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}"
    )
    return sum(s_rows.values())
