"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("customer_records", "consent_lines", "address_records")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in row) for row in df.collect()]


def compare(df: DataFrame, tables_dir: str, sql: str) -> str | None:
    """None when equal as multisets with equal column names, else a message."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    s_count, d_count = collections.Counter(s_rows), collections.Counter(d_rows)
    if s_count == d_count:
        return None
    only_s = list((s_count - d_count).elements())[:5]
    only_d = list((d_count - s_count).elements())[:5]
    return f"rows differ ({len(s_rows)} vs {len(d_rows)}); only spark: {only_s}; only duckdb: {only_d}"
