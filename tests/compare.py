"""Helpers to compare Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    if spark_rows == duck_rows:
        return
    sa, sb = set(spark_rows), set(duck_rows)
    only_spark = sorted(sa - sb, key=_key)[:5]
    only_sql = sorted(sb - sa, key=_key)[:5]
    raise AssertionError(
        f"{label}: {len(spark_rows)} Spark rows vs {len(duck_rows)} SQL rows\n"
        f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
    )
