"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["sub_traffic", "cdr_lines", "profile_lines", "event_files", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def norm(value):
    """A comparable text form: dates and midnight timestamps alike, integral
    floats as integers, other floats to 9 significant digits."""
    if value is None:
        return "None"
    if hasattr(value, "isoformat") and not isinstance(value, str):
        if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
            return value.isoformat()
        text = str(value)
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "None"
        if value.is_integer():
            return str(int(value))
        return f"{value:.9g}"
    return str(value)


def rows_of(records) -> list[tuple]:
    return sorted(tuple(norm(v) for v in r) for r in records)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    index = [names.index(c) for c in columns]
    return rows_of(tuple(r[i] for i in index) for r in data)


def assert_same(df, con, sql: str) -> None:
    columns = df.columns
    got, want = spark_rows(df), duck_rows(con, sql, columns)
    if got != want:
        only_spark = [r for r in got if r not in set(want)][:5]
        only_duck = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark only {only_spark}; duckdb only {only_duck}")
