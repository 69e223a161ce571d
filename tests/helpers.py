"""Comparison helpers for query results."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = ("dose_records", "admission_acts", "admission_stays", "death_records", "state_dim")


def normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normal(v) for v in row) for row in df.collect()]


def duckdb_rows(tables_dir, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    return columns, [tuple(normal(v) for v in row) for row in result.fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return collections.Counter(a) == collections.Counter(b)
