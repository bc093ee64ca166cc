"""Run reference SQL with DuckDB and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import zip_longest
from decimal import Decimal

import duckdb

TABLES = (
    "accounts",
    "post_messages",
    "archived_posts",
    "source_posts",
    "profile_scrapes",
    "feed_items",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table as a view named after it."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return _norm(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in records]


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall(), digits)


def differences(left: list[tuple], right: list[tuple], ordered: bool = False) -> tuple[list, list]:
    """Rows only in ``left`` and rows only in ``right`` (as multisets)."""
    if ordered:
        apart = [pair for pair in zip_longest(left, right) if pair[0] != pair[1]]
        return [a for a, _ in apart], [b for _, b in apart]
    a, b = Counter(left), Counter(right)
    return list((a - b).elements()), list((b - a).elements())
