"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from enginewatch.plans import oracle

TABLES = ("broker_messages", "feed_lines", "raw_history", "window_history", "key_pairs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("o", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _sort_key(row):
    def one(x):
        if x[0] in ("f", "i") and not isinstance(x[1], str):
            return ("n", f"{float(x[1]):.6e}")
        return (x[0], repr(x[1]))
    return tuple(one(x) for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] in ("f", "i") and b[0] in ("f", "i") and not isinstance(a[1], str) and not isinstance(b[1], str):
        x, y = float(a[1]), float(b[1])
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    out = con.sql(f"SELECT {cols} FROM ({sql})").fetchall()
    del rel
    return [tuple(_norm(v) for v in r) for r in out]


def assert_same(spark_df, con, name: str, key: list[str] | None = None, rel: float = 1e-9) -> int:
    """Compare all columns; rows are matched after sorting on exact columns."""
    columns = spark_df.columns
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, oracle.statement(name), columns)
    assert len(got) == len(want), f"{name}: {len(got)} rows, oracle has {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, rel), f"{name}: column {c} differs: {a} vs {b}\nrow {g}\noracle {w}"
    return len(got)
