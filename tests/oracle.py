"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "ride_messages", "trip_pages",
    "product_feeds", "trip_csv_lines", "kb_documents", "kb_chunks", "kb_questions", "kb_judgements", "ride_arrivals",
]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    expected = [tuple(norm(x) for x in r) for r in duck_rows(folder, sql)]
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
