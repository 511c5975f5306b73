"""Helpers to compare a Spark result with rows from DuckDB or with expected rows, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from labrecon.sources.schemas import BILLING_SCHEMAS


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the ten billing tables of ``folder`` as views under their names."""
    con = duckdb.connect()
    for name in BILLING_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.0001"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def _sort_key(row):
    return tuple((v is None, round(v, 3) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    return a == b


def _close_multisets(actual: Counter, expected: Counter) -> bool:
    left = sorted(actual.elements(), key=_sort_key)
    right = sorted(expected.elements(), key=_sort_key)
    return len(left) == len(right) and all(
        len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y)) for x, y in zip(left, right))


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected or _close_multisets(actual, expected):
        return
    missing = list((expected - actual).elements())[:5]
    extra = list((actual - expected).elements())[:5]
    raise AssertionError(f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected; "
                         f"missing {missing}; unexpected {extra}")
