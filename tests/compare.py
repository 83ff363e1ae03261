"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("listing_rows", "business_rows", "catalog_pages", "search_scope", "search_requests")


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    return v


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a: tuple, b: tuple, tolerance: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tolerance * max(1.0, abs(x)):
                return False
        elif x != y:
            return False
    return True


def _pair_off(missing: Counter, extra: Counter, tolerance: float) -> None:
    """Match rows that differ only by float rounding at the last kept digit."""
    for row in list(missing.elements()):
        for other in list(extra):
            if extra[other] and _close(row, other, tolerance):
                missing[row] -= 1
                extra[other] -= 1
                break
    missing += Counter()
    extra += Counter()


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6, tolerance: float = 1e-6) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = as_multiset([tuple(r) for r in spark_df.collect()], digits)
    want = as_multiset(expected, digits)
    missing = want - got
    extra = got - want
    if missing and extra and sum(missing.values()) <= 1000:
        _pair_off(missing, extra, tolerance)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
