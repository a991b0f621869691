"""Comparison helpers: run DuckDB over the stored tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEED_TABLES = ["business", "reviewer", "review", "tip", "checkin", "feed_line", "search_request"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v, places: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v, places))
    if isinstance(v, Decimal):
        return (3, round(float(v), places))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, dict):
        return (5, tuple(_norm(x, places) for x in v.values()))
    if hasattr(v, "asDict"):
        return (5, tuple(_norm(x, places) for x in v))
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x, places) for x in v))
    return (7, str(v))


def normalise(rows, places: int = 6) -> list:
    return sorted(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_result, places: int = 6) -> None:
    cols, drows = duck_result
    assert spark_df.columns == cols, (spark_df.columns, cols)
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(srows, places), normalise(drows, places)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
