"""Comparison helpers for Spark results against DuckDB or hand-built rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    return value


def spark_rows(df: DataFrame, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(float(v) if hasattr(v, "as_tuple") else v, digits) for v in row)
                   for row in con.execute(sql).fetchall())


def assert_same_rows(df: DataFrame, con, sql: str, digits: int = 9) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
