"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(map(repr, spark_rows)), Counter(map(repr, duck_rows))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return (f"{len(spark_rows)} spark rows vs {len(duck_rows)} duckdb rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
