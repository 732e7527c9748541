"""Helpers for comparing query results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in row) for row in rows]


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.sql(sql)
    columns = list(result.columns)
    return columns, [tuple(_norm(v) for v in row) for row in result.fetchall()]


def register_views(con, folder: str, names) -> None:
    for name in names:
        con.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )


def compare(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
            ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    if a_cols != e_cols:
        return f"columns differ: {a_cols} vs {e_cols}"
    if ordered:
        if a_rows != e_rows:
            for i, (x, y) in enumerate(zip(a_rows, e_rows)):
                if x != y:
                    return f"row {i} differs: {x} vs {y}"
            return f"row counts differ: {len(a_rows)} vs {len(e_rows)}"
        return None
    a_count, e_count = Counter(a_rows), Counter(e_rows)
    if a_count != e_count:
        extra = list((a_count - e_count).elements())[:3]
        missing = list((e_count - a_count).elements())[:3]
        return f"{len(a_rows)} vs {len(e_rows)} rows; extra {extra}; missing {missing}"
    return None
