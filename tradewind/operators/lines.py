"""Operators on landed lines ``(source_file, line_no, landed_at, value)``.

Rows equal in ``(source_file, line_no)`` are copies of one delivered line, so
line-level operators first keep one row per line key.  Equal text on
different lines stays: those are distinct transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.fields import field_count, line_fields, split_fields
from tradewind.functions.weight import is_bad_weight, weight
from tradewind.schema import (
    COMMODITY_POS,
    COUNTRY_POS,
    FIELD_NAMES,
    FIELD_SEPARATOR,
    LINE_KEY,
    N_FIELDS,
    WEIGHT_POS,
    YEAR_POS,
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``.

    Copies of a line are equal in every column, so dropping whole-row
    duplicates keeps exactly one row per line key.  That plans as a hash
    aggregate on all columns with a partial (map-side) step, and the shuffle
    on the full line key spreads even a huge file over many tasks.
    """
    return lines.distinct()


def split_lines(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Adds ``fields``, the line's fields (see :func:`split_fields`)."""
    return lines.withColumn("fields", split_fields("value", sep))


def keep_well_formed(df: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Keeps rows whose ``fields`` has exactly ``n_fields`` entries."""
    return df.where(field_count("fields") == n_fields)


def drop_header_lines(lines: DataFrame, header_line: str) -> DataFrame:
    """Drops lines whose text equals ``header_line`` byte for byte."""
    return lines.where(F.col("value") != F.lit(header_line))


def project_fields(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Replaces ``fields`` by the ten named string fields.

    ``keep`` lists the other columns to carry (default: all but ``value``).
    Unused fields are pruned by Catalyst when the caller selects fewer.
    """
    carried = keep if keep is not None else [
        c for c in df.columns if c not in ("fields", "value")
    ]
    named = [line_fields("fields", i).alias(name) for i, name in enumerate(FIELD_NAMES)]
    return df.select(*carried, *named)


def field_count_profile(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """``(n_fields, lines)``: how many distinct lines split into each count.

    The count is taken before deduplication (copies are identical), so the
    shuffle that removes copies carries the line key and a number, not text.
    """
    counted = lines.select(
        *LINE_KEY, field_count(split_fields("value", sep)).alias("n_fields")
    ).distinct()
    return counted.groupBy("n_fields").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, deliveries)`` for lines delivered two or more times."""
    return (
        lines.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") >= 2)
    )


def parse_lines(
    lines: DataFrame,
    on_bad: str = "error",
    keep: list[str] | None = None,
    sep: str = FIELD_SEPARATOR,
) -> DataFrame:
    """Well-formed lines as typed rows: ``keep...``, the ten fields, ``weight``.

    ``weight`` follows the weight rule; with ``on_bad="error"`` a bad weight on
    a kept line fails the query.  ``weight_kg`` keeps the raw text.
    """
    parsed = project_fields(keep_well_formed(split_lines(lines, sep)), keep=keep)
    return parsed.withColumn("weight", weight("weight_kg", on_bad))


def lines_as_trades(
    lines: DataFrame, on_bad: str = "error", sep: str = FIELD_SEPARATOR
) -> DataFrame:
    """``(country, year, commodity, weight)`` of the well-formed lines.

    Reads only the four report fields; the weight is converted lazily, so a
    count report that never selects it never validates it.
    """
    split = keep_well_formed(split_lines(lines.select("value"), sep))
    return split.select(
        line_fields("fields", COUNTRY_POS).alias("country"),
        line_fields("fields", YEAR_POS).alias("year"),
        line_fields("fields", COMMODITY_POS).alias("commodity"),
        weight(line_fields("fields", WEIGHT_POS), on_bad).alias("weight"),
    )


def classify_lines(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """Adds ``fields`` and ``reason``: NULL when the line loads, else
    ``'field_count'`` (not ten fields) or ``'bad_weight'`` (ten fields and a
    weight that is neither blank nor an integer)."""
    split = split_lines(lines, sep)
    raw_weight = line_fields("fields", WEIGHT_POS)
    return split.withColumn(
        "reason",
        F.when(field_count("fields") != N_FIELDS, F.lit("field_count")).when(
            is_bad_weight(raw_weight), F.lit("bad_weight")
        ),
    )


def rejected_lines_by_file(lines: DataFrame, sep: str = FIELD_SEPARATOR) -> DataFrame:
    """``(source_file, lines, loaded, bad_field_count, bad_weight, deliveries)``.

    Each delivered row is classified first (copies are identical, so they agree),
    then two aggregations: per line (a fine-grained key, so a huge file is
    spread over many tasks, and only the key and reason are shuffled), then
    per file with map-side partial sums.
    """
    classified = classify_lines(lines.select(*LINE_KEY, "value"), sep)
    per_line = classified.groupBy(*LINE_KEY, "reason").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    reason = F.col("reason")
    return per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("loaded"),
        F.count(F.when(reason == "field_count", 1)).alias("bad_field_count"),
        F.count(F.when(reason == "bad_weight", 1)).alias("bad_weight"),
        F.sum("deliveries").alias("deliveries"),
    )
