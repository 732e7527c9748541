"""Splitting a landed line into fields.

A line's fields: drop the run of separators at its end, then split at every
separator.  Quotes are ordinary text and nothing is trimmed, so spaces, a
trailing carriage return or a byte-order mark stay inside their field.  An
empty line (or one made only of separators) has one empty field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.schema import FIELD_SEPARATOR


def split_fields(value: Column | str, sep: str = FIELD_SEPARATOR) -> Column:
    """``array<string>`` of the fields of ``value``; trailing empty fields dropped."""
    if len(sep) != 1:
        raise ValueError("the field separator must be one character")
    if isinstance(value, str):
        quoted_sep = sep.replace("\\", "\\\\").replace("'", "\\'")
        name = value.replace("`", "``")
        trimmed = F.expr(f"trim(TRAILING '{quoted_sep}' FROM `{name}`)")
    else:
        trimmed = F.rtrim(value, F.lit(sep))
    return F.split(trimmed, re.escape(sep), -1)


def field_count(fields: Column | str) -> Column:
    """Number of fields in a split line."""
    column = F.col(fields) if isinstance(fields, str) else fields
    return F.size(column)


def line_fields(fields: Column | str, position: int) -> Column:
    """Field at ``position``; NULL when the line is shorter (never raises)."""
    column = F.col(fields) if isinstance(fields, str) else fields
    return F.get(column, position)
