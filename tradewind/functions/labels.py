"""Text rendering of report rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a winner and its total in the per-year report.
LABEL_SEPARATOR = " : "


def winner_label(key: str, measure: str) -> Column:
    """``'<key> : <measure>'``, the measure in plain decimal."""
    return F.concat(
        F.coalesce(F.col(key), F.lit("")),
        F.lit(LABEL_SEPARATOR),
        F.col(measure).cast("string"),
    )


def report_line(key: str, value: Column | str) -> Column:
    """``'<key>\\t<value>'``; a NULL key is written as the empty string."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.concat(
        F.coalesce(F.col(key), F.lit("")),
        F.lit("\t"),
        F.coalesce(value_col.cast("string"), F.lit("")),
    )
