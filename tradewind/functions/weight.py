"""The weight rule.

A weight field is converted to a 64-bit integer like this:

* NULL or the empty string is a missing weight (NULL);
* an optional ``+`` or ``-`` followed by ASCII digits 0-9 only is that integer
  (``007`` is 7, ``+4`` is 4);
* anything else is bad: spaces, decimals (``12.5``), grouped digits
  (``1,250``), text (``n/a``), digits of other scripts, or a value beyond
  signed 64 bits.

Reports choose what a bad value does: ``on_bad="error"`` fails the query,
``on_bad="null"`` treats it as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits to the very end of the text.  ``\z`` rather
# than ``$`` so that a trailing line break never sneaks through.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

ON_BAD_MODES = ("error", "null")

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def lenient_weight(raw: Column | str) -> Column:
    """BIGINT weight; NULL when missing or bad."""
    column = _col(raw)
    return F.when(column.rlike(INTEGER_PATTERN), column.try_cast("bigint"))


def is_bad_weight(raw: Column | str) -> Column:
    """True when the text is present, not blank and not an integer by the rule."""
    column = _col(raw)
    return (
        column.isNotNull() & (column != F.lit("")) & lenient_weight(column).isNull()
    )


def strict_weight(raw: Column | str) -> Column:
    """BIGINT weight; NULL when missing; a bad value raises an error."""
    column = _col(raw)
    return F.when(
        is_bad_weight(column),
        F.raise_error(F.concat(F.lit("bad weight value: '"), column, F.lit("'"))),
    ).otherwise(lenient_weight(column))


def weight(raw: Column | str, on_bad: str = "error") -> Column:
    """The weight rule with the chosen handling of bad values."""
    if on_bad not in ON_BAD_MODES:
        raise ValueError(f"on_bad must be one of {ON_BAD_MODES}, not {on_bad!r}")
    return strict_weight(raw) if on_bad == "error" else lenient_weight(raw)


def weight_kind(raw: Column | str) -> Column:
    """Classify a weight text: null, blank, bad, zero, negative, positive or
    beyond_32_bit (an integer outside the signed 32-bit range)."""
    column = _col(raw)
    parsed = lenient_weight(column)
    return (
        F.when(column.isNull(), F.lit("null"))
        .when(column == F.lit(""), F.lit("blank"))
        .when(parsed.isNull(), F.lit("bad"))
        .when(parsed == 0, F.lit("zero"))
        .when(parsed.between(INT32_MIN, -1), F.lit("negative"))
        .when(parsed.between(1, INT32_MAX), F.lit("positive"))
        .otherwise(F.lit("beyond_32_bit"))
    )
