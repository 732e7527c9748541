"""The ``trades`` shape every report reads: country, year, commodity, weight.

Staged records keep the weight as text; :func:`records_as_trades` converts it by
the weight rule.  Landed lines go through :func:`tradewind.operators.lines.lines_as_trades`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.weight import weight


def records_as_trades(records: DataFrame, on_bad: str = "error") -> DataFrame:
    """``(country, year, commodity, weight)`` of staged records.

    The weight expression is lazy: count reports prune it away, so a bad
    weight fails only the reports that read weights (with ``on_bad='error'``).
    """
    return records.select(
        "country",
        "year",
        "commodity",
        weight(F.col("weight_kg"), on_bad).alias("weight"),
    )
