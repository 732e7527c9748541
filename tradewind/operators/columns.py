"""Table-level forms of the weight rule and the winner label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.labels import winner_label
from tradewind.functions.weight import weight


def cast_weight(
    df: DataFrame, on_bad: str = "error", raw: str = "weight_kg", name: str = "weight"
) -> DataFrame:
    """Replaces the text column ``raw`` by the BIGINT column ``name``.

    Blank and NULL become NULL; a bad value fails the query
    (``on_bad='error'``) or becomes NULL (``on_bad='null'``).  The check runs
    lazily, only for rows and queries that read the column.
    """
    columns = [
        weight(F.col(raw), on_bad).alias(name) if c == raw else F.col(c)
        for c in df.columns
    ]
    return df.select(*columns)


def label_winners(df: DataFrame, key: str = "commodity", measure: str = "total_weight") -> DataFrame:
    """Adds ``label = '<key> : <measure>'``, as the per-year report prints winners."""
    return df.withColumn("label", winner_label(key, measure))
