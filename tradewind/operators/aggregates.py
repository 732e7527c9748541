"""Grouped counts and weight sums.

Group keys are exact strings and a NULL key joins the ``''`` group, the same
group a blank text field forms.  Every aggregate here is algebraic, so Spark
aggregates each partition before the shuffle; a key holding a third of all
rows costs one partial row per partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.schema import TOTAL_WEIGHT, TRANSACTIONS


def _key(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def weight_total(weight: Column | str) -> Column:
    """Exact 64-bit sum that skips NULL; overflow raises whatever the ANSI mode.

    NULL when no value counts.  ``try_sum`` turns an overflow into NULL, which
    the non-zero count then exposes as an error.
    """
    column = F.col(weight) if isinstance(weight, str) else weight
    total = F.try_sum(column)
    return F.when(
        (F.count(column) > 0) & total.isNull(),
        F.raise_error(F.lit("64-bit overflow while summing weights")),
    ).otherwise(total)


def count_by(df: DataFrame, *keys: str, name: str = TRANSACTIONS) -> DataFrame:
    """``(keys..., transactions)``: rows per key."""
    return df.groupBy(*[_key(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def weight_by(
    df: DataFrame, *keys: str, weight: str = "weight", name: str = TOTAL_WEIGHT
) -> DataFrame:
    """``(keys..., total_weight)``: summed weight per key.

    Every key present appears; its total is NULL when none of its weights
    count (all blank, NULL or bad).
    """
    return df.groupBy(*[_key(k) for k in keys]).agg(weight_total(weight).alias(name))
