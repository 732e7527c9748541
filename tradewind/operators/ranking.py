"""Winners: the key with the largest positive measure, overall or per group.

Ties go to the smallest key in UTF-8 byte order (Spark's default collation).
A measure that is zero, negative or NULL never wins; when nothing is positive
the winner is ``('', 0)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Exactly one row ``(key, measure)``; ``('', 0)`` when nothing is positive.

    Planned as a per-partition top-1 followed by a one-row merge
    (``TakeOrderedAndProject``): no full sort and no shuffle of the input.
    """
    spark = df.sparkSession
    measure_type = df.schema[measure].dataType
    seed = spark.range(0, 1, 1, 1).select(
        F.lit("").alias(key), F.lit(0).cast(measure_type).alias(measure)
    )
    candidates = df.where(F.col(measure) > 0).select(key, measure)
    return (
        candidates.unionByName(seed)
        .orderBy(F.col(measure).desc(), F.col(key).asc())
        .limit(1)
    )


def top_one_per_group(
    df: DataFrame, groups: Sequence[str] | str, key: str, measure: str
) -> DataFrame:
    """One row per group: ``(groups..., key, measure)``.

    The group's key with the largest positive measure, or ``('', 0)`` when the
    group has none.  ``row_number() == 1`` lets Spark add a partial
    ``WindowGroupLimit`` before the shuffle, so each partition ships at most
    one row per group.
    """
    group_cols = [groups] if isinstance(groups, str) else list(groups)
    order = Window.partitionBy(*group_cols).orderBy(
        F.col(measure).desc_nulls_last(), F.col(key).asc()
    )
    positive = F.col(measure) > 0
    measure_type = df.schema[measure].dataType
    return (
        df.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(
            *group_cols,
            F.when(positive, F.col(key)).otherwise(F.lit("")).alias(key),
            F.when(positive, F.col(measure))
            .otherwise(F.lit(0).cast(measure_type))
            .alias(measure),
        )
    )


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending UTF-8 byte order of ``key``."""
    return df.orderBy(F.col(key).asc())
