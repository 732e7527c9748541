"""Bounded-memory estimates: heavy hitters and distinct counts.

Both run as ordinary Spark aggregates whose buffers have a fixed size, so each
task and the final merge hold a bounded sketch however many rows or keys
arrive, and a hot key costs nothing extra.

* Heavy hitters use Spark's ``approx_top_k`` (a frequent-items sketch).  With
  ``max_items_tracked`` items the count error is at most a few multiples of
  ``N / max_items_tracked`` for ``N`` rows.  The sketches of all input
  partitions are merged in ``MERGE_GROUPS`` groups first, so the last task
  merges a fixed number of them.
* Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``),
  whose relative standard error is about ``1.04 / sqrt(2^lg_config_k)``
  (0.8% at the default 14) and which stays compact for small groups.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items tracked by the frequent-items sketch: error about 3.5 N / 2^17.
DEFAULT_ITEMS_TRACKED = 100_000


#: How many groups of input partitions merge their sketches before the last merge.
MERGE_GROUPS = 256


def _key(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.coalesce(F.col(key), F.lit("")).alias(key))


def _most_frequent(keyed: DataFrame, key: str, k: int, max_items_tracked: int) -> DataFrame:
    """One row, or none for no input: ``top``, the ``k`` most frequent keys with counts, and all rows, ``_n``."""
    group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")
    merged = keyed.select(key, group).groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(`{key}`, {int(max_items_tracked)})").alias("sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    # Grouped by a constant, as there is no sketch of nothing.
    return merged.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {int(max_items_tracked)})").alias("sketch"),
        F.sum("_n").alias("_n"),
    ).select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"), "_n")


def heavy_hitters(
    df: DataFrame,
    key: str,
    min_share: float = 0.01,
    guard_share: float = 0.009,
    max_items_tracked: int = DEFAULT_ITEMS_TRACKED,
    name: str = "est_transactions",
) -> DataFrame:
    """``(key, est)`` for every key holding at least ``min_share`` of the rows.

    One pass.  A key is listed when its estimate reaches the midpoint between
    ``guard_share`` and ``min_share``; with the sketch error far below half the
    gap, keys at or above ``min_share`` always appear and keys below
    ``guard_share`` never do.
    """
    threshold = (min_share + guard_share) / 2.0
    k = int(math.floor(1.0 / threshold)) + 1
    sketch = _most_frequent(_key(df, key), key, k, max_items_tracked)
    items = sketch.select("_n", F.explode("top").alias("_t")).select(
        F.col("_t.item").alias(key),
        F.col("_t.count").cast("double").alias(name),
        F.col("_n"),
    )
    return items.where(F.col(name) >= F.lit(threshold) * F.col("_n")).select(key, name)


def approx_top(
    df: DataFrame,
    key: str,
    candidates: int = 64,
    max_items_tracked: int = DEFAULT_ITEMS_TRACKED,
    name: str = "est_transactions",
) -> DataFrame:
    """One row ``(key, est)``: the most frequent key; ``('', 0)`` for no rows.

    The sketch proposes ``candidates`` keys in one bounded pass; a second pass
    counts only those keys exactly (a semi-join against the small candidate
    list), so the winner and its count are exact among them.
    """
    keyed = _key(df, key)
    proposed = _most_frequent(keyed, key, candidates, max_items_tracked).select(
        F.explode("top.item").alias(key)
    )
    counted = (
        keyed.join(F.broadcast(proposed), key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("double").alias(name))
    )
    seed = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit("").alias(key), F.lit(0.0).alias(name)
    )
    return (
        counted.unionByName(seed)
        .orderBy(F.col(name).desc(), F.col(key).asc())
        .limit(1)
    )


def approx_distinct_by(
    df: DataFrame,
    group: str,
    key: str,
    lg_config_k: int = 14,
    name: str = "est_distinct",
) -> DataFrame:
    """``(group, est)``: estimated distinct ``key`` values per group (HLL sketch).

    NULL groups and keys count as ``''``.  Each group's sketch holds at most
    ``2^lg_config_k`` registers, merged map-side before the shuffle.  The
    sketch ignores empty strings, so every key is fed with a one-character
    prefix: distinct keys stay distinct and ``''`` is counted.
    """
    fed = F.concat(F.lit("k"), F.coalesce(F.col(key), F.lit("")))
    return df.groupBy(F.coalesce(F.col(group), F.lit("")).alias(group)).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(fed, lg_config_k))
        .cast("double")
        .alias(name)
    )
