"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links``.

    ``links`` has two columns of one type, in any direction, repeats allowed.
    Each step hangs the larger neighbours of every node, then its smaller ones,
    on the smallest node around it, until each component is a star.  The number
    of steps grows with the logarithm of a component's size.  Every step is
    written to the shared folder, so a lost executor repeats that step only.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
    before = None
    while True:
        path = scratch_path(spark, "component-links")
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())
        if state == before:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        edges = _hang(both, both.where("v > u"))
        # Here u is always the larger end; its smaller neighbours and u itself move.
        edges = _hang(edges, edges, itself=True)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _hang(around: DataFrame, moved: DataFrame, itself: bool = False) -> DataFrame:
    """Links each ``moved.v`` (and ``u``) to the smallest node among ``u`` and its neighbours."""
    least = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    hung = moved.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if itself:
        hung = hung.union(least)
    return hung.where("u <> v").distinct()
