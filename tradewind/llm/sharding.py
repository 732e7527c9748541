"""Shards of bounded size by extendible hashing, with Spark functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import scratch_path

STEP = 16  # hash bits that one pass over the sizes looks at
SALTS = 1024


def assign_shards(
    docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard``, ``depth`` and ``shard_bytes`` of every row.

    Rows are hashed by id and text.  A shard is named by the leading hash bits
    that its rows share, and only a shard over ``max_bytes`` is split on one
    more bit, so the names form the directory of an extendible hash table and
    ``depth`` is a shard's own number of bits.  The single shard of a small
    table is named ``''``.  Rows with the same id and text have one hash, so
    where they alone are over the limit they are dealt out by count, as
    ``<bits>-<number>``.  A single document over the limit is a shard of its
    own.  Null texts have 0 bytes; null ids are hashed like any other.
    """
    spark = docs.sparkSession
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    keys = docs.select(
        F.col(id_col).alias("doc_id"), size.alias("n_bytes"), F.xxhash64(id_col, text_col).alias("h")
    )
    path = scratch_path(spark, "shard-keys")
    keys.write.parquet(path)
    left = spark.read.parquet(path).withColumn("bits", F.lpad(F.bin("h"), 64, "0"))

    done = []
    for start in range(0, 64, STEP):
        leaves = _split(left, start, max_bytes)
        leaf_path = scratch_path(spark, "shard-directory")
        leaves.write.parquet(leaf_path)
        leaves = spark.read.parquet(leaf_path)
        cell = F.substring("bits", 1, start + STEP)
        rows = left.withColumn("cell", cell).join(leaves, "cell")
        done.append(rows.where("depth is not null").select(*_RESULT))
        left = rows.where("depth is null").select("doc_id", "n_bytes", "h", "bits")
        if leaves.where("depth is null").isEmpty():
            break
    else:
        done.append(_deal_copies(left, max_bytes))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


_RESULT = ("doc_id", "n_bytes", "shard", "depth", "shard_bytes")


def _split(rows: DataFrame, start: int, max_bytes: int) -> DataFrame:
    """The shard of each ``cell`` (``start + STEP`` leading bits), null if still too large.

    A cell's shard is its shortest prefix whose rows fit the limit.  Sizes are
    summed by cell first, so what is expanded to all prefixes is at most
    ``2**STEP`` cells under each shard that is still too large.
    """
    cells = rows.groupBy(F.substring("bits", 1, start + STEP).alias("cell")).agg(
        F.sum("n_bytes").alias("cell_bytes"), F.count(F.lit(1)).alias("cell_rows")
    )
    # The prefix of `start` bits is known to be too large after the first pass.
    least = start + 1 if start else 0
    prefixes = cells.select(
        "*", F.explode(F.sequence(F.lit(least), F.lit(start + STEP))).alias("depth")
    ).withColumn("shard", F.expr("substring(cell, 1, depth)"))
    fitting = (
        prefixes.groupBy("shard")
        .agg(F.sum("cell_bytes").alias("shard_bytes"), F.sum("cell_rows").alias("shard_rows"))
        .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1))
    )
    best = (
        prefixes.join(fitting, "shard")
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "shard", "shard_bytes")).alias("leaf"))
    )
    return cells.join(best, "cell", "left").select("cell", "leaf.*")


def _deal_copies(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Numbers rows with one hash without gathering them, and cuts the numbers into shards."""
    salted = rows.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    counts = salted.groupBy("h", "salt").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("h").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("h", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("h", "salt").orderBy("doc_id")
    fits = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1))))
    numbered = salted.withColumn("at", F.row_number().over(within) - 1).join(counts, ["h", "salt"])
    dealt = numbered.withColumn(
        "shard", F.concat_ws("-", "bits", F.floor((F.col("at") + F.col("base")) / fits))
    )
    sizes = dealt.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return dealt.join(sizes, "shard").withColumn("depth", F.lit(64)).select(*_RESULT)
