"""Which countries specialise in exporting which commodity codes, and what follows from it.

A country and a code are linked if the code's share of the country's exports is
at least its share of all exports.  All functions but the first take these links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.schema import ALL_COMMODITIES_CODE
from tradewind.session import scratch_path

#: Codes whose countries one task compares with those of as many others.
BLOCK_CODES = 2000


def export_links(trades: DataFrame) -> DataFrame:
    """``(country, comm_code)`` of every link in clean trades, all years together.

    Shares are compared as whole products, so a share that is exactly equal
    counts.  Trades without a named country or code are left out.
    """
    named = [F.trim(F.col(x)) != "" for x in ("country", "comm_code")]
    exports = (
        trades.where((F.col("flow") == "Export") & (F.col("trade_usd") > 0) & (F.col("comm_code") != ALL_COMMODITIES_CODE))
        .where(named[0] & named[1])
        .groupBy("country", "comm_code")
        .agg(F.sum(F.col("trade_usd").cast("decimal(19,0)")).cast("decimal(19,0)").alias("usd"))
    )
    total = exports.agg(F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(19,0)")).first()[0]
    of_country = exports.groupBy("country").agg(F.sum("usd").cast("decimal(19,0)").alias("country_usd"))
    of_code = exports.groupBy("comm_code").agg(F.sum("usd").cast("decimal(19,0)").alias("code_usd"))
    at_least = F.col("usd") * F.lit(total).cast("decimal(19,0)") >= F.col("country_usd") * F.col("code_usd")
    return exports.join(of_country, "country").join(of_code, "comm_code").where(at_least).select("country", "comm_code")


def trade_complexity(links: DataFrame, rounds: int = 20) -> DataFrame:
    """``(kind, name, links, score)``: the fitness of countries and the complexity of codes.

    All start at 1.  In each round a country's score becomes the sum of its
    codes' scores, and a code's becomes 1 / the sum of 1 / score over its
    countries, so a code that weak countries export too scores little.  Each
    kind is then divided by its mean.  Every round is written to the shared
    folder, so plans stay short and a lost executor repeats one round.
    """
    spark = links.sparkSession
    ends_path = scratch_path(spark, "export-links")
    country, code = F.struct(F.lit("country").alias("kind"), F.col("country").alias("name")), F.struct(
        F.lit("code").alias("kind"), F.col("comm_code").alias("name")
    )
    links.select(F.explode(F.array(F.struct(country.alias("of"), code.alias("by")), F.struct(code.alias("of"), country.alias("by")))).alias("x")).select(
        "x.of", "x.by"
    ).write.parquet(ends_path)
    ends = spark.read.parquet(ends_path)
    scores = ends.groupBy("of").agg(F.count(F.lit(1)).alias("links"), F.lit(1.0).alias("score"))
    for _ in range(rounds):
        by = scores.select(F.col("of").alias("by"), "score")
        weak = F.col("of.kind") == "code"
        part = F.when(weak, 1 / F.col("score")).otherwise(F.col("score"))
        added = ends.join(by, "by").groupBy("of").agg(F.count(F.lit(1)).alias("links"), F.sum(part).alias("sum"))
        path = scratch_path(spark, "complexity-round")
        added.select("of", "links", F.when(weak, 1 / F.col("sum")).otherwise(F.col("sum")).alias("score")).write.parquet(path)
        found = spark.read.parquet(path)
        means = {r.kind: r.mean for r in found.groupBy("of.kind").agg(F.avg("score").alias("mean")).collect()}
        mean = F.when(weak, F.lit(means.get("code", 1.0))).otherwise(F.lit(means.get("country", 1.0)))
        scores = found.select("of", "links", (F.col("score") / mean).alias("score"))
    return scores.select("of.kind", "of.name", "links", "score")


def related_exports(links: DataFrame, most: int = 5, block_codes: int = BLOCK_CODES) -> DataFrame:
    """``(comm_code, rank, related_code, shared, proximity)``: codes that the same countries export.

    ``shared`` countries are linked to both codes, and ``proximity`` is their
    number by that of the code with more.  The ``most`` nearest count, ties by
    ``shared`` and then by code.  Codes are compared in blocks: each task gets
    two of them, multiplies their tables of countries and keeps the nearest, so
    pairs of codes are never rows.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "code-exporters")
    links.groupBy("comm_code").agg(F.collect_set("country").alias("countries")).write.parquet(path)
    codes = spark.read.parquet(path)
    n_blocks = max(1, -(-codes.count() // block_codes))
    block = F.pmod(F.xxhash64("comm_code"), F.lit(n_blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    mine = codes.select(block.alias("a"), others.alias("b"), F.lit(True).alias("mine"), "comm_code", "countries")
    theirs = codes.select(others.alias("a"), block.alias("b"), F.lit(False).alias("mine"), "comm_code", "countries")

    def compare(table: pa.Table) -> pa.Table:
        names, numbers, held = table["comm_code"].to_pylist(), {}, table["countries"].to_pylist()
        for country in (x for row in held for x in row):
            numbers.setdefault(country, len(numbers))
        linked = np.zeros((len(names), len(numbers)), np.float32)
        for row, countries in enumerate(held):
            linked[row, [numbers[x] for x in countries]] = 1
        is_mine = table["mine"].to_numpy()
        rows, columns = np.flatnonzero(is_mine), np.flatnonzero(~is_mine)
        columns = columns[np.argsort(np.array([names[i].encode() for i in columns], object), kind="stable")]
        sizes = linked.sum(1)
        found = []
        for row in rows:
            shared = linked[columns] @ linked[row]
            near = shared / np.maximum(sizes[row], sizes[columns]).astype(float)
            best = [i for i in np.lexsort((np.arange(len(columns)), -shared, -near))[: most + 1] if shared[i]]
            found += [
                (names[row], names[columns[i]], int(shared[i]), int(shared[i]) / float(max(sizes[row], sizes[columns[i]])))
                for i in best
                if names[columns[i]] != names[row]
            ]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.float64())
        values = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(list(x), k) for x, k in zip(values, kinds, strict=True)], names=["comm_code", "related_code", "shared", "proximity"])

    near = mine.union(theirs).groupBy("a", "b").applyInArrow(
        compare, "comm_code string, related_code string, shared long, proximity double"
    )
    order = Window.partitionBy("comm_code").orderBy(F.desc("proximity"), F.desc("shared"), "related_code")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "comm_code", "rank", "related_code", "shared", "proximity"
    )
