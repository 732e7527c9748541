"""A yearly price index of each country's exports and imports, from clean trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.schema import ALL_COMMODITIES_CODE


def trade_price_index(trades: DataFrame) -> DataFrame:
    """``(country, flow, year, codes, value_ratio, price_ratio, volume_ratio, price_index)``.

    Each year is compared with the calendar year before it, over the codes that
    the country traded in both.  ``price_ratio`` is the mean (as a root of the
    product) of what the old and the new year's amounts would have grown in
    price.  The growth in value that it doesn't explain is volume.
    ``price_index`` chains the price ratios of successive years, from 100 in the
    year before the first.
    """
    code = F.coalesce("comm_code", F.lit(""))
    used = (
        F.col("flow").isin("Export", "Import") & F.col("year").rlike(r"\A[0-9]{4}\z")
        & (F.col("trade_usd") > 0) & (F.col("weight") > 0) & (code != ALL_COMMODITIES_CODE)
    )
    keys = ["country", "flow", "comm_code"]
    sums = (
        trades.where(used)
        .groupBy("country", "flow", code.alias("comm_code"), F.col("year").cast("int").alias("year"))
        .agg(F.sum("trade_usd").cast("double").alias("v1"), F.sum("weight").cast("double").alias("w1"))
    )
    before = sums.select(*keys, (F.col("year") + 1).alias("year"), F.col("v1").alias("v0"), F.col("w1").alias("w0"))
    ratios = (
        sums.join(before, [*keys, "year"])
        .groupBy("country", "flow", "year")
        .agg(
            F.count(F.lit(1)).alias("codes"),
            (F.sum("v1") / F.sum("v0")).alias("value_ratio"),
            F.sqrt(F.sum(F.expr("v1 / w1 * w0")) / F.sum("v0") * (F.sum("v1") / F.sum(F.expr("v0 / w0 * w1")))).alias("price_ratio"),
        )
    )
    order = Window.partitionBy("country", "flow").orderBy("year")
    run = Window.partitionBy("country", "flow", "run").orderBy("year")
    return ratios.withColumn("run", F.col("year") - F.row_number().over(order)).select(
        "country",
        "flow",
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        "codes",
        "value_ratio",
        "price_ratio",
        (F.col("value_ratio") / F.col("price_ratio")).alias("volume_ratio"),
        (100 * F.product("price_ratio").over(run)).alias("price_index"),
    )
