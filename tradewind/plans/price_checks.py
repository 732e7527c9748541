"""Prices per kilogram of commodity codes: their usual range, and records far outside it.

A record has a price if its value and its weight are both above 0.  Records that
stand for all commodities together have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.weight import lenient_weight
from tradewind.schema import ALL_COMMODITIES_CODE

#: Price classes of which 64 double the price: narrow enough that few records share one.
_CLASSES = 64


def priced_records(records: DataFrame) -> DataFrame:
    """``(record_id, comm_code, usd_per_kg)`` of every record with a price; a NULL code is ``''``."""
    usd, weight = lenient_weight("trade_usd"), lenient_weight("weight_kg")
    typed = records.select("record_id", F.coalesce("comm_code", F.lit("")).alias("comm_code"), usd.alias("usd"), weight.alias("weight"))
    counted = (F.col("comm_code") != ALL_COMMODITIES_CODE) & (F.col("usd") > 0) & (F.col("weight") > 0)
    return typed.where(counted).select("record_id", "comm_code", (F.col("usd") / F.col("weight")).alias("usd_per_kg"))


def exact_quartiles(prices: DataFrame) -> DataFrame:
    """``(comm_code, q1, q3)``: the smallest prices with a quarter and three quarters at or below them.

    Prices are counted by class first, which tells the class that holds each
    quartile.  Only the prices of those classes are then put in order, so no
    task sorts all prices of a common code.
    """
    price_class = F.floor(F.log2("usd_per_kg") * _CLASSES)
    classed = prices.select("comm_code", "usd_per_kg", price_class.alias("class"))
    counts = classed.groupBy("comm_code", "class").agg(F.count(F.lit(1)).alias("n"))
    code = Window.partitionBy("comm_code")
    upto = F.sum("n").over(code.orderBy("class"))
    quarters = F.explode(F.array(F.lit(1), F.lit(3))).alias("quarter")
    holding = (
        counts.select("comm_code", "class", "n", upto.alias("upto"), F.sum("n").over(code).alias("all"))
        .select("*", quarters)
        .where("4 * upto >= quarter * all and 4 * (upto - n) < quarter * all")
        .select("comm_code", "class", "quarter", "all", (F.col("upto") - F.col("n")).alias("below"))
    )
    near = classed.groupBy("comm_code", "class", "usd_per_kg").agg(F.count(F.lit(1)).alias("copies")).join(
        holding, ["comm_code", "class"]
    )
    rank = F.col("below") + F.sum("copies").over(Window.partitionBy("comm_code", "quarter").orderBy("usd_per_kg"))
    return (
        near.withColumn("rank", rank)
        .where("4 * rank >= quarter * all")
        .groupBy("comm_code")
        .agg(*[F.min(F.when(F.col("quarter") == x, F.col("usd_per_kg"))).alias(f"q{x}") for x in (1, 3)])
    )


def flag_outlying_prices(records: DataFrame) -> DataFrame:
    """``(record_id, comm_code, usd_per_kg, low_limit, high_limit)`` of records priced far outside their code's range.

    The limits lie one and a half times the distance between the quartiles
    beyond them, as ratios: prices of one code differ by factors, not by sums.
    """
    prices = priced_records(records)
    spread = F.col("q3") / F.col("q1")
    limits = exact_quartiles(prices).select(
        "comm_code",
        (F.col("q1") * F.pow(1 / spread, F.lit(1.5))).alias("low_limit"),
        (F.col("q3") * F.pow(spread, F.lit(1.5))).alias("high_limit"),
    )
    outside = "usd_per_kg < low_limit or usd_per_kg > high_limit"
    return prices.join(limits, "comm_code").where(outside).select(
        "record_id", "comm_code", "usd_per_kg", "low_limit", "high_limit"
    )


def commodity_price_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``(comm_code, prices, p05, p25, p50, p75, p95)``, estimated in one pass.

    Each estimate is off by at most one ``accuracy``-th of the code's prices in
    rank.  A code's sketch has a fixed size, whatever the number of its records.
    """
    shares = (0.05, 0.25, 0.5, 0.75, 0.95)
    found = priced_records(records).groupBy("comm_code").agg(
        F.count(F.lit(1)).alias("prices"), F.percentile_approx("usd_per_kg", list(shares), accuracy).alias("x")
    )
    return found.select("comm_code", "prices", *[F.col("x")[i].alias(f"p{100 * s:02.0f}") for i, s in enumerate(shares)])
