"""Analyses of staged trade records beyond the reports: values, shares and prices.

Every function takes the staged records and returns a lazy DataFrame.  Values
and weights follow the weight rule (blank and bad ones are skipped), keys are
exact strings, and a NULL key belongs to the ``''`` group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.weight import lenient_weight
from tradewind.schema import ALL_COMMODITIES_CODE


def _key(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def _single_commodities(records: DataFrame) -> DataFrame:
    """Without the records that stand for all commodities together."""
    return records.where(~F.col("comm_code").eqNullSafe(F.lit(ALL_COMMODITIES_CODE)))


def country_trade_profile(records: DataFrame) -> DataFrame:
    """``(country, year, exports_usd, imports_usd, balance_usd, top_export, top_export_share)``.

    ``top_export`` is the commodity with the largest positive export value (ties
    to the smallest text, ``''`` if there is none) and its share is that of
    ``exports_usd``, NULL where either is not positive.  Re-exports and
    re-imports add to neither side.
    """
    value = lenient_weight("trade_usd")
    by_commodity = (
        _single_commodities(records)
        .groupBy(_key("country"), _key("year"), _key("commodity"))
        .agg(
            F.sum(F.when(F.col("flow") == "Export", value)).alias("exported"),
            F.sum(F.when(F.col("flow") == "Import", value)).alias("imported"),
        )
    )
    # The smallest of (-value, commodity) is the largest value, ties by text.
    ranked = F.when(F.col("exported") > 0, F.struct((-F.col("exported")).alias("less"), "commodity"))
    profile = by_commodity.groupBy("country", "year").agg(
        F.coalesce(F.sum("exported"), F.lit(0)).alias("exports_usd"),
        F.coalesce(F.sum("imported"), F.lit(0)).alias("imports_usd"),
        F.min(ranked).alias("top"),
    )
    return profile.select(
        "country",
        "year",
        "exports_usd",
        "imports_usd",
        (F.col("exports_usd") - F.col("imports_usd")).alias("balance_usd"),
        F.coalesce("top.commodity", F.lit("")).alias("top_export"),
        F.when(F.col("exports_usd") > 0, -F.col("top.less") / F.col("exports_usd")).alias("top_export_share"),
    )


def comparative_advantage(records: DataFrame) -> DataFrame:
    """``(country, year, comm_code, export_usd, advantage)`` of everything exported.

    ``advantage`` compares the code's share of the country's exports in a year
    with its share of all countries' exports: above 1, the country specialises
    in it.  Only positive values count.  The shares' totals are summed from the
    first aggregate, not from the records.
    """
    exports = (
        _single_commodities(records)
        .where(F.col("flow") == "Export")
        .select(_key("country"), _key("year"), _key("comm_code"), lenient_weight("trade_usd").alias("usd"))
        .where("usd > 0")
        .groupBy("country", "year", "comm_code")
        .agg(F.sum("usd").alias("export_usd"))
    )

    def total(of: DataFrame, value: str, name: str, *keys: str) -> DataFrame:
        # Decimals, as a year's sum over all countries may not fit in 64 bits.
        return of.groupBy(*keys).agg(F.sum(F.col(value).cast("decimal(38,0)")).alias(name))

    of_country = total(exports, "export_usd", "country_usd", "country", "year")
    of_code = total(exports, "export_usd", "code_usd", "year", "comm_code")
    of_year = total(of_country, "country_usd", "year_usd", "year")
    share = F.col("export_usd") / F.col("country_usd").cast("double")
    usual_share = F.col("code_usd").cast("double") / F.col("year_usd").cast("double")
    return (
        exports.join(of_country, ["country", "year"])
        .join(of_code.join(of_year, "year"), ["year", "comm_code"])
        .select("country", "year", "comm_code", "export_usd", (share / usual_share).alias("advantage"))
    )


def estimate_missing_weights(records: DataFrame) -> DataFrame:
    """``(record_id, comm_code, usd_per_kg, est_weight)`` of records without a usable weight.

    A code's price is its total value by its total weight over the records that
    have both above 0.  The estimate is NULL where the code has no price or the
    record no positive value.  Zero and negative weights count as reported.
    """
    typed = records.select(
        "record_id",
        _key("comm_code"),
        lenient_weight("trade_usd").alias("usd"),
        lenient_weight("weight_kg").alias("weight"),
    )
    prices = (
        typed.where("usd > 0 and weight > 0")
        .groupBy("comm_code")
        .agg((F.sum("usd") / F.sum("weight")).alias("usd_per_kg"))
    )
    estimate = F.when(F.col("usd") > 0, F.col("usd") / F.col("usd_per_kg"))
    return (
        typed.where("weight is null")
        .join(prices, "comm_code", "left")
        .select("record_id", "comm_code", "usd_per_kg", estimate.alias("est_weight"))
    )
