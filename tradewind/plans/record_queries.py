"""Reports over a folder's staged ``trade_records`` table.

Every function takes ``(spark, folder)``, reads ``<folder>/trade_records.parquet``
and returns a lazy DataFrame.  Weight reports skip bad weights here
(``on_bad='null'``); the reports themselves default to failing on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.functions.weight import lenient_weight, strict_weight
from tradewind.operators import filters
from tradewind.plans import price_checks, reports, trade_analysis
from tradewind.plans.trades import records_as_trades
from tradewind.sources.tables import read_table

# Parameters for the folder-level reports: the report defaults.
COUNTRY = "Brazil"
YEAR = "2016"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The staged records of ``folder``."""
    return read_table(spark, folder, "trade_records")


def trades(spark: SparkSession, folder: str, on_bad: str = "null") -> DataFrame:
    """The staged records as ``(country, year, commodity, weight)``."""
    return records_as_trades(records(spark, folder), on_bad=on_bad)


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the default country, matched byte for byte."""
    return filters.for_country(records(spark, folder), COUNTRY)


def filter_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the default year, matched as text."""
    return filters.for_year(records(spark, folder), YEAR)


def filter_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the default country and year."""
    return filters.for_country_year(records(spark, folder), COUNTRY, YEAR)


def top_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country with the most records."""
    return reports.top_country(trades(spark, folder))


def top_commodity_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded commodity of the default country."""
    return reports.top_commodity_in_country(trades(spark, folder), COUNTRY)


def transactions_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records per year, in byte order of the year."""
    return reports.transactions_per_year(trades(spark, folder))


def top_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded commodity overall."""
    return reports.top_commodity(trades(spark, folder))


def top_commodity_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded commodity of the default year."""
    return reports.top_commodity_in_year(trades(spark, folder), YEAR)


def top_commodity_in_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded commodity of the default country and year."""
    return reports.top_commodity_in_country_year(trades(spark, folder), COUNTRY, YEAR)


def heaviest_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """The commodity with the largest total weight (bad weights skipped)."""
    return reports.heaviest_commodity(trades(spark, folder))


def heaviest_commodity_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's heaviest commodity (bad weights skipped)."""
    return reports.heaviest_commodity_per_year(trades(spark, folder))


def heaviest_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country with the largest total weight (bad weights skipped)."""
    return reports.heaviest_country(trades(spark, folder))


def heaviest_commodity_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's heaviest commodity."""
    return reports.heaviest_commodity_per_country(trades(spark, folder))


def heaviest_commodity_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each country and year's heaviest commodity."""
    return reports.heaviest_commodity_per_country_year(trades(spark, folder))


def top_commodity_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's most traded commodity."""
    return reports.top_commodity_per_country(trades(spark, folder))


def top_commodity_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's most traded commodity."""
    return reports.top_commodity_per_year(trades(spark, folder))


def top_commodity_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each country and year's most traded commodity."""
    return reports.top_commodity_per_country_year(trades(spark, folder))


def transactions_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Records per country."""
    return reports.transactions_by_country(trades(spark, folder))


def transactions_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Records per commodity description."""
    return reports.transactions_by_commodity(trades(spark, folder))


def transactions_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records per country and year."""
    return reports.transactions_per_country_year(trades(spark, folder))


def commodity_counts_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Records per commodity, in byte order of the commodity."""
    return reports.commodity_counts_sorted(trades(spark, folder))


def total_weight_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Summed weight per commodity (NULL when none counts)."""
    return reports.total_weight_by_commodity(trades(spark, folder))


def total_weight_by_year_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Summed weight per year and commodity."""
    return reports.total_weight_by_year_commodity(trades(spark, folder))


def total_weight_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Summed weight per country and year."""
    return reports.total_weight_per_country_year(trades(spark, folder))


def label_year_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's heaviest commodity as ``'commodity : total'`` text."""
    return reports.label_year_winners(trades(spark, folder))


def weight_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records per kind of weight text (null, blank, bad, zero, ...)."""
    return reports.weight_quality_profile(records(spark, folder))


def country_trade_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exports, imports, balance and best export of every country and year."""
    return trade_analysis.country_trade_profile(records(spark, folder))


def comparative_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """How far every country specialises in exporting every commodity code, per year."""
    return trade_analysis.comparative_advantage(records(spark, folder))


def estimate_missing_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights estimated from values, for records without a usable one."""
    return trade_analysis.estimate_missing_weights(records(spark, folder))


def flag_outlying_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Records priced far outside what their commodity code usually costs."""
    return price_checks.flag_outlying_prices(records(spark, folder))


def commodity_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """The usual range of prices of every commodity code, estimated."""
    return price_checks.commodity_price_quantiles(records(spark, folder))


def cast_weight_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's weight as BIGINT; blank and bad values NULL."""
    return records(spark, folder).select("record_id", lenient_weight("weight_kg").alias("weight"))


def cast_weight_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's weight as BIGINT; fails on any bad value."""
    return records(spark, folder).select("record_id", strict_weight("weight_kg").alias("weight"))
