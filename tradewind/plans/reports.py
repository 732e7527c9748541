"""The trade reports, as lazy functions over a ``trades`` DataFrame.

Each report reads only the columns it needs from ``(country, year, commodity,
weight)``; ``weight`` is a BIGINT that is NULL when missing.  Keys are exact
strings and a NULL key belongs to the ``''`` group.  Winners follow
:mod:`tradewind.operators.ranking`: largest positive measure, ties to the
smallest key, ``('', 0)`` when nothing is positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.labels import winner_label
from tradewind.functions.weight import weight_kind
from tradewind.operators.aggregates import count_by, weight_by, weight_total
from tradewind.operators.filters import for_country, for_country_year, for_year
from tradewind.operators.ranking import sort_by_key, top_one, top_one_per_group
from tradewind.schema import DEFAULT_COUNTRY, DEFAULT_YEAR, TOTAL_WEIGHT, TRANSACTIONS

# ---------------------------------------------------------------- the eight reports


def top_country(trades: DataFrame) -> DataFrame:
    """``(country, transactions)``: the country with the most transactions."""
    return top_one(count_by(trades, "country"), "country", TRANSACTIONS)


def top_commodity_in_country(
    trades: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """``(commodity, transactions)``: most traded commodity of one country."""
    counts = count_by(for_country(trades, country), "commodity")
    return top_one(counts, "commodity", TRANSACTIONS)


def transactions_per_year(trades: DataFrame) -> DataFrame:
    """``(year, transactions)`` for every year, in byte order of the year."""
    return sort_by_key(count_by(trades, "year"), "year")


def top_commodity(trades: DataFrame) -> DataFrame:
    """``(commodity, transactions)``: most traded commodity overall."""
    return top_one(count_by(trades, "commodity"), "commodity", TRANSACTIONS)


def top_commodity_in_year(trades: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """``(commodity, transactions)``: most traded commodity of one year."""
    counts = count_by(for_year(trades, year), "commodity")
    return top_one(counts, "commodity", TRANSACTIONS)


def top_commodity_in_country_year(
    trades: DataFrame, country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR
) -> DataFrame:
    """``(commodity, transactions)``: most traded commodity of one country and year."""
    counts = count_by(for_country_year(trades, country, year), "commodity")
    return top_one(counts, "commodity", TRANSACTIONS)


def heaviest_commodity(trades: DataFrame) -> DataFrame:
    """``(commodity, total_weight)``: commodity with the largest summed weight."""
    return top_one(weight_by(trades, "commodity"), "commodity", TOTAL_WEIGHT)


def heaviest_commodity_per_year(trades: DataFrame) -> DataFrame:
    """``(year, commodity, total_weight)``: each year's heaviest commodity.

    Every year appears, also one whose weights are all missing: ``(year, '', 0)``.
    """
    totals = weight_by(trades, "year", "commodity")
    return top_one_per_group(totals, "year", "commodity", TOTAL_WEIGHT)


# ------------------------------------------------------- more winners and groupings


def heaviest_country(trades: DataFrame) -> DataFrame:
    """``(country, total_weight)``: country with the largest summed weight."""
    return top_one(weight_by(trades, "country"), "country", TOTAL_WEIGHT)


def heaviest_commodity_per_country(trades: DataFrame) -> DataFrame:
    """``(country, commodity, total_weight)``: each country's heaviest commodity."""
    totals = weight_by(trades, "country", "commodity")
    return top_one_per_group(totals, "country", "commodity", TOTAL_WEIGHT)


def heaviest_commodity_per_country_year(trades: DataFrame) -> DataFrame:
    """``(country, year, commodity, total_weight)`` per country and year."""
    totals = weight_by(trades, "country", "year", "commodity")
    return top_one_per_group(totals, ["country", "year"], "commodity", TOTAL_WEIGHT)


def top_commodity_per_country(trades: DataFrame) -> DataFrame:
    """``(country, commodity, transactions)``: each country's most traded commodity."""
    counts = count_by(trades, "country", "commodity")
    return top_one_per_group(counts, "country", "commodity", TRANSACTIONS)


def top_commodity_per_year(trades: DataFrame) -> DataFrame:
    """``(year, commodity, transactions)``: each year's most traded commodity."""
    counts = count_by(trades, "year", "commodity")
    return top_one_per_group(counts, "year", "commodity", TRANSACTIONS)


def top_commodity_per_country_year(trades: DataFrame) -> DataFrame:
    """``(country, year, commodity, transactions)`` per country and year."""
    counts = count_by(trades, "country", "year", "commodity")
    return top_one_per_group(counts, ["country", "year"], "commodity", TRANSACTIONS)


def transactions_by_country(trades: DataFrame) -> DataFrame:
    """``(country, transactions)`` for every country."""
    return count_by(trades, "country")


def transactions_by_commodity(trades: DataFrame) -> DataFrame:
    """``(commodity, transactions)`` for every commodity description."""
    return count_by(trades, "commodity")


def transactions_per_country_year(trades: DataFrame) -> DataFrame:
    """``(country, year, transactions)`` for every pair present."""
    return count_by(trades, "country", "year")


def commodity_counts_sorted(trades: DataFrame) -> DataFrame:
    """``(commodity, transactions)`` in byte order of the commodity text."""
    return sort_by_key(count_by(trades, "commodity"), "commodity")


def total_weight_by_commodity(trades: DataFrame) -> DataFrame:
    """``(commodity, total_weight)``; NULL when none of its weights count."""
    return weight_by(trades, "commodity")


def total_weight_by_year_commodity(trades: DataFrame) -> DataFrame:
    """``(year, commodity, total_weight)`` for every pair present."""
    return weight_by(trades, "year", "commodity")


def total_weight_per_country_year(trades: DataFrame) -> DataFrame:
    """``(country, year, total_weight)`` for every pair present."""
    return weight_by(trades, "country", "year")


def label_year_winners(trades: DataFrame) -> DataFrame:
    """``(year, label)`` with ``label = 'commodity : total'`` per year."""
    winners = heaviest_commodity_per_year(trades)
    return winners.select("year", winner_label("commodity", TOTAL_WEIGHT).alias("label"))


def weight_quality_profile(records: DataFrame, raw: str = "weight_kg") -> DataFrame:
    """``(kind, records)``: staged weight texts by kind (see ``weight_kind``)."""
    return records.groupBy(weight_kind(F.col(raw)).alias("kind")).agg(
        F.count(F.lit(1)).alias("records")
    )


# ------------------------------------------------------------- all eight at once

#: The reports with one row per year; the others have one row.
YEARLY_REPORTS = ("transactions_per_year", "heaviest_commodity_per_year")

REPORT_NAMES = [
    "top_country",
    "top_commodity_in_country",
    "transactions_per_year",
    "top_commodity",
    "top_commodity_in_year",
    "top_commodity_in_country_year",
    "heaviest_commodity",
    "heaviest_commodity_per_year",
]



def _report_rows(report: str, group: Column, key: Column, measure: Column) -> Column:
    return F.struct(
        F.lit(report).alias("report"),
        group.cast("string").alias("group"),
        key.cast("string").alias("key"),
        measure.cast("bigint").alias("measure"),
    )


def all_reports(
    trades: DataFrame, country: str = DEFAULT_COUNTRY, year: str = DEFAULT_YEAR
) -> DataFrame:
    """The eight reports in one pass, as ``(report, key, detail, value)``.

    ``key`` is the report's first column (country, commodity or year),
    ``detail`` the winning commodity of ``heaviest_commodity_per_year`` (NULL
    elsewhere) and ``value`` the measure.

    One aggregate with four grouping sets — country, year, commodity, and year
    with commodity — computes every measure, the filtered counts as
    conditional counts, so the input is scanned and shuffled once.  Its rows
    are unfolded into ``(report, group, key, measure)`` candidates and one
    ``row_number()`` window keeps each report group's winner; Spark limits
    every partition to its local winners before that shuffle, so a global
    report's single group stays small.
    """
    keys = [F.coalesce(F.col(k), F.lit("")).alias(k) for k in ("country", "year", "commodity")]
    # Filters test the raw values, so a NULL country or year never matches.
    in_country, in_year = F.col("_in_country"), F.col("_in_year")
    totals = (
        trades.select(
            *keys,
            "weight",
            (F.col("country") == F.lit(country)).alias("_in_country"),
            (F.col("year") == F.lit(year)).alias("_in_year"),
        )
        .groupingSets(
            [["country"], ["year"], ["commodity"], ["year", "commodity"]],
            "country", "year", "commodity",
        )
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(in_country, 1)).alias("n_country"),
            F.count(F.when(in_year, 1)).alias("n_year"),
            F.count(F.when(in_country & in_year, 1)).alias("n_both"),
            weight_total("weight").alias("w"),
        )
    )
    # grouping_id() bits are (country, year, commodity); a set bit means "rolled up".
    no_group = F.lit("")
    candidates = F.when(
        F.col("gid") == 3,
        F.array(_report_rows("top_country", no_group, F.col("country"), F.col("n"))),
    ).when(
        F.col("gid") == 5,
        F.array(_report_rows("transactions_per_year", F.col("year"), F.col("year"), F.col("n"))),
    ).when(
        F.col("gid") == 6,
        F.array(
            _report_rows("top_commodity_in_country", no_group, F.col("commodity"), F.col("n_country")),
            _report_rows("top_commodity", no_group, F.col("commodity"), F.col("n")),
            _report_rows("top_commodity_in_year", no_group, F.col("commodity"), F.col("n_year")),
            _report_rows("top_commodity_in_country_year", no_group, F.col("commodity"), F.col("n_both")),
            _report_rows("heaviest_commodity", no_group, F.col("commodity"), F.col("w")),
        ),
    ).when(
        F.col("gid") == 4,
        F.array(
            _report_rows("heaviest_commodity_per_year", F.col("year"), F.col("commodity"), F.col("w"))
        ),
    )
    unfolded = totals.select(F.explode(candidates).alias("c")).select("c.*")
    global_reports = [name for name in REPORT_NAMES if name not in YEARLY_REPORTS]
    seeds = trades.sparkSession.createDataFrame(
        [(name, "", "", 0) for name in global_reports],
        "report string, group string, key string, measure bigint",
    )
    order = Window.partitionBy("report", "group").orderBy(
        F.col("measure").desc_nulls_last(), F.col("key").asc()
    )
    winners = (
        unfolded.unionByName(seeds)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
    )
    positive = F.col("measure") > 0
    winner = F.when(positive, F.col("key")).otherwise(F.lit(""))
    per_year = F.col("report") == F.lit("heaviest_commodity_per_year")
    return winners.select(
        "report",
        F.when(per_year | (F.col("report") == "transactions_per_year"), F.col("group"))
        .otherwise(winner)
        .alias("key"),
        F.when(per_year, winner).alias("detail"),
        F.when(positive, F.col("measure")).otherwise(F.lit(0).cast("bigint")).alias("value"),
    )
