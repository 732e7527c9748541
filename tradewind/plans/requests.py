"""Answering stored report requests in bulk.

A request names one of the three parameterised count reports and gives its
country and/or year.  Rather than running one query per request, the requests
are joined to the winners of every group at once: counts are taken at the
``(country, year, commodity)`` grain, rolled up to the three groupings, ranked
per group, and each request looks up its group.  Work grows with the data and
the number of requests, never with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.ranking import top_one_per_group
from tradewind.schema import TRANSACTIONS

# The reports a request may name, with the parameters each one matches on.
REQUEST_REPORTS = {
    "top_commodity_in_country": ["country"],
    "top_commodity_in_year": ["year"],
    "top_commodity_in_country_year": ["country", "year"],
}

# grouping_id() of each report's grouping set over (country, year, commodity):
# a set bit marks a rolled-up column.
_GROUPING_IDS = {
    "top_commodity_in_country": 2,
    "top_commodity_in_year": 4,
    "top_commodity_in_country_year": 0,
}


def _param(report: Column, name: str, value: Column) -> Column:
    """The value a request or winner is matched on for parameter ``name``:
    the value itself where the report takes the parameter, ``''`` elsewhere
    (so that it always matches).  NULL stays NULL and so never matches."""
    takes = [r for r, params in REQUEST_REPORTS.items() if name in params]
    return F.when(report.isin(takes), value).otherwise(F.lit(""))


def requested_reports(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """``(request_id, report, commodity, transactions)``, one row per request.

    Parameters match exactly as typed; a needed parameter that is NULL, or a
    country or year without records, gives ``('', 0)``.  A record with a NULL
    country or year never matches a parameter.

    One aggregate with three grouping sets — (country, commodity), (year,
    commodity) and (country, year, commodity) — counts every group in a
    single scan; one ``row_number()`` window keeps each group's winner; one
    join hands every request its group's winner.
    """
    counts = (
        trades.select(
            "country", "year", F.coalesce(F.col("commodity"), F.lit("")).alias("commodity")
        )
        .groupingSets(
            [["country", "commodity"], ["year", "commodity"], ["country", "year", "commodity"]],
            "country", "year", "commodity",
        )
        .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias(TRANSACTIONS))
    )
    report = F.lit(None).cast("string")
    for name, gid in _GROUPING_IDS.items():
        report = F.when(F.col("gid") == gid, F.lit(name)).otherwise(report)
    keyed = counts.select(
        report.alias("report"),
        _param(report, "country", F.col("country")).alias("_country"),
        _param(report, "year", F.col("year")).alias("_year"),
        "commodity",
        TRANSACTIONS,
    ).where(F.col("_country").isNotNull() & F.col("_year").isNotNull())
    winners = top_one_per_group(keyed, ["report", "_country", "_year"], "commodity", TRANSACTIONS)

    asked = requests.select(
        "request_id",
        "report",
        _param(F.col("report"), "country", F.col("country")).alias("_country"),
        _param(F.col("report"), "year", F.col("year")).alias("_year"),
    )
    answered = asked.join(winners, ["report", "_country", "_year"], "left")
    return answered.select(
        "request_id",
        "report",
        F.coalesce(F.col("commodity"), F.lit("")).alias("commodity"),
        F.coalesce(F.col(TRANSACTIONS), F.lit(0).cast("bigint")).alias(TRANSACTIONS),
    )
