"""Laws the reports obey, whatever the data and its partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradewind.operators import filters
from tradewind.plans import record_queries, reports
from tradewind.plans.trades import records_as_trades


def test_results_do_not_depend_on_partitioning(spark, sf001):
    records = record_queries.records(spark, sf001)
    shuffled = records.repartition(13, F.rand(7))
    for report in (reports.top_country, reports.heaviest_commodity_per_year, reports.all_reports):
        a = sorted(map(tuple, report(records_as_trades(records, on_bad="null")).collect()))
        b = sorted(map(tuple, report(records_as_trades(shuffled, on_bad="null")).collect()))
        assert a == b


def test_transactions_sum_to_the_number_of_records(spark, odd):
    records = record_queries.records(spark, odd)
    n = records.count()
    for name in ("transactions_per_year", "transactions_by_country", "transactions_by_commodity",
                 "transactions_per_country_year"):
        total = getattr(record_queries, name)(spark, odd).agg(F.sum("transactions")).first()[0]
        assert total == n, name


def test_year_weights_sum_to_commodity_weights(spark, odd):
    by_year = record_queries.total_weight_by_year_commodity(spark, odd)
    rolled = by_year.groupBy("commodity").agg(F.sum("total_weight").alias("t"))
    direct = record_queries.total_weight_by_commodity(spark, odd)
    joined = rolled.join(direct, "commodity", "full_outer")
    assert joined.where(~F.col("t").eqNullSafe(F.col("total_weight"))).count() == 0


def test_country_year_report_equals_commodity_report_after_both_filters(spark, sf001):
    trades = records_as_trades(record_queries.records(spark, sf001))
    pairs = trades.where("year is not null and country is not null").select("country", "year").distinct().limit(5).collect()
    for country, year in pairs:
        direct = reports.top_commodity_in_country_year(trades, country, year).collect()
        composed = reports.top_commodity(filters.for_country_year(trades, country, year)).collect()
        assert direct == composed
