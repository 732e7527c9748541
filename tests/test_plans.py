"""Physical plans: the shapes that keep the reports cheap at any scale."""

from __future__ import annotations

from tradewind.plans import folder_queries, record_queries, reports
from tradewind.plans.trades import records_as_trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_top_report_is_a_partial_aggregate_and_a_one_row_top(spark, sf001):
    plan = _plan(record_queries.top_country(spark, sf001))
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<country:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_country_filter_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(record_queries.top_commodity_in_country_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(year), EqualTo(country,Brazil), EqualTo(year,2016)]" in plan
    assert "ReadSchema: struct<country:string,year:string,commodity:string>" in plan


def test_count_reports_never_read_the_weight(spark, sf001):
    plan = _plan(records_as_trades(record_queries.records(spark, sf001)).groupBy("year").count())
    assert "weight_kg" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_per_group_winner_limits_each_partition_before_the_shuffle(spark, sf001):
    plan = _final_plan(record_queries.heaviest_commodity_per_year(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_try_sum" in plan


def test_all_reports_scan_their_input_once(spark, sf001):
    trades = records_as_trades(record_queries.records(spark, sf001), on_bad="null")
    plan = _final_plan(reports.all_reports(trades))
    assert plan.count("FileScan parquet") == 1
    assert "Expand" in plan
    assert "WindowGroupLimit" in plan


def test_sketches_merge_in_groups_of_partitions_in_one_pass(spark, sf001):
    plan = _final_plan(folder_queries.approx_commodity_counts(spark, sf001)).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    assert "partial_approx_top_k_accumulate" in plan and "partial_approx_top_k_combine" in plan
    assert "Exchange hashpartitioning(_group" in plan and "hashpartitioning(commodity" not in plan


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow", "PythonUDF", "FlatMapCoGroupsInPandas")
