"""Bounded-memory estimates checked against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradewind.operators.sketches import approx_distinct_by, approx_top, heavy_hitters
from tradewind.plans import folder_queries, record_queries


def _exact(df, key):
    keyed = df.select(F.coalesce(F.col(key), F.lit("")).alias(key))
    return {r[0]: r[1] for r in keyed.groupBy(key).count().collect()}


def test_heavy_hitters_on_staged_records(spark, data_root):
    folder = f"{data_root}/sf0.1"
    records = record_queries.records(spark, folder)
    exact = _exact(records, "commodity")
    n = sum(exact.values())
    got = {r.commodity: r.est_transactions for r in folder_queries.approx_commodity_counts(spark, folder).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.0001 * n


def test_heavy_hitters_on_a_skewed_built_table(spark):
    # One hot key with a third of the rows, a few warm keys and a long tail.
    rows = [("hot",)] * 3000 + [("warm",)] * 150 + [("edge",)] * 85
    rows += [(f"tail-{i}",) for i in range(5765)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.est for r in heavy_hitters(df, "k", 0.01, 0.009, max_items_tracked=1024, name="est").collect()}
    assert set(got) == {"hot", "warm", ""}
    assert abs(got["hot"] - 3000) <= 0.0001 * len(rows) + 1e-9 or abs(got["hot"] - 3000) <= 1


def test_approx_top_finds_the_exact_winner(spark, sf001):
    exact = _exact(record_queries.records(spark, sf001), "commodity")
    best = max(exact.values())
    row = folder_queries.approx_top_commodity(spark, sf001).first()
    assert exact[row.commodity] >= 0.99 * best
    assert abs(row.est_transactions - exact[row.commodity]) <= 0.01 * exact[row.commodity]


def test_approx_top_of_nothing_is_blank(spark):
    empty = spark.createDataFrame([], "commodity string")
    assert tuple(approx_top(empty, "commodity").first()) == ("", 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_commodities_per_year_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    records = record_queries.records(spark, sf001)
    exact = {
        r.year: r.n
        for r in records.select(
            F.coalesce("year", F.lit("")).alias("year"), F.coalesce("commodity", F.lit("")).alias("c")
        ).groupBy("year").agg(F.countDistinct("c").alias("n")).collect()
    }
    got = {r.year: r.est_commodities for r in folder_queries.approx_distinct_commodities_per_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_distinct_by_group_on_built_rows(spark):
    rows = [("a", f"x{i}") for i in range(500)] + [("a", "x1")] * 50 + [(None, "y"), (None, None)]
    df = spark.createDataFrame(rows, "g string, k string")
    got = {r.g: r.est for r in approx_distinct_by(df, "g", "k", name="est").collect()}
    assert abs(got["a"] - 500) <= 25 and got[""] == 2
