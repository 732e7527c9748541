"""Clean trades, stored totals and trade analyses on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tradewind.plans.clean_trades import publish_clean_trades, read_clean_trades
from tradewind.plans.trade_analysis import comparative_advantage, country_trade_profile, estimate_missing_weights
from tradewind.schema import TRADE_RECORDS_SCHEMA

LINES = "source_file string, line_no bigint, value string"


@pytest.fixture
def staged(spark):
    """Makes staged records of (country, year, code, commodity, flow, value, weight)."""

    def make(*rows):
        day = dt.datetime(2024, 1, 1)
        full = [(i, *row, "kg", "1", "c", day - dt.timedelta(hours=i)) for i, row in enumerate(rows)]
        return spark.createDataFrame(full, TRADE_RECORDS_SCHEMA)

    return make


def test_clean_trades_merge_copies_and_spellings(spark, staged, tmp_path):
    records = staged(
        ("Peru", "2016", "1", "Tea", "Export", "5", "1"),
        ("Peru", "2016", "1", "Tea", "Export", "5", "1"),
        ("Peru", "2016", "1", " tea", "Export", "6", "n/a"),
        ("PERU ", "2016", "1", "Tea", "Export", "7", ""),
        (None, "2016", "1", "Oil", "Export", "", "2"),
    )
    publish_clean_trades(records, str(tmp_path))
    got = {tuple(x) for x in read_clean_trades(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "Peru", "2016", "1", "Tea", "Export", 5, 1, 2),
        (2, "Peru", "2016", "1", "Tea", "Export", 6, None, 1),
        (3, "Peru", "2016", "1", "Tea", "Export", 7, None, 1),
        (4, "", "2016", "1", "Oil", "Export", None, 2, 1),
    }
    spellings = {tuple(x) for x in spark.read.parquet(f"{tmp_path}/spellings").collect()}
    assert spellings == {("country", "PERU ", "Peru"), ("commodity", " tea", "Tea")}


def test_trade_profile(staged):
    records = staged(
        ("Peru", "2016", "1", "Tea", "Export", "30", ""),
        ("Peru", "2016", "2", "Oil", "Export", "30", ""),
        ("Peru", "2016", "3", "Rye", "Import", "7", ""),
        ("Peru", "2016", "TOTAL", "All", "Export", "999", ""),
        ("Chad", "2016", None, None, "Re-Export", "5", ""),
    )
    assert {tuple(x) for x in country_trade_profile(records).collect()} == {
        ("Peru", "2016", 60, 7, 53, "Oil", 0.5),
        ("Chad", "2016", 0, 0, 0, "", None),
    }


def test_comparative_advantage(staged):
    records = staged(
        ("Peru", "2016", "1", "Tea", "Export", "30", ""),
        ("Peru", "2016", "2", "Oil", "Export", "10", ""),
        ("Chad", "2016", "2", "Oil", "Export", "40", ""),
        ("Chad", "2015", "2", "Oil", "Export", "9", ""),
        ("Chad", "2015", "1", "Tea", "Export", "-9", ""),
    )
    got = {tuple(x)[:4]: x.advantage for x in comparative_advantage(records).collect()}
    assert got == {
        ("Peru", "2016", "1", 30): pytest.approx(0.75 / (30 / 80)),
        ("Peru", "2016", "2", 10): pytest.approx(0.25 / (50 / 80)),
        ("Chad", "2016", "2", 40): pytest.approx(1 / (50 / 80)),
        ("Chad", "2015", "2", 9): 1.0,
    }


def test_estimated_weights(staged):
    records = staged(
        ("Peru", "2016", "1", "Tea", "Export", "30", "10"),
        ("Peru", "2016", "1", "Tea", "Export", "10", "10"),
        ("Peru", "2016", "1", "Tea", "Export", "8", "n/a"),
        ("Peru", "2016", "1", "Tea", "Export", None, None),
        ("Peru", "2016", "2", "Oil", "Export", "8", ""),
        ("Peru", "2016", "1", "Tea", "Export", "8", "0"),
    )
    assert {tuple(x) for x in estimate_missing_weights(records).collect()} == {
        (2, "1", 2.0, 4.0), (3, "1", 2.0, None), (4, "2", None, None),
    }


def _line(country, weight):
    return f"{country};2016;1;Tea;x;x;{weight};x;x;x"
