"""Winners of small tables, written out by hand: ties, blank keys and groups without weight."""

from __future__ import annotations

import pytest

from tradewind.plans import reports

# Made-up trades: Soy and Ore tie in Peru, a blank country leads by weight, Chile has no positive weight.
TRADES = [
    ("Peru", "2015", "Soy", 5), ("Peru", "2015", "Ore", 5), ("Peru", "2016", "Soy", 1), ("Peru", "2016", "Ore", 1),
    ("Chile", "2015", "Fig", None), ("Chile", "2016", "Fig", 0), ("Chile", "2016", "", -4),
    (None, "2016", "Tea", 7), ("", "2016", "Tea", 6), ("", "", "", 2),
]

EXPECTED = {
    "heaviest_country": [("", 15)],
    "heaviest_commodity_per_country": [("", "Tea", 13), ("Chile", "", 0), ("Peru", "Ore", 6)],
    "heaviest_commodity_per_country_year": [
        ("", "", "", 2), ("", "2016", "Tea", 13), ("Chile", "2015", "", 0), ("Chile", "2016", "", 0),
        ("Peru", "2015", "Ore", 5), ("Peru", "2016", "Ore", 1),
    ],
    "top_commodity_per_country": [("", "Tea", 2), ("Chile", "Fig", 2), ("Peru", "Ore", 2)],
    "top_commodity_per_year": [("", "", 1), ("2015", "Fig", 1), ("2016", "Tea", 2)],
    "top_commodity_per_country_year": [
        ("", "", "", 1), ("", "2016", "Tea", 2), ("Chile", "2015", "Fig", 1), ("Chile", "2016", "", 1),
        ("Peru", "2015", "Ore", 1), ("Peru", "2016", "Ore", 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_winners(spark, name):
    trades = spark.createDataFrame(TRADES, "country string, year string, commodity string, weight bigint")
    assert sorted(tuple(r) for r in getattr(reports, name)(trades).collect()) == EXPECTED[name]
