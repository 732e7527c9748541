"""Answering stored report requests in bulk."""

from __future__ import annotations

from tradewind.plans.requests import requested_reports

# Trades and requests made up for the test.
TRADES = [
    ("Chile", "2016", "Copper", 1),
    ("Chile", "2016", "Copper", 1),
    ("Chile", "2015", "Wine", 1),
    ("Chile", "2015", "Wine", 1),
    ("Chile", "2015", "Wine", 1),
    ("Peru", "2016", "Fish", 1),
    ("Peru", "2016", "Apple", 1),
    (None, "2016", "Ghost", 1),
    ("Peru", None, "Ghost", 1),
]

REQUESTS = [
    (1, "top_commodity_in_country", "Chile", None),
    (2, "top_commodity_in_country", "chile", None),
    (3, "top_commodity_in_country", "Chile ", None),
    (4, "top_commodity_in_year", None, "2016"),
    (5, "top_commodity_in_year", None, "02016"),
    (6, "top_commodity_in_country_year", "Chile", "2016"),
    (7, "top_commodity_in_country_year", "Peru", "2016"),
    (8, "top_commodity_in_country_year", None, "2016"),
    (9, "top_commodity_in_country", None, None),
    (10, "top_commodity_in_country", "Chile", None),
    (11, "top_commodity_in_country", "Atlantis", None),
]


def test_each_request_gets_its_report_row(spark):
    trades = spark.createDataFrame(TRADES, "country string, year string, commodity string, weight bigint")
    requests = spark.createDataFrame(
        REQUESTS, "request_id bigint, report string, country string, year string"
    )
    got = {r.request_id: (r.commodity, r.transactions) for r in requested_reports(requests, trades).collect()}
    assert got == {
        1: ("Wine", 3),
        2: ("", 0),
        3: ("", 0),
        4: ("Copper", 2),
        5: ("", 0),
        6: ("Copper", 2),
        7: ("Apple", 1),
        8: ("", 0),
        9: ("", 0),
        10: ("Wine", 3),
        11: ("", 0),
    }
