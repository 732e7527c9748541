"""The eight reports over the stand-in trades, against known values.

Country 'NATION_19' and year '1998' exist at every scale; at sf0.01 the
country-and-year report has a three-way tie, which the smallest name wins.
"""

from __future__ import annotations

import pytest

from tradewind.plans import folder_queries

EXPECTED = {
    "sf0.001": {
        "top_country": ("NATION_19", 640),
        "top_commodity_in_country": ("new gear", 29),
        "top_commodity": ("new gear", 220),
        "top_commodity_in_year": ("hot rod", 36),
        "top_commodity_in_country_year": ("red anvil", 8),
        "heaviest_commodity": ("new gear", 5689),
    },
    "sf0.01": {
        "top_country": ("NATION_9", 5950),
        "top_commodity_in_country": ("old rod", 85),
        "top_commodity": ("red plate", 1379),
        "top_commodity_in_year": ("red plate", 205),
        "top_commodity_in_country_year": ("old gear", 16),
        "heaviest_commodity": ("red plate", 34823),
    },
    "sf0.1": {
        "top_country": ("NATION_23", 31138),
        "top_commodity_in_country": ("hot gizmo", 442),
        "top_commodity": ("red bolt", 10392),
        "top_commodity_in_year": ("new anvil", 1567),
        "top_commodity_in_country_year": ("blue anvil", 76),
        "heaviest_commodity": ("red bolt", 265669),
    },
}

PER_YEAR_SF001 = {
    "1995": (8840, "red plate", 5374),
    "1996": (8931, "small widget", 5253),
    "1997": (8715, "red plate", 5384),
    "1998": (8900, "red plate", 5291),
    "1999": (8589, "small widget", 5138),
    "2000": (8762, "red plate", 5391),
    "2001": (7263, "red widget", 4378),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_single_winner_reports(spark, data_root, scale):
    rows = folder_queries.lineitem_reports(spark, f"{data_root}/{scale}").collect()
    got = {r.report: (r.key, r.value) for r in rows if r.report in EXPECTED[scale]}
    assert got == EXPECTED[scale]


def test_per_year_reports(spark, sf001):
    rows = folder_queries.lineitem_reports(spark, sf001).collect()
    counts = {r.key: r.value for r in rows if r.report == "transactions_per_year"}
    heaviest = {r.key: (r.detail, r.value) for r in rows if r.report == "heaviest_commodity_per_year"}
    assert counts == {y: v[0] for y, v in PER_YEAR_SF001.items()}
    assert heaviest == {y: (v[1], v[2]) for y, v in PER_YEAR_SF001.items()}


def test_damaged_lines_keep_what_the_damage_implies(spark, sf001):
    parsed = folder_queries.parse_damaged_lineitem_lines(spark, sf001)
    assert parsed.count() == 58309
    assert parsed.where("weight is null").count() == 605
