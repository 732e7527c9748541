"""A key holding a third of all rows: results stay exact and whole.

Built rows: one country and one landed file each hold a third of the rows,
spread over many partitions.  Every answer is checked against a brute-force
computation in plain Python over the same rows.
"""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from tradewind.operators.lines import rejected_lines_by_file
from tradewind.plans import reports
from tradewind.plans.requests import requested_reports

# Rows made up for the test.
random.seed(11)
COUNTRIES = ["Hot"] * 20 + [f"C{i}" for i in range(40)]
COMMODITIES = [f"item {i}" for i in range(30)] + ["Item 1", "item 1 ", ""]
ROWS = []
for i in range(6000):
    country = "Hot" if i % 3 == 0 else random.choice(COUNTRIES)
    year = random.choice(["2015", "2016", "02016", ""])
    commodity = random.choice(COMMODITIES)
    weight = random.choice([None, 0, -5, 7, 120, 9000])
    ROWS.append((country, year, commodity, weight))


def _trades(spark):
    df = spark.createDataFrame(ROWS, "country string, year string, commodity string, weight bigint")
    return df.repartition(12, F.rand(3))


def _winner(totals):
    positive = [(k, v) for k, v in totals.items() if v is not None and v > 0]
    if not positive:
        return ("", 0)
    best = max(v for _, v in positive)
    return (min(k.encode() for k, v in positive if v == best).decode(), best)


def test_top_country_with_a_hot_key(spark):
    counts = collections.Counter(r[0] for r in ROWS)
    assert tuple(reports.top_country(_trades(spark)).first()) == _winner(counts)


def test_heaviest_per_year_with_a_hot_key(spark):
    totals = collections.defaultdict(dict)
    for country, year, commodity, weight in ROWS:
        group = totals[year]
        if weight is not None:
            group[commodity] = (group.get(commodity) or 0) + weight
        else:
            group.setdefault(commodity, None)
    expected = {year: _winner(group) for year, group in totals.items()}
    got = {r.year: (r.commodity, r.total_weight) for r in reports.heaviest_commodity_per_year(_trades(spark)).collect()}
    assert got == expected


def test_all_reports_with_a_hot_key(spark):
    got = {(r.report, r.key): (r.detail, r.value) for r in reports.all_reports(_trades(spark), "Hot", "2016").collect()}
    hot = collections.Counter(r[2] for r in ROWS if r[0] == "Hot")
    assert got[("top_commodity_in_country", _winner(hot)[0])] == (None, _winner(hot)[1])
    per_year = collections.Counter(r[1] for r in ROWS)
    for year, n in per_year.items():
        assert got[("transactions_per_year", year)] == (None, n)


def test_requests_for_the_hot_country(spark):
    requests = spark.createDataFrame(
        [(i, "top_commodity_in_country", "Hot", None) for i in range(200)]
        + [(1000, "top_commodity_in_country_year", "Hot", "02016")],
        "request_id bigint, report string, country string, year string",
    ).repartition(8)
    got = {r.request_id: (r.commodity, r.transactions) for r in requested_reports(requests, _trades(spark)).collect()}
    hot = collections.Counter(r[2] for r in ROWS if r[0] == "Hot")
    hot_year = collections.Counter(r[2] for r in ROWS if r[0] == "Hot" and r[1] == "02016")
    assert len(got) == 201
    assert all(got[i] == _winner(hot) for i in range(200))
    assert got[1000] == _winner(hot_year)


def test_rejected_lines_with_a_hot_file(spark):
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        source = "big.txt" if i % 3 == 0 else f"f{i % 17}.txt"
        value = random.choice(["a;2016;x;C;x;x;5;x;x;x", "a;2016;x;C;x;x;5.5;x;x;x", "short", ""])
        rows.append((source, i, t, value))
        if i % 10 == 0:
            rows.append((source, i, t, value))  # a second delivery of the same line
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at timestamp, value string")
    got = {r.source_file: tuple(r)[1:] for r in rejected_lines_by_file(lines.repartition(9, F.rand(1))).collect()}
    expected = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    seen = set()
    for source, line_no, _, value in rows:
        e = expected[source]
        e[4] += 1
        if (source, line_no) in seen:
            continue
        seen.add((source, line_no))
        e[0] += 1
        fields = value.rstrip(";").split(";")
        if len(fields) != 10:
            e[2] += 1
        elif fields[6] not in ("",) and not fields[6].lstrip("+-").isdigit():
            e[3] += 1
        else:
            e[1] += 1
    assert got == {k: tuple(v) for k, v in expected.items()}
