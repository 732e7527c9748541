"""Randomised checks of the line and weight rules against plain Python.

Each example is a whole batch of generated texts evaluated in one Spark job,
compared with a direct statement of the rule.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradewind.functions.fields import field_count, split_fields
from tradewind.functions.weight import lenient_weight, weight_kind

LINE_ALPHABET = st.sampled_from([";", ";", ";", "a", "B", " ", "\r", '"', "é", "1", "\ufeff"])
WEIGHT_ALPHABET = st.sampled_from(["0", "1", "7", "9", "+", "-", " ", ".", ",", "٣", "x", "\n"])


def python_fields(value: str) -> list[str]:
    return value.rstrip(";").split(";")


def python_weight(text):
    if text is None or text == "":
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    number = int(text)
    return number if -(2**63) <= number < 2**63 else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(LINE_ALPHABET, max_size=30), min_size=50, max_size=300))
def test_split_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select("value", split_fields("value").alias("f"), field_count(split_fields("value")).alias("n")).collect()
    for row in rows:
        assert row.f == python_fields(row.value)
        assert row.n == len(python_fields(row.value))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(WEIGHT_ALPHABET, max_size=22)), min_size=50, max_size=300))
def test_weight_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    rows = df.select("raw", lenient_weight("raw").alias("w"), weight_kind("raw").alias("k")).collect()
    for row in rows:
        expected = python_weight(row.raw)
        assert row.w == expected, row.raw
        if row.raw is None:
            assert row.k == "null"
        elif row.raw == "":
            assert row.k == "blank"
        elif expected is None:
            assert row.k == "bad"
        elif expected == 0:
            assert row.k == "zero"
        elif -(2**31) <= expected < 0:
            assert row.k == "negative"
        elif 0 < expected < 2**31:
            assert row.k == "positive"
        else:
            assert row.k == "beyond_32_bit"


# Random trades made up for the test: few distinct keys, so ties are common.
TRADE_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "b", "", None]),
        st.sampled_from(["2015", "2016", "02016", "", None]),
        st.sampled_from(["x", "X", "y", "", None, "z:1"]),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=9)),
    ),
    min_size=0,
    max_size=60,
)


def _winner(totals: dict) -> tuple[str, int]:
    positive = {k: v for k, v in totals.items() if v is not None and v > 0}
    if not positive:
        return ("", 0)
    best = max(positive.values())
    return (min((k for k, v in positive.items() if v == best), key=lambda k: k.encode()), best)


def _brute_force(rows, country, year):
    def key(v):
        return "" if v is None else v

    def add(d, k, w):
        if w is None:
            d.setdefault(k, None)
        else:
            d[k] = (d.get(k) or 0) + w

    counts = {name: {} for name in ("country", "in_country", "year", "commodity", "in_year", "in_both")}
    weights, per_year = {}, {}
    for c, y, m, w in rows:
        counts["country"][key(c)] = counts["country"].get(key(c), 0) + 1
        counts["year"][key(y)] = counts["year"].get(key(y), 0) + 1
        counts["commodity"][key(m)] = counts["commodity"].get(key(m), 0) + 1
        if c == country:
            counts["in_country"][key(m)] = counts["in_country"].get(key(m), 0) + 1
        if y == year:
            counts["in_year"][key(m)] = counts["in_year"].get(key(m), 0) + 1
        if c == country and y == year:
            counts["in_both"][key(m)] = counts["in_both"].get(key(m), 0) + 1
        add(weights, key(m), w)
        add(per_year.setdefault(key(y), {}), key(m), w)
    result = {
        ("top_country",) + _winner(counts["country"]): None,
        ("top_commodity_in_country",) + _winner(counts["in_country"]): None,
        ("top_commodity",) + _winner(counts["commodity"]): None,
        ("top_commodity_in_year",) + _winner(counts["in_year"]): None,
        ("top_commodity_in_country_year",) + _winner(counts["in_both"]): None,
        ("heaviest_commodity",) + _winner(weights): None,
    }
    rows_out = {(r, k, None, v) for (r, k, v) in result}
    rows_out |= {("transactions_per_year", y, None, n) for y, n in counts["year"].items()}
    for y, totals in per_year.items():
        name, value = _winner(totals)
        rows_out.add(("heaviest_commodity_per_year", y, name, value))
    return rows_out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TRADE_ROWS)
def test_all_reports_match_brute_force(spark, rows):
    from tradewind.plans.reports import all_reports

    trades = spark.createDataFrame(rows, "country string, year string, commodity string, weight bigint")
    got = {tuple(r) for r in all_reports(trades, "B", "2016").collect()}
    assert got == _brute_force(rows, "B", "2016")


# Random requests made up for the test, including NULL and unknown parameters.
REQUEST_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["top_commodity_in_country", "top_commodity_in_year", "top_commodity_in_country_year"]),
        st.sampled_from(["A", "B", "b", "", None, "Nowhere"]),
        st.sampled_from(["2015", "2016", "", None, "1999"]),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TRADE_ROWS, REQUEST_ROWS)
def test_requested_reports_match_brute_force(spark, rows, asked):
    from tradewind.plans.requests import requested_reports

    trades = spark.createDataFrame(rows, "country string, year string, commodity string, weight bigint")
    requests = spark.createDataFrame(
        [(i, r, c, y) for i, (r, c, y) in enumerate(asked)],
        "request_id bigint, report string, country string, year string",
    )
    got = {r.request_id: (r.commodity, r.transactions) for r in requested_reports(requests, trades).collect()}
    for i, (report, country, year) in enumerate(asked):
        counts: dict = {}
        for c, y, m, _ in rows:
            if report != "top_commodity_in_year" and (country is None or c != country):
                continue
            if report != "top_commodity_in_country" and (year is None or y != year):
                continue
            name = "" if m is None else m
            counts[name] = counts.get(name, 0) + 1
        assert got[i] == _winner(counts), (report, country, year)
