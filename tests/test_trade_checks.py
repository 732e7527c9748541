"""Price checks, price index, export links and reported totals against plain Python."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

from tradewind.plans import export_links, folder_queries, record_queries
from tradewind.sources.tables import read_table


def _number(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, folder):
    return read_table(spark, folder, "trade_records").collect()


@pytest.fixture(scope="module")
def clean(spark, folder):
    return folder_queries.publish_clean_trades(spark, folder).collect()


def _same(found, expected):
    """Equal rows by key, numbers up to rounding."""
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert tuple(found[key]) == pytest.approx(row, rel=1e-9, nan_ok=True) if all(
            isinstance(x, (int, float)) for x in row
        ) else tuple(found[key]) == row, key


def _prices(records):
    found = defaultdict(list)
    for r in records:
        usd, weight = _number(r.trade_usd), _number(r.weight_kg)
        if r.comm_code != "TOTAL" and usd and weight and usd > 0 and weight > 0:
            found[r.comm_code or ""].append((usd / weight, r.record_id))
    return found


def test_outlying_prices(spark, folder, records):
    expected = []
    for code, prices in _prices(records).items():
        ordered = sorted(p for p, _ in prices)
        q1, q3 = (ordered[math.ceil(len(ordered) * k / 4) - 1] for k in (1, 3))
        low, high = q1 * (q1 / q3) ** 1.5, q3 * (q3 / q1) ** 1.5
        expected += [(i, code, round(p, 9)) for p, i in prices if p < low * (1 - 1e-12) or p > high * (1 + 1e-12)]
    found = record_queries.flag_outlying_prices(spark, folder).collect()
    assert sorted((r.record_id, r.comm_code, round(r.usd_per_kg, 9)) for r in found) == sorted(expected)
    assert expected


def test_price_quantiles_keep_their_error(spark, folder, records):
    expected = _prices(records)
    found = {r.comm_code: r for r in record_queries.commodity_price_quantiles(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for code, r in found.items():
        prices, values = [p for p, _ in expected[code]], [r.p05, r.p25, r.p50, r.p75, r.p95]
        n = len(prices)
        assert r.prices == n and values == sorted(values)
        for share, x in zip((0.05, 0.25, 0.5, 0.75, 0.95), values, strict=True):
            assert sum(p <= x for p in prices) >= (share - 0.01) * n and sum(p < x for p in prices) <= (share + 0.01) * n


def test_price_index(spark, folder, clean):
    sums = defaultdict(lambda: [0, 0])
    for r in clean:
        if r.flow in ("Export", "Import") and re.fullmatch("[0-9]{4}", r.year or "") and r.comm_code != "TOTAL":
            if (r.trade_usd or 0) > 0 and (r.weight or 0) > 0:
                total = sums[r.country, r.flow, int(r.year), r.comm_code or ""]
                total[0] += r.trade_usd
                total[1] += r.weight
    pairs = defaultdict(list)
    for (country, flow, year, code), new in sums.items():
        if old := sums.get((country, flow, year - 1, code)):
            pairs[country, flow, year].append((*old, *new))
    expected = {}
    for country, flow, year in sorted(pairs):
        rows = pairs[country, flow, year]
        value = sum(r[2] for r in rows) / sum(r[0] for r in rows)
        old_amounts = sum(v1 / w1 * w0 for v0, w0, v1, w1 in rows) / sum(r[0] for r in rows)
        new_amounts = sum(r[2] for r in rows) / sum(v0 / w0 * w1 for v0, w0, v1, w1 in rows)
        price = math.sqrt(old_amounts * new_amounts)
        before = expected.get((country, flow, f"{year - 1:04d}"), (0, 0, 0, 0, 100.0))[4]
        expected[country, flow, f"{year:04d}"] = (len(rows), value, price, value / price, before * price)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in folder_queries.trade_price_index(spark, folder).collect()}
    _same(found, expected)


def _links(clean):
    usd = defaultdict(int)
    for r in clean:
        if r.flow == "Export" and (r.trade_usd or 0) > 0 and r.comm_code != "TOTAL":
            if (r.country or "").strip(" ") and (r.comm_code or "").strip(" "):
                usd[r.country, r.comm_code] += r.trade_usd
    countries, codes = defaultdict(int), defaultdict(int)
    for (country, code), x in usd.items():
        countries[country] += x
        codes[code] += x
    total = sum(codes.values())
    return {(c, p) for (c, p), x in usd.items() if x * total >= countries[c] * codes[p]}


def test_complexity(spark, folder, clean):
    links = _links(clean)
    codes, countries = defaultdict(set), defaultdict(set)
    for country, code in links:
        codes[country].add(code)
        countries[code].add(country)
    fitness, complexity = dict.fromkeys(codes, 1.0), dict.fromkeys(countries, 1.0)
    for _ in range(20):
        f = {c: sum(complexity[p] for p in codes[c]) for c in codes}
        q = {p: 1 / sum(1 / fitness[c] for c in countries[p]) for p in countries}
        fitness = {c: x * len(f) / sum(f.values()) for c, x in f.items()}
        complexity = {p: x * len(q) / sum(q.values()) for p, x in q.items()}
    expected = {("country", c): (len(codes[c]), x) for c, x in fitness.items()}
    expected |= {("code", p): (len(countries[p]), x) for p, x in complexity.items()}
    found = {(r.kind, r.name): (r.links, r.score) for r in folder_queries.trade_complexity(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, rel=1e-6, abs=1e-12)


def test_related_exports(spark, folder, clean):
    countries = defaultdict(set)
    for country, code in _links(clean):
        countries[code].add(country)
    expected = []
    for a, of_a in countries.items():
        near = []
        for b, of_b in countries.items():
            shared = len(of_a & of_b)
            if a != b and shared:
                near.append((-shared / max(len(of_a), len(of_b)), -shared, b))
        expected += [(a, i + 1, b, -s, -p) for i, (p, s, b) in enumerate(sorted(near)[:5])]
    assert sorted(map(tuple, folder_queries.related_exports(spark, folder).collect())) == sorted(expected)
    links = spark.createDataFrame(sorted(_links(clean)), "country string, comm_code string")
    blocks = export_links.related_exports(links, block_codes=max(1, len(countries) // 3))
    assert sorted(map(tuple, blocks.collect())) == sorted(expected)


def test_reported_totals(spark, folder, records):
    last = {}
    for r in sorted(records, key=lambda r: (r.loaded_at, r.record_id)):
        last[(r.country or "").strip(" ").lower(), r.year or "", r.flow or "", r.comm_code or ""] = _number(r.trade_usd)
    expected = {}
    for key in {k[:3] for k in last}:
        total = last.get((*key, "TOTAL"))
        parts = [x for k, x in last.items() if k[:3] == key and k[3] != "TOTAL"]
        valued = [x for x in parts if x is not None]
        of_parts = sum(valued) if valued else None
        difference = None if total is None or of_parts is None else total - of_parts
        status = "no_total" if total is None else "no_parts" if of_parts is None else "equal"
        if difference:
            status = "above" if difference > 0 else "below"
        expected[key] = (total, len(parts), of_parts, difference, status)
    found = folder_queries.reconcile_reported_totals(spark, folder)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
