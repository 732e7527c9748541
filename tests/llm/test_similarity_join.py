"""What the near-duplicate join compares, on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import similarity_join
from tradewind.llm.filters import build_filter, filter_blocks, may_hold
from tradewind.llm.similarity_join import least_unlike, link_similar, parity_bits


def _template(n: int) -> list[tuple[int, str]]:
    """Invented texts: 230 words of one template and 20 of their own each."""
    shared = [f"common{i}" for i in range(230)]
    return [(i, " ".join(shared + [f"own{i}x{j}" for j in range(20)])) for i in range(n)]


@pytest.fixture
def compared(monkeypatch):
    """Counts the candidate pairs and the texts whose whole sets are read."""
    found = {"pairs": 0, "sets": 0}
    links, whole = similarity_join._links, similarity_join._whole_sets

    def counted_links(rows, distinct, pairs, *rest):
        found["pairs"] += pairs.count()
        return links(rows, distinct, pairs, *rest)

    def counted_sets(*args):
        sets = whole(*args)
        found["sets"] += sets.count()
        return sets

    monkeypatch.setattr(similarity_join, "_links", counted_links)
    monkeypatch.setattr(similarity_join, "_whole_sets", counted_sets)
    return found


@pytest.mark.parametrize("n", [100, 400])
def test_template_texts_are_not_paired(spark, compared, n):
    docs = spark.createDataFrame(_template(n), "doc_id long, text string").coalesce(1)
    found = link_similar(docs, words=3, percent=90)
    assert found.where("component_id = doc_id").count() == n
    assert compared["pairs"] <= n and compared["sets"] == 0


def test_sets_are_read_for_likely_pairs_only(spark, compared):
    rows = _template(60) + [(100, _template(1)[0][1] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in link_similar(docs, words=3, percent=90).collect()}
    assert found[100] == 0 and sum(i == c for i, c in found.items()) == 60
    assert compared["sets"] == 2


def test_parity_bits_never_overstate_a_difference():
    chosen = np.random.default_rng(4)
    for _ in range(300):
        members = np.unique(chosen.integers(0, 2**63, chosen.integers(2, 3000)).astype(np.uint64))
        cut = chosen.integers(0, len(members), 2)
        a, b = members[cut[0] // 8 :], members[: len(members) - cut[1] // 8]
        unlike = len(np.setxor1d(a, b))
        assert unlike / 8 <= least_unlike(parity_bits(a), parity_bits(b)) <= unlike


@pytest.mark.parametrize("n", [0, 5, 200_000])
def test_filter_holds_every_member(spark, n):
    hashes = spark.range(n).select(F.xxhash64("id").alias("h"))
    bitmap = build_filter(hashes, "h")
    held = np.array([r.h for r in hashes.limit(5000).collect()], np.int64).view(np.uint64)
    assert may_hold(bitmap, held).all()
    others = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    assert may_hold(bitmap, others).mean() <= 0.14


def test_driver_gets_blocks_not_members(spark):
    low = spark.range(300_000).select(F.col("id").alias("low"))
    assert filter_blocks(low).count() == 10


def _versions_of_one_text(n: int) -> list[tuple[int, str]]:
    """Invented versions of 400 made-up words: one as it was, the others with three to eight words changed in each."""
    chosen = np.random.default_rng(7)
    rows = [(0, " ".join(f"w{j}" for j in range(400)))]
    for i in range(1, n):
        words = [f"w{j}" for j in range(400)]
        for j in chosen.choice(400, chosen.integers(3, 9), replace=False):
            words[j] = f"own{i}x{j}"
        rows.append((i, " ".join(words)))
    return rows


def _components_of_all_pairs(rows: list[tuple[int, str]], words: int, percent: int) -> dict[int, int]:
    sets = []
    for _, text in rows:
        found = text.split()
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)})
    lowest = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and lowest[a] != lowest[b]:
                low, high = sorted((lowest[a], lowest[b]))
                lowest = [low if x == high else x for x in lowest]
    return {rows[i][0]: rows[x][0] for i, x in enumerate(lowest)}


def test_versions_of_one_text_are_joined_by_their_differences(spark, compared):
    rows = _versions_of_one_text(300)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in link_similar(docs, words=3, percent=90).collect()}
    assert found == _components_of_all_pairs(rows, 3, 90)
    assert 1 < len(set(found.values())) < 300
    assert compared["pairs"] <= 4 * len(rows)


def test_texts_that_share_phrases_by_chance_are_not_paired(spark, compared):
    """Each of 400 made-up phrases is in 20 of 200 texts, but in one text of a partition at most."""
    rows = []
    for i in range(200):
        part, place = divmod(i, 5)
        phrases = [q for q in range(place, 400, 5) if (q // 5 + part) % 2 == 0]
        rows.append((i, " ".join(f"a{q} b{q} c{q} " + " ".join(f"own{i}x{q}x{j}" for j in range(4)) for q in phrases)))
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 40), "doc_id long, text string")
    found = link_similar(docs, words=3, percent=90)
    assert found.where("component_id = doc_id").count() == 200
    assert compared["pairs"] == 0


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, during = spark.conf.get(setting), []
    links = similarity_join._links
    monkeypatch.setattr(similarity_join, "_links", lambda *x: during.append(spark.conf.get(setting)) or links(*x))
    link_similar(spark.createDataFrame(_template(3), "doc_id long, text string"))
    assert {int(x) for x in during} == {500} and spark.conf.get(setting) == before
