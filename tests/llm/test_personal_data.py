"""Personal data against the plain patterns, in texts with very long runs of digits."""

from __future__ import annotations

import random
import re

from tradewind.llm.personal_data import find_personal_data, find_spans, mask, mask_personal_data, passes_luhn

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _plain(text: str) -> list[tuple[int, int, int]]:
    """Every match of the patterns, leftmost first, without those that fail their rule."""
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [
        (m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))
    ]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def test_spans_match_the_plain_patterns():
    # Invented fragments of addresses and numbers, joined at random.
    parts = ["a.b", "@", "x.org", ".", "1", "255", "256", "007", "+", " ", "-", "(", ")", "4111 1111 1111 1111", "é", "10.0.0.1"]
    chosen = random.Random(5)
    for _ in range(3000):
        text = "".join(chosen.choices(parts, k=chosen.randint(1, 14)))
        assert [x for x in find_spans(text) if x[1] <= 3] == _plain(text), text


def test_long_digit_runs(spark):
    long = "7" * 5000
    texts = [f"{long}.1.1.1", f"0{'0' * 5000}1.2.3.4", long * 40, f"1.2.3.{long} 9.9.9.9", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.kind for x in r.spans] for r in find_personal_data(docs).collect()}
    assert found == {0: [], 1: ["ip"], 2: [], 3: ["ip"], 4: [], 5: []}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[0] == texts[0] and masked[1] == "<IP>" and masked[4] is None
    assert mask(texts[3]).endswith("<IP>")
    assert find_personal_data(docs.where("false")).count() == 0
