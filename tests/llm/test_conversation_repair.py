"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import lru_cache

from tradewind.llm.conversation_repair import conversation_digests, repair_conversations, repaired_turns

ROLES = ["user", "assistant", "system", "tool", None]
# Made-up chat turns: sound, cut off, blank and missing ones.
TEXTS = ["Ships left.", "Why?", "cut off", "", " \n", None, "Grain!  "]


def _cheapest(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """The least ``(cost, audit)`` over all sequences of edits, with the repaired rows."""

    @lru_cache(None)
    def after(i: int, roles: str) -> list[tuple]:
        # Only what the grammar can still complete is worth going on with.
        if not re.fullmatch("s?(ua)*u?", roles) or len(roles) > 2 * len(rows) + 3:
            return []
        found = [(0, "", ())] if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []
        options = [(5, "I", r, "", i) for r in ("user", "assistant")] if len(roles) < 2 * len(rows) + 3 else []
        if i < len(rows):
            role, text, fault = rows[i]
            options.append((2, "D", None, None, i + 1))
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                options.append((cut, "K", role, text, i + 1))
                options += [(1 + cut, "R", r, text, i + 1) for r in ("user", "assistant")]
        for cost, edit, role, text, j in options:
            rest = after(j, roles + (role[0] if role else ""))
            if rest:
                c, a, out = rest[0]
                found.append((cost + c, edit + a, (((role, text),) if role else ()) + out))
        return [min(found, key=lambda x: x[:2])] if found else []

    return after(0, "")[0]


def _expected(conv, rows: list[tuple]) -> tuple:
    def order(row: tuple) -> tuple:
        text = " " if row[3] is None else row[3]
        return row[1] is not None, row[1] or 0, row[2] or " ", hashlib.sha256(text.encode()).digest()[:16]

    rows = sorted(rows, key=order)
    seen, typed = set(), []
    for _, _, role, text in rows:
        role, text = role or " ", " " if text is None else text
        inked = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not inked else "duplicate" if (role, text) in seen else "truncated" if inked[-1] not in ".!?" else ""
        seen.add((role, text))
        typed.append((role, text, fault))
    turns = [r[1] for r in rows if r[1] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    counts = [sum(r[2] == x for r in typed) for x in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(typed))
    cost, audit, out = _cheapest(typed)
    lines = "\n".join(f"{role}:{text}" for role, text in out)
    return (conv, gaps, *counts, illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_repairs_match_all_edit_sequences(spark):
    chosen, rows = random.Random(2), []
    for conv in [*range(150), None]:
        for turn in range(chosen.randint(1, 6)):
            row = (conv, chosen.choice([turn, turn, turn + 1, None]), chosen.choice(ROLES[:2] * 3 + ROLES), chosen.choice(TEXTS[:3] * 3 + TEXTS))
            rows += [row] * chosen.choice([1, 1, 1, 2])
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, place int")
    repairs = repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, repairs)).collect()}
    found = {r.conv_id: (*r, digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in repairs.collect()}
    expected = {c: _expected(c, [r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert found == expected


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(30_001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repairs = repair_conversations(turns)
    assert [(r.cost, set(r.audit), len(r.audit)) for r in repairs.collect()] == [(2, {"D", "K"}, 30_001)]
    assert repaired_turns(turns, repairs).count() == 30_000
    none = turns.where("false")
    assert repair_conversations(none).count() == 0
    assert repaired_turns(none, repair_conversations(none)).count() == 0
