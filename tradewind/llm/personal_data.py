"""Finding and masking personal data by expanding from short cues.

One Aho-Corasick automaton finds the cues of a text in a single pass: at-signs,
plus signs, digits, URL schemes and words that announce an identifier.  A small
parser for the cue's kind then reads outwards from it and checks what it read.
Text without cues costs nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
_IBAN = re.compile(r"(?:[ :]*)([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")
_SECRET = re.compile(r"\s*[=:]\s*[\"']?([A-Za-z0-9_+/=-]{20,})")

#: Words that an account number or a secret value may follow.
_ACCOUNT_WORDS = ("iban", "account")
_SECRET_WORDS = ("token", "password", "secret", "api_key", "apikey")


@lru_cache(maxsize=1)
def _cues():
    import ahocorasick

    cues = ahocorasick.Automaton()
    for digit in "0123456789":
        cues.add_word(digit, "digit")
    for word, kind in (("@", "email"), ("+", "phone"), ("://", "login")):
        cues.add_word(word, kind)
    for words, kind in ((_ACCOUNT_WORDS, "account"), (_SECRET_WORDS, "secret")):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                cues.add_word(form, kind)
    cues.make_automaton()
    return cues


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, x in enumerate(reversed(digits)):
        value = int(x) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def valid_iban(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(x, 36)) for x in moved)) % 97 == 1


def _addresses(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Every four dotted numbers up to 255, however long the numbers around them are."""
    for run in _DOTTED_NUMBERS.finditer(text, start, end):
        numbers, at = run[0].split("."), run.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i : i + 4]
            size = sum(map(len, four)) + 3
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or "0") <= 255 for x in four):
                yield at, at + size
            at += size + 1


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything found, sorted; ``kind`` is a place in ``KINDS``.

    Spans of one kind don't overlap.  Ends are exclusive.
    """
    found = []
    email_end = address_end = digits_end = 0
    for at, cue in _cues().iter(text):
        if cue == "digit":
            if at >= address_end:
                address_end = _DOTTED.match(text, at).end()
                found += [(a, 1, b) for a, b in _addresses(text, at, address_end)]
            if at >= digits_end:
                m = _SPACED_DIGITS.match(text, at)
                digits_end = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((at, 2, digits_end))
        elif cue == "email":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                email_end = m.end()
                found.append((start, 0, email_end))
        elif cue == "phone":
            if (m := _PHONE.match(text, at)) and 9 <= sum(x.isdigit() for x in m[0]) <= 15:
                found.append((at, 3, m.end()))
        elif cue == "login":
            if m := _LOGIN.match(text, at - 2):
                found.append((m.start(1), 5, m.end(1)))
        elif cue == "account":
            if (m := _IBAN.match(text, at + 1)) and valid_iban(m[1].replace(" ", "")):
                found.append((m.start(1), 4, m.end(1)))
        elif m := _SECRET.match(text, at + 1):
            found.append((m.start(1), 6, m.end(1)))
    return sorted(found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every document.

    The spans are sorted by start, then in the order of ``KINDS``.  A null or
    empty text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(x.as_py() or "")]
                for x in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long>>"
    )


def mask(text: str) -> str:
    """``text`` with everything found replaced by its kind, such as ``<EMAIL>``.

    Of spans that overlap, the first is named and all are removed.
    """
    parts, done = [], 0
    for start, kind, end in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked; other columns and null texts stay."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            masked = [None if x is None else mask(x) for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, text_col, pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
