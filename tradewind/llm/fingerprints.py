"""Additive fingerprints of documents, with Spark functions only.

A text is a multiset of paragraphs.  Each paragraph is hashed to ``WIDTH`` bits
and the fingerprint counts the ones at every bit, modulo a power of two, and
the paragraphs.  Sums of fingerprints are fingerprints of joined texts, so
paragraphs can be added to or taken from a stored one without the text, and
their order doesn't matter.  The distance between two fingerprints estimates
how many paragraphs the texts don't share.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEEDS = 2
WIDTH = SEEDS * 63
MODULUS = 1 << 20
#: Ends of lines, and of sentences, so that a text of one line has parts too.
PARAGRAPH_END = r"\n+|(?<=[.!?]) +"

# Three counters share a number, 21 bits apart: the lowest bit of each, and all
# bits but the one above each counter, where a full counter would run over.
_LOWEST = 1 | 1 << 21 | 1 << 42
_COUNTERS = _LOWEST * (MODULUS - 1)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, paragraph_end: str = PARAGRAPH_END) -> Column:
    """The fingerprint of a text: an array of ``WIDTH`` counters and the paragraph count.

    Equal texts have equal fingerprints.  Null and empty texts have only zeros.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), paragraph_end), lambda x: x != "")

    def count(parts: Column) -> Column:
        counters = [_with(_hashes(parts, seed), _ones) for seed in range(SEEDS)]
        return F.concat(*counters, F.array(F.pmod(F.size(parts), F.lit(MODULUS))))

    return _with(parts, count)


def _hashes(parts: Column, seed: int) -> Column:
    return F.transform(parts, lambda x: F.xxhash64(F.lit(seed), x))


def _ones(hashes: Column) -> Column:
    """How many of the hashes have a one at each of their lower 63 bits."""

    def count(bit: Column) -> Column:
        def add(total: Column, x: Column) -> Column:
            ones = F.call_function("shiftright", x, bit).bitwiseAND(F.lit(_LOWEST))
            return (total + ones).bitwiseAND(F.lit(_COUNTERS))

        return F.aggregate(hashes, F.lit(0).cast("long"), add)

    def counter(place: int) -> Callable[[Column], Column]:
        return lambda x: F.shiftright(x, 21 * place).bitwiseAND(F.lit(MODULUS - 1)).cast("int")

    sums = F.transform(F.sequence(F.lit(0), F.lit(20)), count)
    return _with(sums, lambda x: F.concat(*[F.transform(x, counter(i)) for i in range(3)]))


def joined(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(MODULUS)))


def without(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` after its paragraphs ``b`` are deleted."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def _length(vector: Column) -> Column:
    """The estimated squared length of a multiset: the mean square of its signed counters."""
    half = MODULUS // 2

    def mean_square(counters: Column) -> Column:
        # Each paragraph adds 1 or -1 to a signed counter: twice its ones less the paragraphs.
        signed = F.zip_with(
            F.slice(counters, 1, WIDTH),
            F.array_repeat(F.element_at(counters, -1), WIDTH),
            lambda ones, n: 2 * ones - n,
        )
        return F.aggregate(signed, F.lit(0.0), lambda total, x: total + x * x) / WIDTH

    return _with(
        F.transform(vector, lambda x: F.when(x >= half, x - MODULUS).otherwise(x).cast("double")),
        mean_square,
    )


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about 0 for texts without a common paragraph."""

    def compare(lengths: Column) -> Column:
        both = lengths[0] + lengths[1]
        return F.when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - lengths[2] / both))

    lengths = F.array(_length(a), _length(b), _length(without(a, b)))
    return F.when(a == b, 1.0).otherwise(_with(lengths, compare))


def as_text(vector: Column) -> Column:
    """The fingerprint as hexadecimal digits, five a counter."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 5, "0")), "")


def with_next(
    docs: DataFrame,
    order: list[str],
    text: str,
    derived: dict[str, Callable[[Column], Column]],
    max_ranges: int = 65_536,
) -> DataFrame:
    """Adds ``next_<name>`` for ``text`` and each derived column: the row before in ``order``.

    The first row gets that of the last, so the rows form a ring in descending
    order.  ``derived`` names the columns of ``docs`` that functions of the
    text made.  The rows are cut into ranges of the first column of ``order``
    (a whole number) at its approximate quantiles; each range is sorted on its
    own, and a table of one row a range hands each range the last text of the
    one below it.
    """
    key = F.col(order[0])
    n_ranges = max(1, min(max_ranges, docs.agg(F.count(key)).first()[0] // 4000))
    steps = _constant([i / n_ranges for i in range(n_ranges)], "array<double>")
    cuts = docs.agg(F.percentile_approx(key, steps, 10 * n_ranges + 100)).first()[0]
    cuts = sorted(set(cuts or []))[1:]
    rows = docs.withColumn("_range", _ranges_below(key, cuts))

    last = rows.groupBy("_range").agg(F.max_by(text, F.struct(*order)).alias("_below"))
    above = last.select(
        F.pmod(F.col("_range") + 1, F.lit(len(cuts) + 1)).alias("_range"), "_below"
    )
    window = Window.partitionBy("_range").orderBy(*[F.col(x).asc_nulls_first() for x in order])
    found = rows.withColumn("_at", F.row_number().over(window))
    for name in [text, *derived]:
        found = found.withColumn(f"next_{name}", F.lag(name).over(window))
    found = found.join(above, "_range", "left")
    for name, make in {text: lambda x: x, **derived}.items():
        edge = F.when(F.col("_at") == 1, make(F.col("_below")))
        found = found.withColumn(f"next_{name}", edge.otherwise(F.col(f"next_{name}")))
    return found.drop("_range", "_at", "_below")


def _constant(values: list, kind: str) -> Column:
    """A long list as one constant."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def _ranges_below(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at or below ``key``; 0 for null.

    The cuts are searched in blocks, so a row looks at about twice the root of
    their number.
    """
    if not cuts:
        return F.lit(0)
    wide = round(len(cuts) ** 0.5)
    blocks = [cuts[i : i + wide] for i in range(0, len(cuts), wide)]
    heads = _constant([block[0] for block in blocks], "array<bigint>")
    block = F.size(F.filter(heads, lambda x: x <= key))
    inner = F.element_at(_constant(blocks, "array<array<bigint>>"), block)
    below = (block - 1) * wide + F.size(F.filter(inner, lambda x: x <= key))
    return F.when(key.isNull() | (key < cuts[0]), 0).otherwise(below)
