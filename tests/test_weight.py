"""The weight rule: integers only, blank is missing, bad values NULL or errors."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tradewind.functions.weight import lenient_weight, strict_weight, weight_kind

# Weight texts made up for the test, many deliberately malformed.
CASES = [
    (None, None, "null"),
    ("", None, "blank"),
    ("0", 0, "zero"),
    ("7", 7, "positive"),
    ("+7", 7, "positive"),
    ("007", 7, "positive"),
    ("-9", -9, "negative"),
    ("-2147483648", -2147483648, "negative"),
    ("2147483647", 2147483647, "positive"),
    ("2147483648", 2147483648, "beyond_32_bit"),
    ("9000000000000", 9000000000000, "beyond_32_bit"),
    ("9223372036854775807", 9223372036854775807, "beyond_32_bit"),
    ("9223372036854775808", None, "bad"),
    (" 8", None, "bad"),
    ("8 ", None, "bad"),
    ("8\n", None, "bad"),
    ("12.5", None, "bad"),
    ("1,250", None, "bad"),
    ("n/a", None, "bad"),
    ("+", None, "bad"),
    ("١٢", None, "bad"),
    ("７", None, "bad"),
]


def test_lenient_weight_and_kind(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in CASES], "raw string")
    rows = df.select(
        "raw", lenient_weight("raw").alias("w"), weight_kind("raw").alias("k")
    ).collect()
    assert [(r.raw, r.w, r.k) for r in rows] == CASES


def test_strict_weight_accepts_good_and_blank_values(spark):
    good = [(raw,) for raw, value, kind in CASES if kind != "bad"]
    df = spark.createDataFrame(good, "raw string")
    got = [r.w for r in df.select(strict_weight("raw").alias("w")).collect()]
    assert got == [value for raw, value, kind in CASES if kind != "bad"]


@pytest.mark.parametrize("bad", ["12.5", " 8", "n/a", "9223372036854775808"])
def test_strict_weight_fails_the_query_on_a_bad_value(spark, bad):
    df = spark.createDataFrame([("5",), (bad,)], "raw string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.select(strict_weight("raw")).collect()
