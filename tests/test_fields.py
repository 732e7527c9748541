"""Splitting lines into fields and the ten-field check."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradewind.functions.fields import field_count, split_fields
from tradewind.operators.lines import keep_well_formed, split_lines

# Lines made up for the test, several deliberately damaged.
CASES = [
    ("Brazil;2015;x;Coffee;x;x;10;x;x;x", 10),
    ("last-field-blank;2002;x;A;x;x;1;x;x;", 9),
    ("trailing-delimiters;2003;x;A;x;x;1;x;x;x;;", 10),
    ("eleven-fields;2004;x;A;x;x;junk;x;x;x;x", 11),
    ("short;2005", 2),
    ('quoted-delimiter;2006;x;"A;B";x;x;1;x;x;x', 11),
    ('quotes-kept;2007;x;"A";x;x;9;x;x;x', 10),
    (";2008;x;A;x;x;1;x;x;x", 10),
    ("", 1),
    (";;;;;;;;;", 1),
    ("a;b;c;d;e;f;g;h;i;\r", 10),
    ("a;b;c;d;e;f;g;h;i;j\r", 10),
    ("\ufeffa;b;c;d;e;f;g;h;i;j", 10),
]


def test_field_counts(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    got = dict(
        df.select("value", field_count(split_fields("value")).alias("n")).collect()
    )
    assert got == {v: n for v, n in CASES}


def test_joined_fields_give_the_value_without_trailing_separators(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    rows = df.select(
        "value", F.array_join(split_fields("value"), ";").alias("joined")
    ).collect()
    for row in rows:
        assert row.joined == row.value.rstrip(";")


def test_fields_keep_spaces_and_carriage_returns(spark):
    df = spark.createDataFrame([(" a ;b\r;;",)], "value string")
    assert df.select(split_fields("value").alias("f")).first().f == [" a ", "b\r"]


def test_keep_well_formed_never_raises_on_short_lines(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "value string")
    kept = {r.value for r in keep_well_formed(split_lines(df)).collect()}
    assert kept == {v for v, n in CASES if n == 10}
