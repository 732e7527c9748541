"""Table-level operators on small built rows, odd values included."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.conftest import write_text
from tradewind.operators import (
    cast_weight,
    count_by,
    label_winners,
    top_one,
    top_one_per_group,
    weight_by,
)
from tradewind.sources import read_delimited


def test_cast_weight_modes(spark):
    df = spark.createDataFrame([(1, "007"), (2, ""), (3, None), (4, "1,250")], "id int, weight_kg string")
    assert [tuple(r) for r in cast_weight(df, on_bad="null").orderBy("id").collect()] == [
        (1, 7), (2, None), (3, None), (4, None)
    ]
    with pytest.raises((PySparkException, Py4JJavaError)):
        cast_weight(df).collect()
    assert cast_weight(df).where("id < 4").count() == 3


def test_null_keys_join_the_blank_group(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("a", None)], "k string, weight bigint")
    assert sorted(tuple(r) for r in count_by(df, "k").collect()) == [("", 2), ("a", 1)]
    assert sorted(tuple(r) for r in weight_by(df, "k").collect()) == [("", 3), ("a", None)]


def test_winners_skip_non_positive_and_null_measures(spark):
    df = spark.createDataFrame(
        [("g1", "b", 5), ("g1", "a", 5), ("g2", "x", -1), ("g2", "y", None), ("g3", "z", 0)],
        "g string, k string, m bigint",
    )
    assert tuple(top_one(df, "k", "m").first()) == ("a", 5)
    assert sorted(tuple(r) for r in top_one_per_group(df, "g", "k", "m").collect()) == [
        ("g1", "a", 5), ("g2", "", 0), ("g3", "", 0)
    ]
    nothing = df.where("m < 0")
    assert [tuple(r) for r in top_one(nothing, "k", "m").collect()] == [("", 0)]


def test_weight_overflow_is_an_error(spark):
    df = spark.createDataFrame([("a", 9223372036854775000), ("a", 1000)], "k string, weight bigint")
    with pytest.raises((PySparkException, Py4JJavaError)):
        weight_by(df, "k").collect()


def test_label_winners(spark):
    df = spark.createDataFrame([("2016", "Ore: iron", 100), ("2015", "", 0)], "year string, commodity string, total_weight bigint")
    assert [r.label for r in label_winners(df).collect()] == ["Ore: iron : 100", " : 0"]


def test_read_delimited(spark, tmp_path):
    folder = write_text(tmp_path / "d", "a.txt", "a;b;;\n;\n")
    assert sorted(r.fields for r in read_delimited(spark, folder).collect()) == [[""], ["a", "b"]]
