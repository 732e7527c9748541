"""Streaming loads and running reports over landed line records.

Records land in waves; each wave is followed by a run of the stream that
stops when it has consumed everything, and the next wave restarts it from its
checkpoint.  A line delivered twice lands once in each of two waves.
"""

from __future__ import annotations

import datetime as dt

from tradewind.operators.lines import lines_as_trades
from tradewind.plans import reports
from tradewind.schema import TRADE_LINES_SCHEMA
from tradewind.streaming import (
    read_corrected_totals,
    start_corrected_totals,
)


def _t(day):
    return dt.datetime(2024, 1, day, 12, 0, 0)


# Landed lines made up for the test; one line is delivered twice, some are damaged.
WAVES = [
    [
        ("f/1.txt", 1, _t(1), "Chile;2016;x;Copper;x;x;300;x;x;x"),
        ("f/1.txt", 2, _t(1), "Chile;2016;x;Copper;x;x;300;x;x;x"),
        ("f/1.txt", 3, _t(1), "Peru;2015;x;Fish;x;x;12.5;x;x;x"),
    ],
    [
        ("f/1.txt", 2, _t(1), "Chile;2016;x;Copper;x;x;300;x;x;x"),
        ("f/2.txt", 1, _t(2), "Brazil;2016;x;Soy;x;x;400;x;x;x"),
        ("f/2.txt", 2, _t(2), "short"),
    ],
    [
        ("f/3.txt", 1, _t(3), "Brazil;2014;x;Soy;x;x;1;x;x;x"),
        ("f/3.txt", 2, _t(3), "Brazil;2016;x;Soy;x;x;;x;x;x"),
    ],
]


def _batch_trades(spark):
    rows = sorted({(r[0], r[1]): r for wave in WAVES for r in wave}.values())
    return lines_as_trades(spark.createDataFrame(rows, TRADE_LINES_SCHEMA), on_bad="null")


# Staged records made up for the test: country, year, code, flow, value, weight, day staged.
RECORDS = [
    [(1, "Peru", "2016", "01", "Export", "100", "9007199254740993", 2), (2, "Peru", "2016", "02", "Export", "50", "x", 2)],
    [(3, "Peru", "2016", "01", "Export", "30", "7", 3), (4, "Peru", "2016", "02", "Export", "999", "9", 1)],
    [(5, "Peru", "2016", "02", "Export", "", None, 4), (6, "Peru", "2016", "TOTAL", "Export", "80", "7", 4),
     (7, None, "2016", "01", "Export", "n/a", "", 4)],
]


def test_totals_fall_when_records_are_corrected(spark, tmp_path):
    staging, table = str(tmp_path / "staging"), str(tmp_path / "table")
    schema = "record_id bigint, country string, year string, comm_code string, flow string, trade_usd string, weight_kg string, loaded_at timestamp"
    seen = []
    for i, wave in enumerate(RECORDS):
        spark.createDataFrame([(*r[:-1], _t(r[-1])) for r in wave], schema).write.parquet(f"{staging}/{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(staging)
        start_corrected_totals(stream, table).awaitTermination()
        seen.append(sorted(tuple(r) for r in read_corrected_totals(spark, table).collect()))
    assert seen == [
        [("Peru", "2016", "Export", 2, 0, 150, 9007199254740993)],
        [("Peru", "2016", "Export", 2, 2, 80, 7)],
        [("", "2016", "Export", 1, 0, None, None), ("Peru", "2016", "Export", 2, 3, 30, 7)],
    ]


def test_a_batch_changes_each_total_once(spark, tmp_path):
    staging, table = str(tmp_path / "staging"), str(tmp_path / "table")
    rows = spark.range(600).selectExpr(
        "id as record_id", "'Peru' as country", "'2016' as year", "cast(id % 300 as string) as comm_code", "'Export' as flow",
        "'2' as trade_usd", "cast(id as string) as weight_kg", "timestamp_micros(id) as loaded_at",
    )
    rows.write.parquet(staging)
    start_corrected_totals(spark.readStream.schema(rows.schema).parquet(staging), table).awaitTermination()
    assert spark.read.parquet(f"{table}/changes").count() == 1
    found = [tuple(r) for r in read_corrected_totals(spark, table).collect()]
    assert found == [("Peru", "2016", "Export", 300, 300, 600, sum(range(300, 600)))]
