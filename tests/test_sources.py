"""Writing landed lines as text files and reading them back."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from tradewind.sources.landed import PART_LINES, lines_by_file, read_landed_lines, write_landed_lines

T = dt.datetime(2024, 1, 1)

# Lines made up for the test: a CRLF line, a blank line, a quoted separator,
# a repeated delivery, and a byte-order mark that does not open its file.
ROWS = [
    ("landing/2024-01-01/a.txt", 1, T, "A;2016;x;C;x;x;1;x;x;x\r"),
    ("landing/2024-01-01/a.txt", 2, T, ""),
    ("landing/2024-01-01/a.txt", 3, T, 'B;2016;x;"C;D";x;x;1;x;x;x'),
    ("landing/2024-01-01/a.txt", 3, T, 'B;2016;x;"C;D";x;x;1;x;x;x'),
    ("landing/2024-01-02/b.txt.gz", 1, T, "head"),
    ("landing/2024-01-02/b.txt.gz", 2, T, "\ufeffC;2016;x;C;x;x;1;x;x;x"),
]


def test_landed_lines_round_trip(spark, tmp_path):
    lines = spark.createDataFrame(ROWS, "source_file string, line_no bigint, landed_at timestamp, value string")
    path = str(tmp_path / "landed")
    write_landed_lines(lines, path)
    back = read_landed_lines(spark, path, with_source=True).collect()
    folder = [r.source_file.split("source_file=", 1)[1].split("/part-")[0] for r in back]
    got = sorted((unquote(unquote(f)), r.value) for f, r in zip(folder, back))
    expected = sorted({(s, v) for s, _, _, v in ROWS})
    assert got == expected


def test_compressed_landing(spark, tmp_path):
    lines = spark.createDataFrame(ROWS, "source_file string, line_no bigint, landed_at timestamp, value string")
    path = str(tmp_path / "gz")
    write_landed_lines(lines, path, compression="gzip")
    values = sorted(r.value for r in read_landed_lines(spark, path).collect())
    assert values == sorted({v for _, _, _, v in ROWS})


def test_lines_are_shuffled_once(spark):
    numbers = spark.range(0, 40 * PART_LINES, PART_LINES // 4).selectExpr("'a' as source_file", "id as line_no", "string(id) as value")
    found = lines_by_file(numbers.union(numbers))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    parts = [[int(r.value) for r in part] for part in found.rdd.glom().collect() if part]
    assert sorted(sum(parts, [])) == [r.line_no for r in numbers.collect()] and all(part == sorted(part) for part in parts)


def test_write_reports_one_folder_each(spark, tmp_path):
    import os

    import pytest

    from tradewind.sources.report_text import write_reports

    years = spark.createDataFrame([("2016", 2), ("", 1), (None, 4)], "year string, transactions bigint")
    tops = spark.createDataFrame([("Soy", 350)], "commodity string, total_weight bigint")
    out = str(tmp_path / "reports")
    write_reports({"per_year": (years, "year", "transactions"), "top": (tops, "commodity", "total_weight")}, out)

    def text(folder):
        part = [f for f in os.listdir(folder) if f.startswith("part-")]
        return open(os.path.join(folder, part[0]), encoding="utf-8").read()

    lines = text(f"{out}/per_year").split("\n")
    # A NULL key prints as '' too; lines with equal keys may come in any order.
    assert sorted(lines[:2]) == ["\t1", "\t4"] and lines[2:] == ["2016\t2", ""]
    assert text(f"{out}/top") == "Soy\t350\n"
    with pytest.raises(FileExistsError):
        write_reports({"top": (tops, "commodity", "total_weight")}, out)
