"""Whole jobs from landed text files to report files."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.conftest import write_text
from tradewind.plans import jobs

# Trade lines made up for the test; some are deliberately damaged.
LINES = [
    "Brazil;2016;x;Soy;x;x;200;x;x;x",
    "Brazil;2016;x;Soy;x;x;150;x;x;x",
    "Brazil;2015;x;Iron;x;x;900;x;x;x",
    "Chile;2016;x;Copper;x;x;300;x;x;x",
    "Chile;2016;x;Wine;x;x;;x;x;x",
    "Chile;2016;x;Ore: iron;x;x;1;x;x;x",
    "short;2005",
    "Peru;2014;x;Fish;x;x;12.5;x;x;x",
]


def _input(tmp_path, lines=LINES):
    folder = tmp_path / "landing" / "2024-01-01"
    write_text(folder, "a.txt", "".join(line + "\n" for line in lines[:4]))
    write_text(folder, "b.txt", "".join(line + "\n" for line in lines[4:]))
    return str(tmp_path / "landing")


def _report_text(path) -> list[str]:
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as handle:
        return handle.read().split("\n")


def test_top_country_job_writes_one_line(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = jobs.top_country_job(spark, _input(tmp_path), out).collect()
    # Brazil and Chile tie at three lines; the smaller key wins.
    assert [tuple(r) for r in rows] == [("Brazil", 3)]
    assert _report_text(out) == ["Brazil\t3", ""]


def test_per_year_job_writes_labels_in_year_order(spark, tmp_path):
    out = str(tmp_path / "out")
    jobs.heaviest_commodity_per_year_job(spark, _input(tmp_path), out, on_bad="null")
    assert _report_text(out) == [
        "2014\t : 0",
        "2015\tIron : 900",
        "2016\tSoy : 350",
        "",
    ]


def test_transactions_per_year_job(spark, tmp_path):
    out = str(tmp_path / "out")
    jobs.transactions_per_year_job(spark, _input(tmp_path), out)
    assert _report_text(out) == ["2014\t1", "2015\t1", "2016\t5", ""]


def test_existing_output_folder_is_refused(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    with pytest.raises(FileExistsError):
        jobs.top_commodity_job(spark, _input(tmp_path), str(out))
    assert os.listdir(out) == []


def test_bad_weight_fails_the_job_and_writes_nothing(spark, tmp_path):
    out = tmp_path / "out"
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.heaviest_commodity_job(spark, _input(tmp_path), str(out))
    assert not out.exists()


def test_all_reports_job_matches_the_single_jobs(spark, tmp_path):
    source = _input(tmp_path)
    out = tmp_path / "all"
    rows = jobs.all_reports_job(spark, source, str(out), country="Chile", year="2016", on_bad="null")
    got = {(r.report, r.key, r.detail, r.value) for r in rows.collect()}
    assert got == {
        ("top_country", "Brazil", None, 3),
        ("top_commodity_in_country", "Copper", None, 1),
        ("transactions_per_year", "2014", None, 1),
        ("transactions_per_year", "2015", None, 1),
        ("transactions_per_year", "2016", None, 5),
        ("top_commodity", "Soy", None, 2),
        ("top_commodity_in_year", "Soy", None, 2),
        ("top_commodity_in_country_year", "Copper", None, 1),
        ("heaviest_commodity", "Iron", None, 900),
        ("heaviest_commodity_per_year", "2014", "", 0),
        ("heaviest_commodity_per_year", "2015", "Iron", 900),
        ("heaviest_commodity_per_year", "2016", "Soy", 350),
    }
    folders = sorted(f for f in os.listdir(out) if f.startswith("report="))
    assert folders == sorted(f"report={name}" for name in {r[0] for r in got})
    assert _report_text(out / "report=transactions_per_year") == ["2014\t1", "2015\t1", "2016\t5", ""]
    assert _report_text(out / "report=heaviest_commodity_per_year") == [
        "2014\t : 0", "2015\tIron : 900", "2016\tSoy : 350", "",
    ]
    single = jobs.top_commodity_in_country_year_job(
        spark, source, str(tmp_path / "single"), country="Chile", year="2016"
    )
    assert [tuple(r) for r in single.collect()] == [("Copper", 1)]


def test_empty_input_gives_the_blank_winner(spark, tmp_path):
    source = write_text(tmp_path / "empty", "a.txt", "")
    rows = jobs.top_country_job(spark, source, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("", 0)]


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from tradewind.__main__ import main

    out = str(tmp_path / "cli")
    assert main(["heaviest_commodity", _input(tmp_path), out, "--on-bad", "null"]) == 0
    assert capsys.readouterr().out == "Iron\t900\n"
    assert _report_text(out) == ["Iron\t900", ""]



def test_header_lines_can_be_dropped_in_every_file(spark, tmp_path):
    header = "country;year;c2;commodity;c4;c5;weight;c7;c8;c9"
    folder = tmp_path / "hdr"
    write_text(folder, "a.txt", header + "\nBrazil;2016;x;A;x;x;1;x;x;x\n")
    write_text(folder, "b.txt", header + "\nChile;2016;x;B;x;x;5;x;x;x\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.heaviest_commodity_job(spark, str(folder), str(tmp_path / "o1"))
    rows = jobs.heaviest_commodity_job(spark, str(folder), str(tmp_path / "o2"), header_line=header)
    assert [tuple(r) for r in rows.collect()] == [("B", 5)]
    per_year = jobs.transactions_per_year_job(spark, str(folder), str(tmp_path / "o3"), header_line=header)
    assert [tuple(r) for r in per_year.collect()] == [("2016", 2)]


def test_a_repeated_job_reads_new_files(spark, tmp_path):
    from tradewind.plans import jobs

    names = (
        "top_country_job", "top_commodity_in_country_job", "transactions_per_year_job", "top_commodity_job",
        "top_commodity_in_year_job", "top_commodity_in_country_year_job", "heaviest_commodity_job",
        "heaviest_commodity_per_year_job", "all_reports_job",
    )
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.txt").write_text("Brazil;2016;x;Soy;x;x;1;x;x;x\n")
    before = {n: getattr(jobs, n)(spark, str(landing), str(tmp_path / f"{n}-1")).collect() for n in names}
    (landing / "b.txt").write_text("Brazil;2016;x;Soy;x;x;5;x;x;x\n")
    for name in names:
        assert getattr(jobs, name)(spark, str(landing), str(tmp_path / f"{name}-2")).collect() != before[name]
