"""The eight reports on small landed text files, one case per edge.

Each fixture is written as a real text file and read back through the
landing reader, so line splitting, the ten-field check and the weight rule
are all exercised.  Unread fields hold ``x``; parameters are the report
defaults, ``country='Brazil'`` and ``year='2016'``.
"""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.conftest import write_text
from tradewind.operators.lines import lines_as_trades
from tradewind.plans import reports
from tradewind.schema import DEFAULT_HEADER_LINE
from tradewind.sources.landed import read_landed_lines

# Trade lines made up for the test; some are deliberately damaged.
FIXTURES = {
    "basic": [
        "Brazil;2015;x;Coffee;x;x;10;x;x;x",
        "Brazil;2015;x;Coffee;x;x;20;x;x;x",
        "Brazil;2016;x;Coffee;x;x;30;x;x;x",
        "Brazil;2016;x;Soy;x;x;200;x;x;x",
        "Brazil;2016;x;Soy;x;x;150;x;x;x",
        "Brazil;2015;x;Iron;x;x;900;x;x;x",
        "Chile;2015;x;Copper;x;x;40;x;x;x",
        "Chile;2015;x;Copper;x;x;50;x;x;x",
        "Chile;2015;x;Copper;x;x;60;x;x;x",
        "Chile;2016;x;Copper;x;x;300;x;x;x",
        "Chile;2016;x;Wine;x;x;1;x;x;x",
        "Chile;2016;x;Wine;x;x;2;x;x;x",
        "Chile;2016;x;Wine;x;x;3;x;x;x",
    ],
    "arity": [
        "plain;2001;x;A;x;x;1;x;x;x",
        "last-field-blank;2002;x;A;x;x;1;x;x;",
        "trailing-delimiters;2003;x;A;x;x;1;x;x;x;;",
        "eleven-fields;2004;x;A;x;x;junk;x;x;x;x",
        "short;2005",
        'quoted-delimiter;2006;x;"A;B";x;x;1;x;x;x',
        'quotes-kept;2007;x;"A";x;x;9;x;x;x',
        ";2008;x;A;x;x;1;x;x;x",
        "",
        ";;;;;;;;;",
    ],
    "exact_match": [
        "Brazil;2016;x;A;x;x;1;x;x;x",
        "brazil;2016;x;A;x;x;1;x;x;x",
        "Brazil ;2016;x;A;x;x;1;x;x;x",
        "Brazil;02016;x;A;x;x;1;x;x;x",
    ],
    "ties": [
        "Chile;2016;x;apple;x;x;5;x;x;x",
        "Peru;2016;x;Água;x;x;5;x;x;x",
        "Brazil;2016;x;Zinc;x;x;5;x;x;x",
    ],
    "non_positive": [
        "Chile;2016;x;A;x;x;0;x;x;x",
        "Chile;2016;x;B;x;x;+4;x;x;x",
        "Chile;2016;x;B;x;x;-9;x;x;x",
    ],
    "empty": [],
    "header": [
        "country;year;c2;commodity;c4;c5;weight;c7;c8;c9",
        "Brazil;2016;x;A;x;x;1;x;x;x",
    ],
    "blank_weight": [
        "Brazil;2015;x;A;x;x;;x;x;x",
        "Brazil;2016;x;A;x;x;;x;x;x",
        "Brazil;2016;x;B;x;x;7;x;x;x",
    ],
    "bad_weight": [
        "Brazil;2016;x;A;x;x;12.5;x;x;x",
        "Brazil;2016;x;A;x;x; 8;x;x;x",
        "Brazil;2016;x;B;x;x;007;x;x;x",
    ],
    "colon": [
        "Brazil;2016;x;Ore: iron;x;x;100;x;x;x",
        "Brazil;2016;x;Soy;x;x;1;x;x;x",
    ],
    "overflow": [
        "Brazil;2016;x;Iron;x;x;2000000000;x;x;x",
        "Brazil;2016;x;Iron;x;x;2000000000;x;x;x",
        "Brazil;2016;x;Soy;x;x;1;x;x;x",
    ],
}

REPORTS = {
    "Q1": reports.top_country,
    "Q2": reports.top_commodity_in_country,
    "Q3": reports.transactions_per_year,
    "Q4": reports.top_commodity,
    "Q5": reports.top_commodity_in_year,
    "Q6": reports.top_commodity_in_country_year,
    "Q7": reports.heaviest_commodity,
    "Q8": reports.heaviest_commodity_per_year,
}

RAISES = "raises"

EXPECTED = [
    ("basic", "Q1", None, [("Chile", 7)]),
    ("basic", "Q2", None, [("Coffee", 3)]),
    ("basic", "Q3", None, [("2015", 6), ("2016", 7)]),
    ("basic", "Q4", None, [("Copper", 4)]),
    ("basic", "Q5", None, [("Wine", 3)]),
    ("basic", "Q6", None, [("Soy", 2)]),
    ("basic", "Q7", None, [("Iron", 900)]),
    ("basic", "Q8", None, [("2015", "Iron", 900), ("2016", "Soy", 350)]),
    ("arity", "Q3", None, [("2001", 1), ("2003", 1), ("2007", 1), ("2008", 1)]),
    ("arity", "Q7", None, [('"A"', 9)]),
    ("exact_match", "Q2", None, [("A", 2)]),
    ("exact_match", "Q5", None, [("A", 3)]),
    ("exact_match", "Q6", None, [("A", 1)]),
    ("ties", "Q1", None, [("Brazil", 1)]),
    ("ties", "Q4", None, [("Zinc", 1)]),
    ("ties", "Q7", None, [("Zinc", 5)]),
    ("ties", "Q8", None, [("2016", "Zinc", 5)]),
    ("non_positive", "Q2", None, [("", 0)]),
    ("non_positive", "Q7", None, [("", 0)]),
    ("non_positive", "Q8", None, [("2016", "", 0)]),
    ("empty", "Q1", None, [("", 0)]),
    ("empty", "Q3", None, []),
    ("empty", "Q8", None, []),
    ("header", "Q3", None, [("2016", 1), ("year", 1)]),
    ("header", "Q7", None, RAISES),
    ("header", "Q3", "header_line", [("2016", 1)]),
    ("header", "Q7", "header_line", [("A", 1)]),
    ("blank_weight", "Q7", None, [("B", 7)]),
    ("blank_weight", "Q8", None, [("2015", "", 0), ("2016", "B", 7)]),
    ("bad_weight", "Q4", None, [("A", 2)]),
    ("bad_weight", "Q7", None, RAISES),
    ("bad_weight", "Q8", None, RAISES),
    ("bad_weight", "Q7", "on_bad_null", [("B", 7)]),
    ("colon", "Q7", None, [("Ore: iron", 100)]),
    ("colon", "Q8", None, [("2016", "Ore: iron", 100)]),
    ("overflow", "Q7", None, [("Iron", 4000000000)]),
    ("overflow", "Q8", None, [("2016", "Iron", 4000000000)]),
]


def _landed(tmp_path, fixture: str) -> str:
    lines = FIXTURES[fixture]
    text = "".join(line + "\n" for line in lines)
    return write_text(tmp_path / fixture, "part.txt", text)


@pytest.mark.parametrize("fixture,report,option,expected", EXPECTED)
def test_fixture_report(spark, tmp_path, fixture, report, option, expected):
    header = "country;year;c2;commodity;c4;c5;weight;c7;c8;c9" if option == "header_line" else None
    on_bad = "null" if option == "on_bad_null" else "error"
    lines = read_landed_lines(spark, _landed(tmp_path, fixture), header_line=header)
    result = REPORTS[report](lines_as_trades(lines, on_bad=on_bad))
    if expected == RAISES:
        with pytest.raises((PySparkException, Py4JJavaError)):
            result.collect()
    else:
        assert [tuple(r) for r in result.collect()] == expected


def test_carriage_returns_stay_in_the_last_field(spark, tmp_path):
    # A CRLF file: the '\r' is part of each line, so a line whose tenth field
    # is blank still has ten fields ('\r' is its tenth field).
    text = "A;2016;x;C;x;x;1;x;x;x\r\nB;2016;x;C;x;x;1;x;x;\r\n"
    folder = write_text(tmp_path / "crlf", "part.txt", text)
    lines = read_landed_lines(spark, folder)
    assert sorted(r.value for r in lines.collect()) == [
        "A;2016;x;C;x;x;1;x;x;x\r",
        "B;2016;x;C;x;x;1;x;x;\r",
    ]
    assert reports.top_country(lines_as_trades(lines)).collect()[0][0] == "A"


def test_byte_order_mark_and_gzip(spark, tmp_path):
    import gzip

    folder = tmp_path / "gz"
    folder.mkdir()
    # The mark that opens the file is dropped; the one on the second line stays.
    body = "\ufeffBrazil;2016;x;A;x;x;1;x;x;x\n\ufeffBrazil;2016;x;A;x;x;2;x;x;x\n"
    (folder / "part.txt.gz").write_bytes(gzip.compress(body.encode("utf-8")))
    trades = lines_as_trades(read_landed_lines(spark, str(folder)))
    countries = sorted(r.country for r in trades.collect())
    assert countries == ["Brazil", "\ufeffBrazil"]


def test_read_trades_chains_the_line_rules(spark, tmp_path):
    from tradewind.sources.landed import read_trades

    text = "a|2016|x|C|x|x|7|x|x|x\nb|2016|x|C|x|x|n/a|x|x|x\nshort|1\n"
    folder = write_text(tmp_path / "pipes", "part.txt", text)
    rows = read_trades(spark, folder, on_bad="null", sep="|").collect()
    assert sorted(tuple(r) for r in rows) == [("a", "2016", "C", 7), ("b", "2016", "C", None)]


def test_default_header_is_dropped_only_when_exact(spark, tmp_path):
    text = (
        DEFAULT_HEADER_LINE + "\n" + DEFAULT_HEADER_LINE + "\r\n" + "A;2016;x;C;x;x;1;x;x;x\n"
    )
    folder = write_text(tmp_path / "hdr", "part.txt", text)
    kept = read_landed_lines(spark, folder, header_line=DEFAULT_HEADER_LINE).collect()
    assert sorted(r.value for r in kept) == [
        "A;2016;x;C;x;x;1;x;x;x",
        DEFAULT_HEADER_LINE + "\r",
    ]


def test_glob_and_nested_folders(spark, tmp_path):
    write_text(tmp_path / "land" / "2024-01-01", "a.txt", "A;2016;x;C;x;x;1;x;x;x\n")
    write_text(tmp_path / "land" / "2024-01-02", "b.txt", "B;2016;x;C;x;x;1;x;x;x\n")
    write_text(tmp_path / "land" / "2024-01-02" / "deeper", "c.txt", "B;2016;x;C;x;x;1;x;x;x\n")
    everything = lines_as_trades(read_landed_lines(spark, str(tmp_path / "land")))
    assert tuple(reports.top_country(everything).first()) == ("B", 2)
    one_day = lines_as_trades(read_landed_lines(spark, str(tmp_path / "land" / "2024-01-01*")))
    assert tuple(reports.top_country(one_day).first()) == ("A", 1)
