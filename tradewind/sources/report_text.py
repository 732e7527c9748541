"""The report text sink: ``key<TAB>value`` lines, in key order, in one file.

Keys are written byte for byte, with no quoting, escaping or trimming (unlike a
CSV writer), and a NULL key is written as ``''``.  The sink refuses an output
folder that already exists, before any work is done.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.labels import report_line
from tradewind.session import path_exists


def _check_absent(df: DataFrame, path: str) -> None:
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"output folder already exists: {path}")


def render_lines(df: DataFrame, key: str, value: Column | str) -> DataFrame:
    """``(key, line)`` with ``line = key<TAB>value``."""
    return df.select(
        F.coalesce(F.col(key), F.lit("")).alias("_key"),
        report_line(key, value).alias("line"),
    )


def write_report(df: DataFrame, path: str, key: str, value: Column | str) -> None:
    """Writes ``df`` as one text file of ``key<TAB>value`` lines sorted by key.

    Reports hold at most a handful of rows per key, so one output partition is
    cheap; the sort runs inside it.
    """
    _check_absent(df, path)
    (
        render_lines(df, key, value)
        .repartition(1)
        .sortWithinPartitions("_key")
        .select("line")
        .write.option("lineSep", "\n")
        .text(path)
    )


def write_reports(
    reports: Mapping[str, tuple[DataFrame, str, Column | str]], path: str
) -> None:
    """Writes several reports, each to ``path/<name>``; refuses an existing ``path``."""
    if not reports:
        return
    first_frame = next(iter(reports.values()))[0]
    _check_absent(first_frame, path)
    for name, (frame, key, value) in reports.items():
        write_report(frame, f"{path.rstrip('/')}/{name}", key, value)
