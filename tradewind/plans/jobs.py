"""Whole jobs: from a folder of landed text files to report files.

Each job takes an input folder and an output folder.  It refuses an output
folder that already exists before reading anything, reads every file below
the input folder, drops lines equal to ``header_line`` when one is given
(otherwise header lines are data), keeps the lines with exactly ten fields,
computes its report, and only then writes one ``key<TAB>value`` line
per row, in key order, into one file.  A bad weight under ``on_bad='error'``
fails the job while the report is computed, so nothing is written.

Each job returns its report rows, read from a small table below the session's
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import report_line, winner_label
from tradewind.operators.lines import lines_as_trades
from tradewind.plans import reports
from tradewind.schema import DEFAULT_COUNTRY, DEFAULT_YEAR, TOTAL_WEIGHT, TRANSACTIONS
from tradewind.session import path_exists, scratch_path
from tradewind.sources.landed import read_landed_lines
from tradewind.sources.report_text import write_report


def _refuse_existing(spark: SparkSession, output_path: str) -> None:
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")


def _settle(df: DataFrame) -> DataFrame:
    """Computes a small report once, into a new scratch folder, and reads it from there.

    Any error surfaces before the first byte of output is written, the write
    doesn't recompute the report, and a later run of the same job reads its
    input again instead of an earlier run's answer.
    """
    path = scratch_path(df.sparkSession, "report-rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    report: Callable[[DataFrame], DataFrame],
    key: str,
    value: Column | str,
    on_bad: str = "error",
    header_line: str | None = None,
) -> DataFrame:
    _refuse_existing(spark, output_path)
    lines = read_landed_lines(spark, input_path, header_line=header_line)
    trades = lines_as_trades(lines, on_bad=on_bad)
    result = _settle(report(trades))
    write_report(result, output_path, key, value)
    return result


def top_country_job(
    spark: SparkSession, input_path: str, output_path: str, header_line: str | None = None
) -> DataFrame:
    """Report file naming the country with the most transactions."""
    return _run(
        spark, input_path, output_path, reports.top_country, "country", TRANSACTIONS,
        header_line=header_line,
    )


def top_commodity_in_country_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    country: str = DEFAULT_COUNTRY,
    header_line: str | None = None,
) -> DataFrame:
    """Report file naming the most traded commodity in one country."""
    return _run(
        spark, input_path, output_path,
        lambda t: reports.top_commodity_in_country(t, country), "commodity", TRANSACTIONS,
        header_line=header_line,
    )


def transactions_per_year_job(
    spark: SparkSession, input_path: str, output_path: str, header_line: str | None = None
) -> DataFrame:
    """Report file with the number of transactions in each year."""
    return _run(
        spark, input_path, output_path, reports.transactions_per_year, "year", TRANSACTIONS,
        header_line=header_line,
    )


def top_commodity_job(
    spark: SparkSession, input_path: str, output_path: str, header_line: str | None = None
) -> DataFrame:
    """Report file naming the most traded commodity overall."""
    return _run(
        spark, input_path, output_path, reports.top_commodity, "commodity", TRANSACTIONS,
        header_line=header_line,
    )


def top_commodity_in_year_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    year: str = DEFAULT_YEAR,
    header_line: str | None = None,
) -> DataFrame:
    """Report file naming the most traded commodity in one year."""
    return _run(
        spark, input_path, output_path,
        lambda t: reports.top_commodity_in_year(t, year), "commodity", TRANSACTIONS,
        header_line=header_line,
    )


def top_commodity_in_country_year_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    country: str = DEFAULT_COUNTRY,
    year: str = DEFAULT_YEAR,
    header_line: str | None = None,
) -> DataFrame:
    """Report file naming the most traded commodity in one country and year."""
    return _run(
        spark, input_path, output_path,
        lambda t: reports.top_commodity_in_country_year(t, country, year), "commodity", TRANSACTIONS,
        header_line=header_line,
    )


def heaviest_commodity_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    on_bad: str = "error",
    header_line: str | None = None,
) -> DataFrame:
    """Report file naming the commodity with the largest total weight."""
    return _run(
        spark, input_path, output_path, reports.heaviest_commodity, "commodity", TOTAL_WEIGHT, on_bad,
        header_line=header_line,
    )


def heaviest_commodity_per_year_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    on_bad: str = "error",
    header_line: str | None = None,
) -> DataFrame:
    """Report file of ``year<TAB>commodity : total`` lines, one per year."""
    return _run(
        spark, input_path, output_path, reports.heaviest_commodity_per_year, "year",
        winner_label("commodity", TOTAL_WEIGHT), on_bad, header_line=header_line,
    )


def all_reports_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    country: str = DEFAULT_COUNTRY,
    year: str = DEFAULT_YEAR,
    on_bad: str = "error",
    header_line: str | None = None,
) -> DataFrame:
    """All eight reports from one reading of the input, each in ``output/report=<name>``.

    Returns ``(report, key, detail, value)``.  All eight reports come from one
    scan of the input (see :func:`tradewind.plans.reports.all_reports`); the
    small result is kept, and one partitioned write then produces all eight
    report folders, each one file of ``key<TAB>value`` lines in key order.
    """
    _refuse_existing(spark, output_path)
    lines = read_landed_lines(spark, input_path, header_line=header_line)
    trades = lines_as_trades(lines, on_bad=on_bad)
    result = _settle(reports.all_reports(trades, country, year))
    per_year = F.col("report") == F.lit("heaviest_commodity_per_year")
    value = F.when(per_year, winner_label("detail", "value")).otherwise(
        F.col("value").cast("string")
    )
    (
        result.select(
            "report",
            F.coalesce(F.col("key"), F.lit("")).alias("_key"),
            report_line("key", value).alias("line"),
        )
        .repartition(1)
        .sortWithinPartitions("report", "_key")
        .select("report", "line")
        .write.partitionBy("report")
        .option("lineSep", "\n")
        .text(output_path)
    )
    return result
