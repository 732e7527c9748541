"""Queries over a data folder that write or estimate rather than just report.

Every function takes ``(spark, folder)``.  Those that write (loads, the
year-partitioned table, report text) put their output in a new folder below
the session's checkpoint folder and return a DataFrame read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import sketches
from tradewind.plans import clean_trades, export_links, lineitem, loading, price_index, reported_totals, reports
from tradewind.plans.record_queries import records, trades
from tradewind.plans.requests import requested_reports as answer_requests
from tradewind.plans.trade_totals import TradeTotals
from tradewind.schema import TRANSACTIONS
from tradewind.session import scratch_path
from tradewind.sources.report_text import write_report
from tradewind.sources.tables import read_table

# ------------------------------------------------------------------ estimates


def approx_commodity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Commodities holding at least 1% of the records, with estimated counts."""
    return sketches.heavy_hitters(
        records(spark, folder), "commodity", min_share=0.01, guard_share=0.009
    )


def approx_top_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """The most traded commodity, found with bounded memory."""
    return sketches.approx_top(records(spark, folder), "commodity")


def approx_distinct_commodities_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct commodities per year."""
    return sketches.approx_distinct_by(
        records(spark, folder), "year", "commodity", name="est_commodities"
    )


# ------------------------------------------------------------------- requests


def requested_reports(spark: SparkSession, folder: str) -> DataFrame:
    """An answer for every stored report request."""
    requests = read_table(spark, folder, "report_requests")
    return answer_requests(requests, trades(spark, folder))


# ---------------------------------------------------------- stand-in lineitem


def trades_from_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in trades built from the order-line tables."""
    return lineitem.read_stand_in_trades(spark, folder)


def trade_lines_from_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in trades as damaged semicolon lines."""
    return lineitem.trade_lines_from_trades(lineitem.read_stand_in_trades(spark, folder))


def parse_damaged_lineitem_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The damaged lines written as text, read back and parsed."""
    lines = lineitem.trade_lines_from_trades(lineitem.read_stand_in_trades(spark, folder))
    return lineitem.write_and_parse_lines(
        spark, lines, scratch_path(spark, "damaged-lines"), on_bad="null"
    )


def lineitem_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The eight reports over the stand-in trades, in one pass over the joins."""
    return lineitem.lineitem_reports(lineitem.read_stand_in_trades(spark, folder))


# ---------------------------------------------------------------- loading


def load_trade_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all lines twice into a new table; the table holds each line once."""
    table_path = scratch_path(spark, "trade-line-table")
    lines = read_table(spark, folder, "trade_lines")
    loading.load_trade_lines(spark, lines, table_path)
    loading.load_trade_lines(spark, lines, table_path)
    return loading.read_loaded_lines(spark, table_path)


def publish_trades_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the records partitioned by year and reads the table back."""
    path = scratch_path(spark, "trades-by-year")
    loading.publish_trades_by_year(records(spark, folder), path)
    return loading.read_trades_by_year(spark, path)


def publish_clean_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the records as clean trades and reads the table back."""
    path = scratch_path(spark, "clean-trades")
    clean_trades.publish_clean_trades(records(spark, folder), path)
    return clean_trades.read_clean_trades(spark, path)


def trade_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the yearly price index of every country and reads the table back."""
    path = scratch_path(spark, "price-index")
    price_index.trade_price_index(publish_clean_trades(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def trade_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """How demanding each country's exports are, and how demanding each code is to export."""
    return export_links.trade_complexity(export_links.export_links(publish_clean_trades(spark, folder)))


def related_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The five codes that the exporters of each code most often export too."""
    return export_links.related_exports(export_links.export_links(publish_clean_trades(spark, folder)))


def reconcile_reported_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compares every reported total with its parts and sets those that disagree aside."""
    path = scratch_path(spark, "reconciled-totals")
    reported_totals.reconcile_reported_totals(records(spark, folder)).write.parquet(f"{path}/all")
    reconciled = spark.read.parquet(f"{path}/all")
    reported_totals.write_disagreements(reconciled, f"{path}/disagreements")
    return reconciled


def refresh_trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the totals of files that an earlier load committed, then adds all others."""
    lines = read_table(spark, folder, "trade_lines")
    committed = read_table(spark, folder, "ingest_log").where("status = 'committed'")
    totals = TradeTotals(spark, scratch_path(spark, "trade-totals"))
    totals.refresh(lines.join(committed.select("source_file"), "source_file", "left_semi"))
    return totals.rows(newest=totals.refresh(lines))


def render_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes transactions per year as report text and reads the lines back."""
    path = scratch_path(spark, "report-text")
    write_report(reports.transactions_per_year(trades(spark, folder)), path, "year", TRANSACTIONS)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
