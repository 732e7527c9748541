"""Stand-in trades built from order lines, so the reports run at any scale.

One trade per order line whose part, supplier and supplier nation exist:
country is the nation name, year the ship year, commodity the part name and
weight the quantity (a whole number, so sums are exact).  ``bucket`` (order
key mod 100) picks deterministic damage when the trades are rendered as text
lines, which exercises every line rule of the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.lines import lines_as_trades
from tradewind.plans import reports
from tradewind.sources.landed import read_landed_lines
from tradewind.sources.tables import read_table

# Parameters that exist in the stand-in data at every scale.
LINEITEM_COUNTRY = "NATION_19"
LINEITEM_YEAR = "1998"


def trades_from_lineitem(
    lineitem: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame
) -> DataFrame:
    """``(country, year, commodity, weight, bucket)``, one row per kept order line.

    The tiny nation table is joined to suppliers first; Catalyst prunes every
    unused column before the joins, and adaptive execution broadcasts a side
    only when its measured size is under the broadcast threshold.
    """
    supplier_nation = supplier.select("s_suppkey", "s_nationkey").join(
        nation.select("n_nationkey", "n_name"),
        F.col("s_nationkey") == F.col("n_nationkey"),
    )
    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_shipdate")
    joined = lines.join(
        supplier_nation, F.col("l_suppkey") == F.col("s_suppkey")
    ).join(part.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))
    return joined.select(
        F.col("n_name").alias("country"),
        F.year("l_shipdate").cast("string").alias("year"),
        F.col("p_name").alias("commodity"),
        F.col("l_quantity").cast("bigint").alias("weight"),
        (F.col("l_orderkey") % 100).cast("bigint").alias("bucket"),
    )


def trade_lines_from_trades(trades: DataFrame) -> DataFrame:
    """``value``: each stand-in trade as a semicolon line, damaged by bucket.

    Bucket 0 and 2 lose the tenth field, bucket 1 gains an eleventh, bucket 3
    gains trailing separators (still ten fields) and bucket 4 a blank weight.
    """
    bucket = F.col("bucket")
    weight_text = F.when(bucket == 4, F.lit("")).otherwise(F.col("weight").cast("string"))
    tail = (
        F.when(bucket == 0, F.lit(";x;x"))
        .when(bucket == 1, F.lit(";x;x;x;x"))
        .when(bucket == 2, F.lit(";x;x;"))
        .when(bucket == 3, F.lit(";x;x;x;;"))
        .otherwise(F.lit(";x;x;x"))
    )
    value = F.concat(
        F.col("country"), F.lit(";"), F.col("year"), F.lit(";x;"), F.col("commodity"),
        F.lit(";x;x;"), weight_text, tail,
    )
    return trades.select(value.alias("value"))


def read_stand_in_trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades_from_lineitem(
        read_table(spark, folder, "lineitem"),
        read_table(spark, folder, "part"),
        read_table(spark, folder, "supplier"),
        read_table(spark, folder, "nation"),
    )


def write_and_parse_lines(
    spark: SparkSession, lines: DataFrame, text_path: str, on_bad: str = "null"
) -> DataFrame:
    """Writes ``value`` lines as a text folder, reads it back and parses it.

    Returns ``(country, year, commodity, weight)`` of the well-formed lines.
    A NULL line cannot be written as text and is left out.
    """
    lines.where(F.col("value").isNotNull()).write.option("lineSep", "\n").text(text_path)
    return lines_as_trades(read_landed_lines(spark, text_path), on_bad=on_bad)


def lineitem_reports(
    trades: DataFrame, country: str = LINEITEM_COUNTRY, year: str = LINEITEM_YEAR
) -> DataFrame:
    """The eight reports over the stand-in trades, as ``(report, key, detail, value)``."""
    return reports.all_reports(trades, country, year)
