"""A clean analysis table from staged records.

Records staged again are merged, each country and commodity gets one spelling,
and numbers are typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.weight import lenient_weight
from tradewind.operators.ranking import top_one_per_group
from tradewind.schema import FIELD_NAMES
from tradewind.session import scratch_path

SPELLED = ("country", "commodity")


def distinct_trades(records: DataFrame) -> DataFrame:
    """The ten trade fields, ``record_id`` and ``copies`` of every different trade.

    Records that are equal in all ten fields are one trade, known by the
    ``record_id`` of the one staged first.
    """
    return (
        records.groupBy(*FIELD_NAMES)
        .agg(
            F.min(F.struct("loaded_at", "record_id")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(*FIELD_NAMES, "first.record_id", "copies")
    )


def _folded(spelling: Column) -> Column:
    return F.lower(F.trim(spelling))


def replaced_spellings(trades: DataFrame, name: str) -> DataFrame:
    """``(field, spelling, used)``: spellings of a column to replace, and by which.

    Spellings that differ only in case or in spaces at the ends are one name.
    The one that most trades have is used, ties to the smallest.
    """
    counts = trades.groupBy(F.col(name).alias("spelling")).agg(F.count(F.lit(1)).alias("trades"))
    counts = counts.withColumn("folded", _folded(F.col("spelling")))
    used = top_one_per_group(counts, "folded", "spelling", "trades").select(
        "folded", F.col("spelling").alias("used")
    )
    return (
        counts.join(used, "folded")
        .where("spelling <> used")
        .select(F.lit(name).alias("field"), "spelling", "used")
    )


def publish_clean_trades(records: DataFrame, path: str) -> None:
    """Writes the tables ``trades`` and ``spellings`` (see ``replaced_spellings``) below ``path``.

    A NULL country or commodity becomes ``''``.  ``trade_usd`` and ``weight``
    are whole numbers, NULL where the text is blank or none.
    """
    spark = records.sparkSession
    kept_path = scratch_path(spark, "distinct-trades")
    blanks = {name: F.coalesce(F.col(name), F.lit("")) for name in SPELLED}
    distinct_trades(records).withColumns(blanks).select(
        "record_id",
        "country",
        "year",
        "comm_code",
        "commodity",
        "flow",
        lenient_weight("trade_usd").alias("trade_usd"),
        lenient_weight("weight_kg").alias("weight"),
        "copies",
    ).write.parquet(kept_path)
    kept = spark.read.parquet(kept_path)

    country, commodity = (replaced_spellings(kept, name) for name in SPELLED)
    country.union(commodity).write.parquet(f"{path}/spellings")
    spellings = spark.read.parquet(f"{path}/spellings")

    clean = kept
    for name in SPELLED:
        replaced = spellings.where(F.col("field") == name).select(F.col("spelling").alias(name), "used")
        clean = clean.join(replaced, name, "left").withColumn(name, F.coalesce("used", name)).drop("used")
    clean.select(kept.columns).write.parquet(f"{path}/trades")


def read_clean_trades(spark: SparkSession, path: str) -> DataFrame:
    """The trades that ``publish_clean_trades`` wrote."""
    return spark.read.parquet(f"{path}/trades")
