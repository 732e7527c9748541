"""Reported totals against the sum of their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.weight import lenient_weight
from tradewind.schema import ALL_COMMODITIES_CODE

KEYS = ["country", "year", "flow"]


def reconcile_reported_totals(records: DataFrame) -> DataFrame:
    """``(country, year, flow, reported_usd, parts, parts_usd, difference_usd, status)``.

    The reported total is the record for all commodities together; its parts are
    all others of that country, year and flow.  Of records with one code only the
    last staged counts.  Countries are compared in lower case and without spaces
    at their ends.  ``status`` says how the total compares with its parts, or
    which of the two has no value.
    """
    texts = {x: F.coalesce(x, F.lit("")) for x in ("country", "year", "flow", "comm_code")}
    texts["country"] = F.lower(F.trim(texts["country"]))
    latest = (
        records.select(*[x.alias(name) for name, x in texts.items()], "loaded_at", "record_id", lenient_weight("trade_usd").alias("usd"))
        .groupBy(*KEYS, "comm_code")
        .agg(F.max(F.struct("loaded_at", "record_id", "usd")).alias("last"))
    )
    is_total = F.col("comm_code") == ALL_COMMODITIES_CODE
    sums = latest.groupBy(*KEYS).agg(
        F.max(F.when(is_total, F.col("last.usd"))).alias("reported_usd"),
        F.count(F.when(~is_total, 1)).alias("parts"),
        F.sum(F.when(~is_total, F.col("last.usd"))).alias("parts_usd"),
    )
    difference = F.col("reported_usd") - F.col("parts_usd")
    status = (
        F.when(F.col("reported_usd").isNull(), "no_total").when(F.col("parts_usd").isNull(), "no_parts")
        .when(difference == 0, "equal").when(difference > 0, "above").otherwise("below")
    )
    return sums.select("*", difference.alias("difference_usd"), status.alias("status"))


def write_disagreements(reconciled: DataFrame, path: str) -> None:
    """Writes the totals that differ from their parts, for correction."""
    reconciled.where(F.col("status").isin("above", "below")).write.parquet(path)
