"""Trade totals that fall as well as rise, as records are corrected.

A record corrects those staged before it with the same country, year, commodity
code and flow.  For every country, year and flow, Spark keeps the records in force,
one for each commodity code, as the state of a stream.  Each micro-batch appends
what it changes in the totals: the new records' values, less those of the records
that they replace.  The totals are the sums of all changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tradewind.functions.weight import lenient_weight
from tradewind.schema import ALL_COMMODITIES_CODE
from tradewind.streaming.stream_load import start_append

KEYS = ["country", "year", "flow"]
_SUMS = ["records", "corrected", "total_usd", "usd_values", "total_weight", "weight_values"]
CHANGES_SCHEMA = ", ".join([f"{x} string" for x in KEYS] + [f"{x} bigint" for x in _SUMS])
_VALUES = _SUMS[2:]
_RECORD = ["comm_code", "staged_us", "record_id", *_VALUES]
_STATE = "comm_code array<string>, " + ", ".join(f"{x} array<long>" for x in _RECORD[1:])


def _change(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """What the new records of one country, year and flow change in its totals."""
    in_force = {code: record for code, *record in zip(*state.get, strict=True)} if state.exists else {}
    before, n, changes = len(in_force), 0, [0] * len(_VALUES)
    for batch in batches:
        n += len(batch)
        for code, *record in zip(*(batch[x].tolist() for x in _RECORD), strict=True):
            old = in_force.get(code)
            if old is None or record[:2] > old[:2]:
                in_force[code] = record
                gone = old[2:] if old else [0] * len(_VALUES)
                changes = [x + new - less for x, new, less in zip(changes, record[2:], gone, strict=True)]
    state.update((list(in_force), *map(list, zip(*in_force.values(), strict=True))))
    first = len(in_force) - before
    yield pd.DataFrame([[*key, first, n - first, *changes]], columns=[*KEYS, *_SUMS])


def _value(raw: str, name: str) -> list[Column]:
    """A usable value and a one, or else two zeros, for sums that are null without any."""
    value = lenient_weight(raw)
    return [F.coalesce(value, F.lit(0)).alias(f"total_{name}"), value.isNotNull().cast("long").alias(f"{name}_values")]


def start_corrected_totals(records: DataFrame, table_path: str, available_now: bool = True) -> StreamingQuery:
    """Starts keeping the totals of the streaming ``records`` in the table at ``table_path``.

    Records for all commodities together are left out.  Values that are blank or
    no whole numbers add nothing.  The order in which records come doesn't matter.
    """
    texts = [F.coalesce(x, F.lit("")).alias(x) for x in (*KEYS, "comm_code")]
    typed = records.select(
        *texts,
        # A record without a time comes before all others.
        F.coalesce(F.unix_micros("loaded_at"), F.lit(-(2**63))).alias("staged_us"),
        "record_id",
        *_value("trade_usd", "usd"),
        *_value("weight_kg", "weight"),
    ).where(F.col("comm_code") != ALL_COMMODITIES_CODE)
    changes = typed.groupBy(*KEYS).applyInPandasWithState(
        _change, CHANGES_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    return start_append(changes, table_path, "changes", available_now)


def read_corrected_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """``(country, year, flow, records, corrected, total_usd, total_weight)`` as of the last micro-batch.

    ``records`` are in force and ``corrected`` no longer.  A total is NULL if no
    record in force has a value for it.
    """
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(f"{table_path}/changes")
    sums = changes.groupBy(*KEYS).agg(*[F.sum(x).alias(x) for x in _SUMS])
    return sums.select(
        *KEYS,
        "records",
        "corrected",
        F.when(F.col("usd_values") > 0, F.col("total_usd")).alias("total_usd"),
        F.when(F.col("weight_values") > 0, F.col("total_weight")).alias("total_weight"),
    )
