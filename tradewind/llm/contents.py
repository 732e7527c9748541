"""Digests of document texts, and one row per distinct text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.filters import build_filter, may_hold

#: Texts that a task works on at once.
_TEXTS = 500


def text_key(text: Column) -> Column:
    """The first 16 bytes of a text's SHA-256; a null text has the empty text's key."""
    digest = F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)
    return F.unhex(F.substring(digest, 1, 32))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``_TEXTS``, as working on texts takes several times their memory."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), _TEXTS):
            yield batch.slice(start, _TEXTS)


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Python gets texts in batches of up to ``_TEXTS`` from queries that run in this block.

    Spark's usual batch of 10,000 rows is held several times over, by the
    executor and by each of its Python workers.  The setting is put back after.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(_TEXTS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def distinct_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``text_key``, ``text`` and ``copies`` for every different text.

    Copies are merged on the side of the scan first, so a text that a third of
    all documents share reaches the shuffle once per input partition.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(text_key(text).alias("text_key"), text.alias("text"))
        .groupBy("text_key")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )


def chosen_texts(docs: DataFrame, keys: DataFrame, text_col: str = "text") -> DataFrame:
    """``text_key`` and ``text`` of the texts whose key is in ``keys``, each once.

    A filter of fixed size drops most other texts before anything is shuffled.
    """
    spark = docs.sparkSession
    keys = keys.select("text_key").distinct()
    hashed = F.xxhash64("text_key")
    bitmap = spark.sparkContext.broadcast(build_filter(keys.select(hashed.alias("h")), "h"))

    def drop_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = may_hold(bitmap.value, batch["h"].to_numpy().view(np.uint64))
            yield batch.select(["text_key", "text"]).filter(pa.array(held))

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text_key(text).alias("text_key"), text.alias("text")).withColumn("h", hashed)
    held = rows.mapInArrow(drop_others, "text_key binary, text string")
    return held.groupBy("text_key").agg(F.first("text").alias("text")).join(keys, "text_key", "left_semi")
