"""Token counts of documents, from a cache keyed by content and tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.contents import distinct_texts, text_key
from tradewind.llm.encoding import tokenizer_version, worker_encoder
from tradewind.session import path_exists

CACHE_SCHEMA = "text_key binary, tokenizer string, n_tokens long"


def single_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space.

    Texts that differ only in that have equal counts under a tokenizer that
    drops white space.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\r\n]+", " ")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    drops_space: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    The cache is a Parquet folder of counts by content digest and tokenizer
    version.  Only contents that it lacks are encoded, each once however many
    documents share it, and their counts are appended to it.  A run that is
    repeated after a failure may append a count again; equal rows are read as
    one.  ``drops_space`` says that the tokenizer splits at white space and
    ignores it: contents are then compared after ``single_spaced``.

    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows and null or
    repeated ids each give their own row.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = single_spaced(text) if drops_space else text

    def stored() -> DataFrame:
        if not path_exists(spark, cache_path):
            return spark.createDataFrame([], CACHE_SCHEMA)
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return cache.where(F.col("tokenizer") == version).dropDuplicates(["text_key"])

    misses = distinct_texts(docs.select(content.alias("text"))).join(
        stored(), "text_key", "left_anti"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path, "<u4")
        for batch in batches:
            counts = [encoder.count(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], pa.array([version] * len(counts), pa.string()),
                 pa.array(counts, pa.int64())],
                names=["text_key", "tokenizer", "n_tokens"],
            )

    misses.select("text_key", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache_path)
    return (
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.octet_length(text).cast("long").alias("n_bytes"),
            text_key(content).alias("text_key"),
        )
        .join(stored().select("text_key", "n_tokens"), "text_key", "left")
        .select("doc_id", "n_bytes", "n_tokens")
    )
