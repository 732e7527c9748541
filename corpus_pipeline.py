"""From raw documents to encoded training text, in five stages.

Each stage reads what the one before it kept, as Parquet in the shared
checkpoint folder.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.contents import text_key
from tradewind.llm.decontamination import count_words, find_passages
from tradewind.llm.language_id import UNKNOWN, identify_languages, learn_languages
from tradewind.llm.personal_data import mask_personal_data
from tradewind.llm.sentence_pieces import encode_pieces
from tradewind.llm.similarity_join import link_similar
from tradewind.session import scratch_path
from tradewind.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that have no language, and fills in ``lang`` where it is null."""
    found = identify_languages(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those that share four fifths of their five-word shingles.

    It is the one with the smallest id.  Rows that repeat it whole go too.
    """
    linked = link_similar(docs, words=5, percent=80).where("group_key is not null")
    kept = (
        linked.groupBy("group_key")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("x"))
        .select(F.col("x.doc_id").alias("_kept_id"), F.col("x.text_key").alias("_text_key"))
    )
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    chosen = keyed.join(kept, "_text_key").where(F.col("doc_id").eqNullSafe(F.col("_kept_id")))
    return chosen.dropDuplicates(["_text_key"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten successive words of a benchmark item.

    A shorter item, such as a one-word answer, also stands in texts that have
    nothing to do with it, so only documents without any other word go.
    """
    items = read_table(spark, sf_dir, "benchmark").select(count_words(F.col("text")).alias("size"), "text")
    found = find_passages(docs, items, window=10, item_id_col="size")
    copied = found.where("exists(item_ids, x -> int(x) >= 10 or int(x) = n_words)").select(F.col("text_key").alias("_text_key")).distinct()
    keyed = docs.withColumn("_text_key", text_key(F.col("text")))
    return keyed.join(copied, "_text_key", "left_anti").select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the SentencePiece ``ids`` of each document that is left."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select("doc_id", "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_people),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
