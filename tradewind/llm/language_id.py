"""The language of every document, from a network that labels each of its bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewind.llm.contents import small_batches
from tradewind.llm.recurrent_tagger import Tagger, train

UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model learns from."""
    rest = F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3))
    return F.coalesce(rest == 1, F.lit(False))


def learn_languages(
    docs: DataFrame,
    per_language: int = 400,
    excerpt: int = 1500,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> Tagger | None:
    """A tagger trained on an excerpt of ``per_language`` documents of each language.

    That bounds what reaches the driver: ``excerpt`` characters each, from a
    place in the text that its id decides.  Held-out documents, and those
    without a language or a letter, are left out.  None if no document is left.
    """
    chance = F.xxhash64(F.col(id_col), F.lit("sample"))
    room = F.greatest(F.length(text_col) - excerpt, F.lit(0)) + 1
    rank = Window.partitionBy("lang").orderBy("chance", "text")
    rows = (
        docs.where(F.col(id_col).isNotNull() & ~held_out(F.col(id_col)) & F.col(lang_col).isNotNull())
        .where(F.col(text_col).rlike(r"\p{L}"))
        .select(
            F.col(lang_col).alias("lang"),
            chance.alias("chance"),
            F.substring(text_col, (F.pmod(chance, room) + 1).cast("int"), F.lit(excerpt)).alias("text"),
        )
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= per_language)
        .orderBy("lang", "rank")
        .select("lang", "text")
        .collect()
    )
    return train([x.text.encode() for x in rows], [x.lang for x in rows]) if rows else None


def identify_languages(docs: DataFrame, model: Tagger | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of those names are replaced.

    All bytes of a text are labelled and their probabilities averaged; the
    score is that of the best language.  Texts that are null or have no letter
    are ``und`` with score 0, as is everything without a model.
    """
    given = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            has_letter = batch.column(batch.num_columns - 1).to_pylist()
            texts = batch.column(at).to_pylist()
            texts = [x.encode() if known else b"" for x, known in zip(texts, has_letter, strict=True)]
            known = np.array([bool(x) for x in texts], bool) & (model is not None)
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                found = model.pooled([x for x in texts if x])
                langs[known] = np.array(model.classes, object)[found.argmax(axis=1)]
                scores[known] = np.minimum(found.max(axis=1), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores)],
                names=[*batch.schema.names[:-1], "lang_pred", "score"],
            )

    at = given.columns.index(text_col)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    schema = StructType(given.schema.fields).add("lang_pred", "string").add("score", "double")
    return given.select("*", has_letter.alias("_has_letter")).mapInArrow(label, schema)
