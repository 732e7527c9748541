"""SentencePiece encoding and decoding of documents; giant ones in parallel chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.contents import distinct_texts, small_batches, text_key
from tradewind.llm.piece_encoding import prepare, worker_model
from tradewind.session import scratch_path

_CHUNK = "text_key binary, chunk int, n_chunks int, part string, low int, high int"


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = 1 << 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``text_key`` and ``ids`` (without begin or end) of every document.

    The ids are those of the SentencePiece library for the same byte-pair model
    (one that takes texts as they are, with a space put first).  Documents over
    ``chunk_chars`` characters are cut into chunks that any task can encode; see
    ``piece_encoding``.  A null or empty text has no ids.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(text).alias("text_key"), text.alias("text"))
    is_long = F.length("text") > chunk_chars
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(model_path)
        for batch in small_batches(batches):
            ids = model.encode_all(pa.array([prepare(x.as_py()) for x in batch["text"]], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], ids], names=["doc_id", "text_key", "ids"]
            )

    short = rows.where(~is_long).mapInArrow(encode, f"doc_id {id_type}, text_key binary, ids array<int>")
    long = rows.where(is_long).select("doc_id", "text_key").join(
        _encode_long(rows.where(is_long), model_path, chunk_chars), "text_key"
    )
    return short.union(long.select("doc_id", "text_key", "ids"))


def spread_chunks(chunks: DataFrame) -> DataFrame:
    """``chunks`` over several tasks for each core, however small they are.

    Without a number of partitions, adaptive execution would give the chunks of
    a few giant documents to one task, as they take little room and much time.
    """
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(max(1, min(chunks.count(), 4 * cores)), "text_key", "chunk")


def _encode_long(rows: DataFrame, model_path: str, chunk_chars: int) -> DataFrame:
    """``text_key`` and ``ids`` of each different text."""
    spark = rows.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = worker_model(model_path).longest
        for batch in batches:
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                whole = prepare(text)
                n = max(1, len(whole) // chunk_chars)
                for chunk in range(n):
                    start, end = chunk * len(whole) // n, (chunk + 1) * len(whole) // n
                    low = max(0, start - margin)
                    row = {
                        "text_key": key, "chunk": chunk, "n_chunks": n, "part": whole[low : end + margin],
                        "low": start - low, "high": end - low,
                    }
                    yield pa.RecordBatch.from_pylist([row], schema=chunk_schema)

    chunk_schema = pa.schema(
        [("text_key", pa.binary()), ("chunk", pa.int32()), ("n_chunks", pa.int32()), ("part", pa.string()),
         ("low", pa.int32()), ("high", pa.int32())]
    )

    def states(model, row: dict) -> tuple[list, list]:
        first = [(0, 0)] if row["chunk"] == 0 else model.crossing(row["part"], row["low"])
        return first, model.crossing(row["part"], row["high"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(model_path)
        for batch in batches:
            for row in batch.to_pylist():
                scores = model.transfer(row["part"], *states(model, row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["text_key"]], pa.binary()), pa.array([row["chunk"]], pa.int32()),
                     pa.array([scores.tolist()], pa.list_(pa.list_(pa.float64())))],
                    names=["text_key", "chunk", "scores"],
                )

    def settle(key: tuple, table: pa.Table) -> pa.Table:
        """The state at every cut of one text: where the best path passes."""
        ordered = table.sort_by("chunk")
        matrices = [np.array(x) for x in ordered["scores"].to_pylist()]
        ahead = [np.zeros(1)]
        for matrix in matrices:
            ahead.append((ahead[-1][:, None] + matrix).max(axis=0))
        at = [int(ahead[-1].argmax())]
        for before, matrix in zip(ahead[-2::-1], matrices[::-1], strict=True):
            at.append(int((before + matrix[:, at[-1]]).argmax()))
        at.reverse()
        return pa.table(
            {"text_key": ordered["text_key"], "chunk": ordered["chunk"],
             "enter": pa.array(at[:-1], pa.int32()), "leave": pa.array(at[1:], pa.int32())}
        )

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(model_path)
        for batch in batches:
            for row in batch.to_pylist():
                first, last = states(model, row)
                ids = model.path(row["part"], first[row["enter"]], last[row["leave"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["text_key"]], pa.binary()), pa.array([row["chunk"]], pa.int32()),
                     pa.array([ids], pa.list_(pa.int32()))],
                    names=["text_key", "chunk", "ids"],
                )

    path = scratch_path(spark, "text-chunks")
    distinct_texts(rows).mapInArrow(cut, _CHUNK).write.parquet(path)
    chunks = spread_chunks(spark.read.parquet(path))
    matrices = chunks.mapInArrow(transfer, "text_key binary, chunk int, scores array<array<double>>")
    settled = matrices.groupBy("text_key").applyInArrow(settle, "text_key binary, chunk int, enter int, leave int")
    traced = chunks.join(settled, ["text_key", "chunk"]).mapInArrow(trace, "text_key binary, chunk int, ids array<int>")
    parts = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return traced.groupBy("text_key").agg(F.flatten(F.transform(parts, lambda x: x.ids)).alias("ids"))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``text`` (from ``ids``) in place of ``ids``; null ids give an empty text.

    A column ``text`` that is there already gives way.
    """
    encoded = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(model_path)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            texts = [model.decode(np.array(x.values, np.int64) if x.is_valid else np.zeros(0, int)) for x in batch["ids"]]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    fields = [f"`{x.name}` {x.dataType.simpleString()}" for x in encoded.schema if x.name != "ids"]
    fields.insert(encoded.columns.index("ids"), "text string")
    return encoded.mapInArrow(decode, ", ".join(fields))
