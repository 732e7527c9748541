"""Removing long passages that occur more than once, wherever they are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.contents import chosen_texts, text_key
from tradewind.llm.suffix_index import RUN_SCHEMA, SuffixIndex, suffix_runs
from tradewind.llm.words import span_hashes
from tradewind.session import scratch_path


def repeated_spans(docs: DataFrame, min_bytes: int = 400, batches: int = 4, text_col: str = "text") -> DataFrame:
    """``text_key`` and ``spans`` (byte ranges) of every text with a repeated passage.

    A byte is in a span if a string of ``min_bytes`` UTF-8 bytes covers it that
    also starts anywhere else, in the same document or another.  Documents join
    the suffix index in ``batches`` parts.  Texts under ``min_bytes`` have no
    spans; neither have null ones.
    """
    spark = docs.sparkSession
    rows = docs.select(text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    runs_path = scratch_path(spark, "suffix-runs")
    part = F.pmod(F.xxhash64("text_key"), F.lit(batches))
    suffix_runs(rows, min_bytes).withColumn("batch", part).write.partitionBy("batch").parquet(runs_path)
    # Without any run there is no file to take the schema from.
    runs = spark.read.schema(f"{RUN_SCHEMA}, batch int").parquet(runs_path)
    index = SuffixIndex(spark)
    for batch in range(batches):
        index.add(runs.where(F.col("batch") == batch).select("suffix", "run"))

    matched_path = scratch_path(spark, "matched-runs")
    runs.drop("batch").join(index.matched(), ["suffix", "run"]).write.parquet(matched_path)
    matched = spark.read.parquet(matched_path)
    end = (F.col("start") + F.col("size") + min_bytes - 1).alias("end")
    found = matched.where("whole").select("text_key", "start", end)

    # Runs that only start alike are compared in pieces of some strings, and
    # pieces that have most bytes in common string by string.
    one = F.struct("text_key", "start", "size", "ahead", "whole")
    unlike = matched.where("unlike").groupBy("suffix", "run").agg(F.min(one).alias("one")).select("one.*")
    for width in (max(1, min_bytes // 16), 1):
        pieces = _pieces(docs, unlike, width, min_bytes, text_col)
        kinds = pieces.groupBy("core", "piece").agg(F.count(F.lit(1)).alias("n"), F.min(one).alias("one"))
        again = pieces.where("not whole").join(kinds.where("n > 1"), ["core", "piece"], "left_semi")
        found = found.union(again.select("text_key", "start", end))
        whole = (F.col("one.whole") | (F.col("n") > 1)).alias("whole")
        unlike = _unlike(kinds.select("core", *[f"one.{x}" for x in ("text_key", "start", "size", "ahead")], whole))
    # Sets are merged before the shuffle, so copies of one text add little to it.
    return found.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _unlike(kinds: DataFrame) -> DataFrame:
    """The pieces that share their core with others, unless all of those repeat as a whole."""
    shared = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("done"))
    return kinds.join(shared.where("n > 1 and not done"), "core", "left_semi").drop("core")


def _pieces(docs: DataFrame, runs: DataFrame, width: int, min_bytes: int, text_col: str) -> DataFrame:
    """The given runs in pieces of up to ``width`` strings, cut at fixed distances from the anchor.

    ``core`` is the hash of the bytes that all strings of such a piece have in
    common, so equal strings are in pieces of equal core; ``piece`` is that of
    all its bytes.
    """
    spark = docs.sparkSession
    runs_path, pieces_path = scratch_path(spark, "unlike-runs"), scratch_path(spark, "compared-pieces")
    runs.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "size", "ahead", "whole")).alias("runs")
    ).write.parquet(runs_path)
    by_text = spark.read.parquet(runs_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, chosen in zip(*(batch[x].to_pylist() for x in ("text_key", "text", "runs")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                found = []
                for run in chosen:
                    anchor = run["start"] + run["ahead"]
                    places = np.arange(run["start"], run["start"] + run["size"])
                    number = (anchor - places) // width
                    first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
                    sizes = np.diff(np.append(first, len(places)))
                    starts, shared = places[first], anchor - number[first] * width
                    core = span_hashes(data, shared, shared + min_bytes - width + 1)
                    piece = span_hashes(data, starts, starts + sizes + min_bytes - 1) if width > 1 else core
                    found.append((core.view(np.int64), piece.view(np.int64), starts, sizes, anchor - starts, np.full(len(first), run["whole"])))
                core, piece, starts, sizes, ahead, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core), pa.array(piece), pa.array([key] * len(core), pa.binary()), pa.array(starts),
                     pa.array(sizes.astype(np.int32)), pa.array(ahead.astype(np.int32)), pa.array(whole)],
                    names=["core", "piece", "text_key", "start", "size", "ahead", "whole"],
                )

    chosen_texts(docs, by_text, text_col).join(by_text, "text_key").mapInArrow(
        cut, "core long, piece long, text_key binary, start long, size int, ahead int, whole boolean"
    ).write.parquet(pieces_path)
    return spark.read.parquet(pieces_path)


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """The spans in order, with those that touch or overlap as one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted((x["start"], x["end"]) for x in spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row.

    Every byte of a repeated passage goes, from all places where it stands; see
    ``repeated_spans``.  ``kept_sha256`` is the digest of the bytes that stay.
    A null or empty text has 0 bytes.
    """
    spans = repeated_spans(docs, min_bytes, batches, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, kept, done = text.encode(), hashlib.sha256(), 0
                ranges = merged(found)
                for start, end in ranges:
                    kept.update(data[done:start])
                    done = end
                kept.update(data[done:])
                rows.append((sum(b - a for a, b in ranges), len(ranges), kept.hexdigest()))
            removed, n_spans, digests = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digests, pa.string())],
                names=["text_key", "n_removed", "n_spans", "cut_sha256"],
            )

    spans_path = scratch_path(docs.sparkSession, "repeated-spans")
    spans.write.parquet(spans_path)
    spans = docs.sparkSession.read.parquet(spans_path)
    changed = chosen_texts(docs, spans, text_col).join(spans, "text_key").mapInArrow(
        cut, "text_key binary, n_removed long, n_spans long, cut_sha256 string"
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        text_key(text).alias("text_key"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text.cast("binary"), 256).alias("whole_sha256"),
    )
    return rows.join(changed, "text_key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )
