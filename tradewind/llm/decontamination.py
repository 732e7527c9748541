"""Finding benchmark items inside documents, word for word.

An item occurs where a window of its words does: ``window`` successive words,
or the whole item if it is shorter.  A document can hold a window only if it
holds every shingle of it, so one shingle a window is enough to look for, and
the rarest one finds the fewest places.  Each place is then compared with all
words of the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.contents import text_key
from tradewind.llm.filters import build_filter, may_hold
from tradewind.llm.words import ALPHANUMERIC, find_words, span_hashes, text_bytes, window_hashes
from tradewind.session import scratch_path

SHINGLE = 3


def count_words(text: Column) -> Column:
    """How many words a text has, by the same rule as :func:`find_passages`."""
    return F.size(F.regexp_extract_all(text, F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+"), F.lit(0)))


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and how many precede each text."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, before = find_words(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), before


def _item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Every window of every item, once for each shingle in it.

    ``words`` are the window's word hashes and ``at`` the place of ``shingle``
    among them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, before = _hashed_words(batch["text"])
            rows = []
            for i, item in enumerate(batch["item_id"].to_pylist()):
                words = hashes[before[i] : before[i + 1]]
                size = min(window, len(words))
                for start in range(len(words) - size + 1 if size else 0):
                    held = words[start : start + size]
                    shingles = window_hashes(held, min(SHINGLE, size)).view(np.int64)
                    rows += [(item, held.view(np.int64), at, x) for at, x in enumerate(shingles)]
            columns = zip(*rows, strict=True) if rows else [[], [], [], []]
            types = [pa.string(), pa.list_(pa.int64()), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), t) for x, t in zip(columns, types, strict=True)],
                names=["item_id", "words", "at", "shingle"],
            )

    chosen = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(cut, "item_id string, words array<long>, at int, shingle long")


def _shingles(words: np.ndarray, before: np.ndarray, size: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``size`` words that the bitmap may hold, and their places."""
    found = window_hashes(words, size)
    inside = np.ones(len(found), bool)
    # A shingle that runs over the end of a text is none.
    for back in range(1, size):
        edge = before[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(found))]] = False
    places = np.flatnonzero(inside & may_hold(bitmap, found))
    return found[places], places


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and ``item_ids`` of every document.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased.  ``n_hit`` counts the words inside any
    occurrence and ``item_ids`` lists the items (as sorted strings).  Texts
    that are null or without words have none, items without words never occur,
    and rows with a repeated id each give their own row.
    """
    spark = docs.sparkSession
    windows_path = scratch_path(spark, "item-windows")
    _item_windows(items, window, item_id_col, item_text_col).write.parquet(windows_path)
    windows = spark.read.parquet(windows_path)
    sizes = F.least(F.size("words"), F.lit(SHINGLE))
    lengths = sorted(x[0] for x in windows.select(sizes).distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, before = _hashed_words(batch["text"])
            found = [_shingles(words, before, size, wanted.value)[0] for size in lengths]
            values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(n)], names=["shingle", "n"]
            )

    wanted = spark.sparkContext.broadcast(build_filter(windows, "shingle"))
    texts = docs.select(F.col(text_col).alias("text"))
    rarity = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has can't occur.
    rarest = (
        windows.join(rarity, "shingle", "left")
        .groupBy("item_id", "words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("least"))
        .where("least.n > 0")
        .select("item_id", "words", "least.at", "least.shingle")
    )
    probes_path = scratch_path(spark, "item-probes")
    rarest.write.parquet(probes_path)
    probes = spark.read.parquet(probes_path)
    rare = spark.sparkContext.broadcast(build_filter(probes, "shingle"))
    reach = window - 1

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("shingle", pa.int64()), ("place", pa.int32()), ("first", pa.int32()), ("around", pa.list_(pa.int64()))])
        )
        for batch in batches:
            words, before = _hashed_words(batch["text"])
            found = [[] for _ in range(batch.num_rows)]
            for size in lengths:
                values, places = _shingles(words, before, size, rare.value)
                rows = np.searchsorted(before, places, "right") - 1
                for value, place, row in zip(values.view(np.int64), places, rows, strict=True):
                    low = max(before[row], place - reach)
                    around = words[low : min(before[row + 1], place + window)].view(np.int64)
                    found[row].append((value, place - before[row], low - before[row], around))
            names = ("shingle", "place", "first", "around")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array(np.diff(before)),
                    pa.array([[dict(zip(names, x, strict=True)) for x in row] for row in found], kind),
                ],
                names=["doc_id", "text_key", "n_words", "places"],
            )

    looked_path = scratch_path(spark, "shingle-places")
    id_type = docs.schema[id_col].dataType.simpleString()
    docs.select(
        F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")
    ).mapInArrow(
        look,
        f"doc_id {id_type}, text_key binary, n_words long, "
        "places array<struct<shingle:long,place:int,first:int,around:array<long>>>",
    ).write.parquet(looked_path)
    looked = spark.read.parquet(looked_path)

    places = (
        looked.select("text_key", F.explode("places").alias("x"))
        .select("text_key", "x.*")
        .dropDuplicates(["text_key", "shingle", "place"])
    )
    start = F.col("place") - F.col("at")
    held = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("words"))
    hits = (
        places.join(probes, "shingle")
        .where((start >= F.col("first")) & (held == F.col("words")))
        .select("text_key", "item_id", start.alias("start"), (start + F.size("words")).alias("end"))
    )
    earlier = (
        Window.partitionBy("text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    fresh = F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0))
    by_text = (
        hits.withColumn("fresh", fresh)
        .groupBy("text_key")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return looked.select("doc_id", "text_key", "n_words").join(by_text, "text_key", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
