"""A family of sorted suffix tables that new batches of texts are matched against.

Only matches of ``min_bytes`` or more count, so not every suffix is kept.  Each
string of ``min_bytes`` bytes chooses an anchor in itself: the start of its
least-hashed part of ``min_bytes // 4`` bytes.  Equal strings choose the same
one, so suffixes that start at anchors, about one in 150 bytes, are enough for
equal strings to meet.  They are ordered by the hash of their first part, not by
the alphabet, which brings them together as well.

A ``run`` is all successive strings with one anchor.  Runs that occur twice as a
whole repeat in all their bytes.  Runs that start alike and then differ may
still share strings; those are compared piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.words import span_hashes
from tradewind.session import scratch_path

RUN_SCHEMA = "text_key binary, start long, size int, ahead int, suffix long, run long"
_BLOCK = 1 << 21


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def find_runs(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """The runs of a text: first string, number of strings, how far ahead of the
    first string's start the anchor is, hash of the anchor's part, hash of all bytes.

    Long texts are read in blocks; a block's last run may be cut short, which
    costs a closer look at it but changes no result.
    """
    part = max(1, min_bytes // 4)
    found = []
    for low in range(0, max(0, len(data) - min_bytes + 1), _BLOCK):
        block = data[low : low + _BLOCK + min_bytes - 1]
        places = np.arange(len(block) - part + 1)
        hashes = span_hashes(block, places, places + part)
        # The leftmost of equal parts is the anchor: its place breaks ties.
        ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        anchors = _window_least(ranked, min_bytes - part + 1) & np.uint64(0xFFFFFFFF)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        sizes = np.diff(np.append(starts, len(anchors)))
        whole = span_hashes(block, starts, starts + sizes + min_bytes - 1)
        chosen = anchors[starts].astype(np.int64)
        found.append((starts + low, sizes, chosen - starts, hashes[chosen], whole))
    if not found:
        return tuple(np.zeros(0, x) for x in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def suffix_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """``text_key``, ``start``, ``size``, ``ahead``, ``suffix`` and ``run`` of every run of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"].cast(pa.large_binary()), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                starts, sizes, ahead, suffixes, runs = find_runs(data, min_bytes)
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([key.as_py()] * len(starts), pa.binary()),
                            pa.array(starts), pa.array(sizes.astype(np.int32)), pa.array(ahead.astype(np.int32)),
                            pa.array(suffixes.view(np.int64)), pa.array(runs.view(np.int64)),
                        ],
                        names=["text_key", "start", "size", "ahead", "suffix", "run"],
                    )

    return texts.select("text_key", "text").mapInArrow(read, RUN_SCHEMA)


@dataclass
class SuffixIndex:
    """Levels of sorted suffix tables, the largest first; each holds ``2**i`` batches.

    ``add`` scans a new batch against all levels.  Levels of equal size merge
    before the next batch comes, so each suffix is rewritten once per doubling,
    and never after the last batch.
    """

    spark: SparkSession
    levels: list[tuple[int, str]] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)

    def _write(self, table: DataFrame, name: str) -> str:
        path = scratch_path(self.spark, name)
        table.write.parquet(path)
        return path

    def _write_level(self, runs: DataFrame, count: str) -> str:
        counted = runs.groupBy("suffix", "run").agg(F.expr(count).alias("n"))
        return self._write(counted.sortWithinPartitions("suffix", "run"), "suffix-level")

    def _merge_equal(self) -> None:
        batches, equal = 1, []
        while self.levels and self.levels[-1][0] == batches:
            equal.append(self.levels.pop()[1])
            batches *= 2 if len(equal) > 1 else 1
        if len(equal) > 1:
            self.levels.append((batches, self._write_level(self.spark.read.parquet(*equal), "sum(n)")))
        elif equal:
            self.levels.append((1, equal[0]))

    def add(self, batch: DataFrame) -> None:
        """Adds the runs (``suffix``, ``run``) of a batch and notes every match that it brings."""
        self._merge_equal()
        path = self._write_level(batch, "count(1)")
        met = new = self.spark.read.parquet(path)
        if self.levels:
            stored = self.spark.read.parquet(*[level for _, level in self.levels])
            met = new.union(stored.join(new, "suffix", "left_semi"))
            met = met.groupBy("suffix", "run").agg(F.sum("n").alias("n"))
        by_suffix = met.groupBy("suffix").agg(
            (F.min("run") != F.max("run")).alias("differs"), F.sum("n").alias("all")
        )
        found = met.join(by_suffix.where("all > 1").drop("all"), "suffix").where("n > 1 or differs")
        self.matches.append(self._write(found.select("suffix", "run", (F.col("n") > 1).alias("whole")), "suffix-matches"))
        self.levels.append((1, path))

    def matched(self) -> DataFrame:
        """``suffix``, ``run``, ``whole`` and ``unlike`` of runs that meet others.

        ``whole`` runs occur twice.  ``unlike`` ones start like others and may
        share strings with them; not so if all those that start alike are whole.
        """
        runs = self.spark.read.parquet(*self.matches).groupBy("suffix", "run").agg(F.max("whole").alias("whole"))
        unlike = (F.count(F.lit(1)) > 1) & ~F.min("whole")
        return runs.join(runs.groupBy("suffix").agg(unlike.alias("unlike")), "suffix")
