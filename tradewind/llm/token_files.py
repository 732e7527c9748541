"""Token ids as raw binary shards, with a keyed index beside each shard.

A shard holds the ids of its documents, one after another in ascending order of
``doc_id``, as little-endian unsigned integers without any header
(``<name>.ids``).  ``<name>.npz`` beside it holds the documents' keys, where
each document starts, and a minimal perfect hash that maps a key to its place
with a stored fingerprint, so one document is read with one seek.  The
``manifest`` folder lists the finished shards in order; only those count.
"""

from __future__ import annotations

import io
import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.encoding import worker_encoder
from tradewind.llm.perfect_hash import PerfectHash, mix
from tradewind.llm.shared_files import locate, make_folder, read_bytes, write_bytes

MANIFEST_SCHEMA = (
    "shard string, n_docs long, n_ids long, n_null long, first_key long, last_key long"
)
FINGERPRINT_SEED = 1_000_003


class ShardIndex:
    """Documents of one shard by key: where their ids start and end."""

    def __init__(self, keys: np.ndarray, n_null: int, starts: np.ndarray, stored: dict | None = None):
        """``keys`` ascend after ``n_null`` leading documents without a key."""
        self.keys, self.n_null, self.starts = keys, n_null, starts
        if stored is not None:
            self.hash = PerfectHash(stored["taken"], stored["level_sizes"])
            self.prints, self.firsts = stored["prints"], stored["firsts"]
            return
        distinct, firsts = np.unique(keys[n_null:], return_index=True)
        self.hash = PerfectHash.build(distinct)
        slots = self.hash.find(distinct)
        self.prints, self.firsts = np.zeros(len(slots), np.uint32), np.zeros(len(slots), np.int64)
        self.prints[slots] = mix(distinct, FINGERPRINT_SEED).astype(np.uint32)
        self.firsts[slots] = firsts + n_null

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(
            out, keys=self.keys, n_null=self.n_null, starts=self.starts, prints=self.prints,
            firsts=self.firsts, taken=self.hash.taken, level_sizes=self.hash.level_sizes,
        )
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        x = dict(np.load(io.BytesIO(data)))
        return cls(x["keys"], int(x["n_null"]), x["starts"], x)

    def first_places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document, or -1 if the shard lacks the key."""
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64)
        slots = self.hash.find(keys)
        known = (slots >= 0) & (self.prints[slots] == mix(keys, FINGERPRINT_SEED).astype(np.uint32))
        places = np.where(known, self.firsts[slots], -1)
        return np.where(known & (self.keys[places] == keys), places, -1)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_dtype: str = "<u4",
    shard_bytes: int = 32 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encodes every document and writes the shards and their manifest to ``path``.

    Each document's ids end with ``end_id``; a null or empty text has that id
    alone.  ``shard_bytes`` is the text that a shard holds on average.
    Documents without an id come first, and repeated ids are ordered by text,
    so rows that share an id may be spread over several shards.  A task that
    runs again writes new files; files that no finished task reported are not
    in the manifest and are never read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    make_folder(path)
    order = ["doc_id", F.xxhash64("text")]
    dealt = rows.repartitionByRange(max(1, math.ceil(total / shard_bytes)), *order)
    end = np.array([end_id], id_dtype).tobytes()
    item = np.dtype(id_dtype).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path, id_dtype)
        name = uuid.uuid4().hex
        keys, sizes, n_null, out = [], [], 0, None
        for batch in batches:
            if out is None and batch.num_rows:
                system, inner = locate(f"{path}/{name}.ids")
                out = system.open_output_stream(inner)
            n_null += batch["doc_id"].null_count
            keys.append(batch["doc_id"].fill_null(0).to_numpy())
            for x in batch["text"]:
                ids = encoder.encode(x.as_py()) + end
                sizes.append(len(ids) // item)
                out.write(ids)
        if out is None:
            return
        out.close()
        all_keys = np.concatenate(keys)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        write_bytes(f"{path}/{name}.npz", ShardIndex(all_keys, n_null, starts).dump())
        keyed = all_keys[n_null:]
        row = {
            "shard": name, "n_docs": len(all_keys), "n_ids": int(starts[-1]), "n_null": n_null,
            "first_key": int(keyed[0]) if len(keyed) else None,
            "last_key": int(keyed[-1]) if len(keyed) else None,
        }
        yield pa.RecordBatch.from_pylist([row], schema=manifest)

    manifest = pa.schema(
        [("shard", pa.string())]
        + [(x, pa.int64()) for x in ("n_docs", "n_ids", "n_null", "first_key", "last_key")]
    )
    dealt.sortWithinPartitions(*order).mapInArrow(write, MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The shards in order, with ``start``: the ids in all shards before each.

    One row per shard, so the ordered running sum stays small.
    """
    before = Window.orderBy(
        F.col("first_key").asc_nulls_first(), "last_key", F.desc("n_null"), "shard"
    ).rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(spark: SparkSession, path: str, id_dtype: str = "<u4") -> DataFrame:
    """Every document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over its ids as little-endian unsigned 32-bit integers.  Each document is
    found through its shard's index.
    """
    item = np.dtype(id_dtype).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                index = ShardIndex.load(read_bytes(f"{path}/{shard['shard']}.npz"))
                place = np.arange(len(index.keys))
                keyed = index.keys[index.n_null :]
                firsts = index.first_places(keyed)
                repeats = place[index.n_null :] - index.n_null - np.searchsorted(keyed, keyed)
                place[index.n_null :] = firsts + repeats
                sums = []
                system, inner = locate(f"{path}/{shard['shard']}.ids")
                with system.open_input_file(inner) as ids:
                    for at in place:
                        ids.seek(int(index.starts[at]) * item)
                        data = ids.read(int(index.starts[at + 1] - index.starts[at]) * item)
                        sums.append(zlib.crc32(np.frombuffer(data, id_dtype).astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(index.keys, mask=np.arange(len(place)) < index.n_null),
                        pa.array(index.starts[place] + shard["start"]),
                        pa.array(index.starts[place + 1] - index.starts[place]),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = read_manifest(spark, path).select("shard", "start")
    tasks = max(1, spark.read.parquet(f"{path}/manifest").count())
    return shards.repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def read_ids(spark: SparkSession, path: str, doc_id: int, id_dtype: str = "<u4") -> list[np.ndarray]:
    """The ids of each document with this key, each read with one seek."""
    found = []
    holds = F.lit(doc_id).between(F.col("first_key"), F.col("last_key"))
    item = np.dtype(id_dtype).itemsize
    for shard in read_manifest(spark, path).where(holds).orderBy("start").collect():
        index = ShardIndex.load(read_bytes(f"{path}/{shard.shard}.npz"))
        at = int(index.first_places(np.array([doc_id]))[0])
        while 0 <= at < len(index.keys) and index.keys[at] == doc_id:
            system, inner = locate(f"{path}/{shard.shard}.ids")
            with system.open_input_file(inner) as ids:
                ids.seek(int(index.starts[at]) * item)
                size = int(index.starts[at + 1] - index.starts[at])
                found.append(np.frombuffer(ids.read(size * item), id_dtype))
            at += 1
    return found
