"""Linking documents whose word shingles are nearly the same, without losing a link.

Two sets of which at least ``percent`` of all members are common must share a
member among the first few of each, in any order of all shingles that both
follow (the first ``n - ceil(n * percent / 100) + 1`` of ``n``).  Two different
orders are used: candidates come from the first, and must also share one of
their first shingles in the second, before their whole sets are compared.
Both orders put shingles that many documents share last, so that a common
passage joins few candidates.  Each of those has a place of its own: if the
equally common ones of a copied text shared a place, its versions could each
take others of them first and never meet.

Most shingles are too rare to be listed, yet the more texts there are, the more
of them share one by chance.  So all shingles are counted in a table of fixed
size, many to a counter, and the first order begins with those of the lowest
counters.  Few of them are ones that unrelated texts share.

Where two texts first share a shingle also bounds how many they can share in
all.  Texts built from one template that each add more of their own than a link
allows meet only at places that rule a link out, and are never paired.

Components are needed, not all links.  Each text first meets only one of the
smallest sets that share a shingle with it; what that links is one component,
and only pairs between different components are compared afterwards.  Whole
sets are read only for pairs that pass both orders and whose parity bits differ
in few places: a set has one bit a member, which every member with that hash
flips, so two sets have at least as many unlike members as unlike bits.

Where many texts share a shingle, as versions of one text do, they are not
paired with each other but compared with one of them, the model.  Two texts
whose differences from the model have nothing in common are at least as far
from each other as each is from the model.  So if they link, both link to the
model, or they share enough of their differences to be joined by those.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.components import connected_components
from tradewind.llm.contents import chosen_texts, small_batches, small_transfers, text_key
from tradewind.llm.words import SPACED, find_words, scrambled, span_hashes, text_bytes, window_hashes
from tradewind.session import scratch_path

#: Shingles that the orders treat as common: this many at most, seen this often.
MAX_COMMON, LEAST_COMMON = 1 << 17, 8
_LOCAL_BLOCK, _LOCAL_COMMON = 1 << 20, 1 << 14
_ORDERS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: Bits of a shingle that choose its counter, and of those that choose its place in a block of counters.
_COUNTER_BITS, _BLOCK_BITS = 21, 15
#: Texts that share a shingle are paired directly up to this many.
_FEW = 8
#: Texts that a task compares with one copy of their model.
_VERSIONS = 1000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole sequence as one; a
    text without words has none.
    """
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, before = find_words(data, offsets, SPACED)
    hashes = span_hashes(data, starts, ends)
    whole = window_hashes(hashes, words)
    for low, high in zip(before[:-1], before[1:], strict=True):
        if high - low >= words:
            yield np.unique(whole[low : high - words + 1])
        else:
            yield window_hashes(hashes[low:high], max(1, high - low))[:1]


def _common_places(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The place of each common shingle in each order: after all others, by count and then by hash."""
    found = []
    for seed in _ORDERS:
        place = np.empty(len(values), np.uint64)
        ascending = np.lexsort((scrambled(values ^ np.uint64(seed)), counts))
        place[ascending] = np.arange(len(values), dtype=np.uint64) + np.uint64(1 << 63)
        found.append(place)
    return found


def _counter(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (shingles >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _counter_ranks(counts: np.ndarray) -> np.ndarray:
    """Which of 256 parts, from the lowest counts to the highest, each counter is in."""
    used = counts[counts > 0]
    if not len(used):
        return np.zeros(len(counts), np.uint8)
    return np.searchsorted(np.quantile(used, np.arange(1, 256) / 256), counts).astype(np.uint8)


@dataclass
class ShingleOrders:
    """Where all shingles stand in the two orders.

    ``values`` are the common shingles, ascending, and ``places`` their places
    in each order.  ``ranks`` has the rank of every counter.
    """

    values: np.ndarray
    places: list[np.ndarray]
    ranks: np.ndarray

    def of(self, held: np.ndarray, order: int) -> np.ndarray:
        """The place of each shingle in one of the orders."""
        place = scrambled(held ^ np.uint64(_ORDERS[order])) >> np.uint64(1)
        if order == 0:
            place = place >> np.uint64(8) | self.ranks[_counter(held)].astype(np.uint64) << np.uint64(55)
        if len(self.values):
            rank = np.searchsorted(self.values, held)
            is_common = np.take(self.values, rank, mode="clip") == held
            place[is_common] = self.places[order][rank[is_common]]
        return place


def _first_members(held: np.ndarray, orders: ShingleOrders, percent: int) -> list[np.ndarray]:
    """The first members of a set in each order, as many as a link can't avoid, in that order."""
    n = len(held)
    size = n + 1 + (-percent * n) // 100
    found = []
    for order in range(len(_ORDERS)):
        place = orders.of(held, order)
        first = np.argpartition(place, size - 1)[:size] if size < n else np.arange(n)
        found.append(held[first[np.argsort(place[first])]])
    return found


def _differences(
    held: np.ndarray, model: np.ndarray, orders: ShingleOrders, percent: int
) -> tuple[int, np.ndarray]:
    """How many members only one of the sets has, and the first of them that a link can't avoid.

    Members of the model come last, since other versions may lack the same ones.
    """
    unlike = np.setxor1d(held, model, assume_unique=True)
    ordered = unlike[np.lexsort((orders.of(unlike, 0), np.isin(unlike, model, assume_unique=True)))]
    return len(unlike), ordered[: len(held) * (100 - percent) // percent + 1]


def parity_bits(held: np.ndarray) -> bytes:
    """A power of two of bits, one a member at least; each says whether an odd number of members have its place."""
    n_bits = 1 << max(6, (len(held) - 1).bit_length())
    counts = np.bincount((held & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_unlike(a: bytes, b: bytes) -> int:
    """A lower bound of the members that only one of two sets has."""
    x, y = (np.frombuffer(bits, np.uint8) for bits in (a, b))
    size = min(len(x), len(y))
    folded = [np.bitwise_xor.reduce(z.reshape(-1, size), axis=0) for z in (x, y)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def shared_shingles(distinct: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``member``, ``size``, ``place`` and ``pivot`` where a link may start.

    ``distinct`` has ``member``, ``size`` and ``first`` (shingles in the first
    order).  The smaller text of a link has the first shingle that both share so
    early that enough of its own follow.  A shingle that no text has that early
    starts no link.  The pivot is the smallest text that does.
    """
    postings = distinct.select(F.posexplode("first").alias("place", "shingle"), "member", "size").withColumn(
        "place", F.col("place") + 1
    )
    early = (F.col("size") - F.col("place") + 1) * (100 + percent) >= F.col("size") * (2 * percent)
    several = postings.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(early, F.struct("size", "member", "place"))).alias("pivot")
    )
    return postings.join(several.where("n > 1 and pivot is not null").drop("n"), "shingle")


def _size_band(size: Column | str, percent: int) -> Column:
    """A number for each range of sizes; texts that link are in the same one or in neighbours."""
    return F.floor(F.log(size) / F.lit(math.log(100.1 / percent)))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether texts that first share a shingle at these places can have enough in common."""
    a_size, b_size = F.col(f"{a}size"), F.col(f"{b}size")
    most = F.least(a_size - F.col(f"{a}place"), b_size - F.col(f"{b}place")) + 1
    return most * (100 + percent) >= (a_size + b_size) * percent


def link_similar(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``group_key`` of every row.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    document is the set of its distinct shingles of ``words`` words.  Documents
    link when ``100 * common >= percent * all`` shingles.  ``component_id`` is
    the smallest id that links lead to, a document's own id included, and
    ``group_key`` is the same for all rows of a component and for no others.

    Texts that are null or without words have no shingles, link to nothing and
    have a null ``group_key``.
    Rows with equal sets are one member of the join, however many there are.
    A null id is never the smallest unless its component has no other.
    """
    # All steps that read texts end in here, so none of them runs after the block.
    with small_transfers(docs.sparkSession):
        return _link_similar(docs, words, percent, id_col, text_col)


def _link_similar(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    sets_path = scratch_path(spark, "shingle-sets")
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")
    )

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document, rows for shingles that are common around here, and the task's counters."""
        waiting, n_waiting = [], 0
        counts = np.zeros(1 << _COUNTER_BITS, np.uint32)

        def common() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            np.add.at(counts, _counter(values), n.astype(np.uint32))
            top = np.argsort(-n, kind="stable")[:_LOCAL_COMMON]
            top = top[n[top] > 2]
            arrays = [pa.nulls(len(top), x.type) for x in kinds[:4]]
            arrays += [pa.array(values[top].view(np.int64)), pa.array(n[top]), pa.nulls(len(top), pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(kinds))

        def counted() -> pa.RecordBatch:
            # A counter that is full in one task is among the highest in any case.
            blocks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, 1 << _BLOCK_BITS)
            arrays = [pa.nulls(len(blocks), x.type) for x in kinds[:5]]
            arrays += [pa.array(np.arange(len(blocks))), pa.array([zlib.compress(x, 1) for x in blocks], pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(kinds))

        kinds = None
        for batch in small_batches(batches):
            kinds = kinds or [
                batch.schema.field("doc_id"), batch.schema.field("text_key"),
                pa.field("set_key", pa.binary()), pa.field("n_shingles", pa.int64()),
                pa.field("shingle", pa.int64()), pa.field("n", pa.int64()), pa.field("counts", pa.binary()),
            ]
            keys, sizes = [], []
            for held in shingle_sets(batch["text"], words):
                keys.append(_digest(held))
                sizes.append(len(held))
                waiting.append(held)
                n_waiting += len(held)
                if n_waiting > _LOCAL_BLOCK:
                    yield common()
                    waiting, n_waiting = [], 0
            none = pa.nulls(batch.num_rows, pa.int64())
            arrays = [batch["doc_id"], batch["text_key"], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64())]
            arrays += [none, none, pa.nulls(batch.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(kinds))
        if kinds:
            yield common()
            yield counted()

    rows.mapInArrow(
        survey,
        f"doc_id {id_type}, text_key binary, set_key binary, n_shingles long, shingle long, n long, counts binary",
    ).write.parquet(sets_path)
    surveyed = spark.read.parquet(sets_path)
    members = surveyed.where("text_key is not null").select("doc_id", "text_key", "set_key", "n_shingles")
    most = (
        surveyed.where("shingle is not null")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_COMMON)
        .orderBy(F.desc("n"), "shingle")
        .limit(MAX_COMMON)
        .toPandas()
    )
    values = most["shingle"].to_numpy(np.int64).view(np.uint64)
    ascending = np.argsort(values)
    values, counts = values[ascending], most["n"].to_numpy(np.int64)[ascending]
    ranks = _counter_ranks(_total_counts(surveyed.where("counts is not null").select(F.col("n").alias("block"), "counts")))
    orders = spark.sparkContext.broadcast(ShingleOrders(values, _common_places(values, counts), ranks))

    # Different sets of fewer members can't be that alike.
    least_size = -(-percent // (100 - percent)) if percent < 100 else 1 << 62

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for key, held in zip(batch["text_key"].to_pylist(), shingle_sets(batch["text"], words), strict=True):
                if len(held) >= least_size:
                    first, second = _first_members(held, orders.value, percent)
                    found.append(
                        (_digest(held), key, len(held), parity_bits(held), first.view(np.int64), second.astype(np.uint32).view(np.int32))
                    )
            columns = zip(*found, strict=True) if found else [[]] * 6
            kinds = [pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)],
                names=["set_key", "text_key", "size", "parity", "first", "second"],
            )

    sets_once_path = scratch_path(spark, "distinct-shingle-sets")
    signed = rows.select("text_key", "text").mapInArrow(
        sign, "set_key binary, text_key binary, size long, parity binary, first array<long>, second array<int>"
    )
    signed.groupBy("set_key").agg(
        *[F.first(x).alias(x) for x in ("text_key", "size", "parity", "first", "second")]
    ).withColumn("member", F.monotonically_increasing_id()).write.parquet(sets_once_path)
    distinct = spark.read.parquet(sets_once_path)

    shared_path = scratch_path(spark, "shared-shingles")
    shared_shingles(distinct, percent).write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)

    to_pivot = (
        shared.where(F.col("member") != F.col("pivot.member"))
        .where(_may_link("pivot.", "", percent))
        .groupBy("member", F.col("pivot.member").alias("a"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("member")
        .agg(F.max(F.struct("n", "a")).alias("best"))
        .select("best.a", F.col("member").alias("b"))
    )
    links = _links(rows, distinct, to_pivot, words, percent)
    parts = _components(spark, links)

    labelled = shared.select("shingle", "member", "size", "place").join(
        parts.withColumnRenamed("node", "member"), "member", "left"
    ).withColumn("component", F.coalesce("component", "member"))
    # Texts of very different sizes can't link, so each shingle has a list for every band of sizes.
    band = _size_band("size", percent)
    labelled = labelled.withColumn("band", F.explode(F.array(band, band + 1)))
    # In each list, members outside its largest component meet all others.
    largest = (
        labelled.groupBy("shingle", "band", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle", "band")
        .agg(
            F.max(F.struct("n", "component")).alias("most"),
            F.count(F.lit(1)).alias("components"),
            F.sum("n").alias("texts"),
        )
        .where("components > 1")
        .select("shingle", "band", F.col("most.component").alias("largest"), "texts")
    )
    largest_path = scratch_path(spark, "shingles-of-several-components")
    largest.write.parquet(largest_path)
    largest = spark.read.parquet(largest_path)
    apart = labelled.join(largest.where(F.col("texts") <= _FEW).drop("texts"), ["shingle", "band"])
    ones = apart.where("component <> largest").select(
        "shingle", "band", *[F.col(x).alias(f"x_{x}") for x in ("member", "size", "place", "component")]
    )
    across = (
        ones.join(apart, ["shingle", "band"])
        .where(F.col("band") == _size_band(F.greatest("size", "x_size"), percent))
        .where("x_component <> component and (component = largest or x_member < member)")
        .where(_may_link("x_", "", percent))
        .select(F.least("x_member", "member").alias("a"), F.greatest("x_member", "member").alias("b"))
    )
    often = labelled.join(largest.where(F.col("texts") > _FEW).select("shingle", "band"), ["shingle", "band"])
    to_model, alike = _versions(rows, distinct, often, orders, words, percent)
    across = across.union(alike).distinct()
    parts = _components(spark, links.union(to_model).union(_links(rows, distinct, across, words, percent)))

    labels = distinct.select("set_key", "member").join(
        parts.withColumnRenamed("node", "member"), "member"
    ).select("set_key", "component")
    firsts = members.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    in_parts = firsts.join(labels, "set_key")
    lowest = in_parts.groupBy("component").agg(
        F.min("first_id").alias("lowest"), F.min("set_key").alias("group_key")
    )
    grouped = in_parts.join(lowest, "component").select("set_key", "lowest", "group_key")
    by_set = firsts.join(grouped, "set_key", "left").select(
        "set_key",
        F.coalesce("lowest", "first_id").alias("component_id"),
        F.coalesce("group_key", "set_key").alias("group_key"),
    )
    full = members.where("n_shingles > 0").join(by_set, "set_key")
    empty = members.where("n_shingles = 0").select(
        "*", F.col("doc_id").alias("component_id"), F.lit(None).cast("binary").alias("group_key")
    )
    columns = ["doc_id", "text_key", "n_shingles", "component_id", "group_key"]
    return full.select(*columns).union(empty.select(*columns))


def _total_counts(blocks: DataFrame) -> np.ndarray:
    """The sums of all tasks' counters; the driver receives each ``block`` once."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                total = sums.setdefault(block, np.zeros(1 << _BLOCK_BITS, np.uint32))
                total += np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
            names=["block", "counts"],
        )

    found = np.zeros((1 << _COUNTER_BITS - _BLOCK_BITS, 1 << _BLOCK_BITS), np.uint32)
    for block, counts in blocks.repartition("block").mapInArrow(add, "block long, counts binary").collect():
        found[block] = np.frombuffer(counts, np.uint32)
    return found.ravel()


def _digest(held: np.ndarray) -> bytes:
    import hashlib

    return hashlib.blake2b(held.tobytes(), digest_size=16).digest()


def _components(spark, links: DataFrame) -> DataFrame:
    path = scratch_path(spark, "similar-components")
    connected_components(links).write.parquet(path)
    return spark.read.parquet(path)


def _versions(
    rows: DataFrame, distinct: DataFrame, often: DataFrame, orders: Broadcast, words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Links of texts to their models, and pairs (``a``, ``b``) that may link without both linking to one.

    ``often`` has the ``member`` and ``place`` of each ``shingle`` and ``band``
    whose texts are to be compared.  They are all compared with one model.  It
    should have few shingles of its own, so each list proposes the text with the
    fewest rarer shingles, and takes the one proposed most to its texts.
    """
    spark = rows.sparkSession
    models_path, path = scratch_path(spark, "models"), scratch_path(spark, "differences")
    lists = ["shingle", "band"]
    plainest = often.groupBy(lists).agg(F.min(F.struct("place", "member")).alias("plainest"))
    usual = often.join(plainest, lists).groupBy("member").agg(F.mode("plainest.member", True).alias("usual"))
    models = often.join(usual, "member").groupBy(lists).agg(F.mode("usual", True).alias("model"))
    often.join(models, lists).select("member", "model").distinct().where("member <> model").write.parquet(models_path)
    versions = spark.read.parquet(models_path)

    # Each part of a model's versions gets a copy of the model, which comes first.
    parts = versions.groupBy("model").agg(F.ceil(F.count(F.lit(1)) / _VERSIONS).cast("int").alias("parts"))
    placed = versions.join(parts, "model").select(
        "member", "model", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int").alias("part")
    )
    copies = parts.select(
        F.col("model").alias("member"), "model", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    wanted_path = scratch_path(spark, "version-texts")
    placed.union(copies).join(distinct.select("member", "text_key"), "member").write.parquet(wanted_path)
    wanted = spark.read.parquet(wanted_path)
    texts = (
        chosen_texts(rows, wanted)
        .join(wanted, "text_key")
        .select("model", "part", "member", "text")
        .repartition("model", "part")
        .sortWithinPartitions("model", "part", F.col("member") != F.col("model"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = np.zeros(0, np.uint64)
        for batch in small_batches(batches):
            found = []
            ids = zip(batch["model"].to_pylist(), batch["member"].to_pylist(), strict=True)
            for (model_id, member), held in zip(ids, shingle_sets(batch["text"], words), strict=True):
                if member == model_id:
                    model = held
                    continue
                unlike, first = _differences(held, model, orders.value, percent)
                linked = unlike * (100 + percent) <= (len(held) + len(model)) * (100 - percent)
                found.append((model_id, member, len(held), unlike, linked, first.view(np.int64)))
            columns = zip(*found, strict=True) if found else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), kind) for x, kind in zip(columns, kinds, strict=True)],
                names=["model", "member", "size", "unlike", "linked", "first"],
            )

    texts.mapInArrow(
        compare, "model long, member long, size long, unlike long, linked boolean, first array<long>"
    ).write.parquet(path)
    compared = spark.read.parquet(path)
    to_model = compared.where("linked").select(F.col("model").alias("a"), F.col("member").alias("b"))

    ends = compared.select("model", "member", "size", "unlike", "linked", F.posexplode("first").alias("place", "shingle"))
    others = ends.select("model", "shingle", *[F.col(x).alias(f"x_{x}") for x in ("member", "size", "unlike", "linked", "place")])
    # Twice the differences that a link must share, and that can follow from here on.
    needed = (F.col("unlike") + F.col("x_unlike")) * (100 + percent) - (F.col("size") + F.col("x_size")) * (100 - percent)
    left = F.least(F.col("unlike") - F.col("place"), F.col("x_unlike") - F.col("x_place")) * 2 * (100 + percent)
    alike = (
        ends.join(others, ["model", "shingle"])
        .where("member < x_member and not (linked and x_linked)")
        .where(left >= needed)
        .select(F.col("member").alias("a"), F.col("x_member").alias("b"))
    )
    return to_model, alike


def _links(rows: DataFrame, distinct: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are alike enough, from comparing the whole sets of those that pass all filters."""
    spark = pairs.sparkSession

    def drop_unlike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unlike = [least_unlike(*x) for x in zip(*(batch[x].to_pylist() for x in ("a_parity", "b_parity")), strict=True)]
            sizes = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
            few = np.array(unlike, np.int64) * (100 + percent) <= sizes * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(few))

    likely_path, path = scratch_path(spark, "likely-pairs"), scratch_path(spark, "similar-pairs")
    ends = distinct.select("member", "size", "parity", "second")
    a_end, b_end = (ends.toDF(x, f"{x}_size", f"{x}_parity", f"{x}_second") for x in "ab")
    both = pairs.join(a_end, "a").join(b_end, "b").where(F.arrays_overlap("a_second", "b_second"))
    both.drop("a_second", "b_second").mapInArrow(drop_unlike, pairs.select("a", "b").schema).write.parquet(likely_path)
    likely = spark.read.parquet(likely_path)
    sets = _whole_sets(rows, distinct, likely, words)
    common = F.size(F.array_intersect("a_held", "b_held"))
    every = F.size("a_held") + F.size("b_held") - common
    likely.join(sets.toDF("a", "a_held"), "a").join(sets.toDF("b", "b_held"), "b").where(
        common * 100 >= every * percent
    ).select("a", "b").write.parquet(path)
    return spark.read.parquet(path)


def _whole_sets(rows: DataFrame, distinct: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """``member`` and ``held`` (all its shingles) of every text in ``pairs``."""
    spark = rows.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [x.view(np.int64) for x in shingle_sets(batch["text"], words)]
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], pa.array(sets, pa.list_(pa.int64()))], names=["text_key", "held"]
            )

    wanted_path, path = scratch_path(spark, "compared-texts"), scratch_path(spark, "compared-sets")
    members = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "member")
    distinct.select("member", "text_key").join(members, "member").write.parquet(wanted_path)
    wanted = spark.read.parquet(wanted_path)
    held = chosen_texts(rows, wanted).mapInArrow(read, "text_key binary, held array<long>")
    held.join(wanted, "text_key").select("member", "held").write.parquet(path)
    return spark.read.parquet(path)
