"""Corpus operators on small made-up tables, against plain statements of their results."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewind.llm import fingerprints
from tradewind.llm.decontamination import find_passages
from tradewind.llm.language_id import identify_languages, learn_languages
from tradewind.llm.perfect_hash import PerfectHash
from tradewind.llm.personal_data import find_personal_data, mask
from tradewind.llm.repeated_passages import remove_repeats
from tradewind.llm.sentence_pieces import decode_pieces, encode_pieces
from tradewind.llm.sharding import assign_shards
from tradewind.llm.similarity_join import link_similar
from tradewind.llm.token_counts import count_tokens
from tradewind.llm.token_files import read_documents, read_ids, write_token_files
from tradewind.session import scratch_path

WORDS = "the of ship grain port copper été straße load 7 tariff, Soy. year's wheat tin".split()


def _text(words: int, seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, nulls, empty texts and repeated or null ids."""
    texts = [_text(5 + 7 * i, i) for i in range(20)]
    texts += [texts[9], texts[19] + " extra", None, "", " \n", "x" * 700, "§§ 12"]
    found = [(i, t, "clash", i) for i, t in enumerate(texts)]
    return [*found, found[3], (None, texts[5], "clash", 1), (4, "another text", "clash", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns that operators use inside may also be in the input.
    return spark.createDataFrame(rows, "doc_id long, text string, text_key string, n_tokens long")


@pytest.fixture(scope="module")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(path, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows]


def _sorted(rows):
    return sorted(map(str, rows))


def test_token_counts_are_cached(spark, docs, rows, word_tokenizer):
    cache = scratch_path(spark, "test-counts")
    expected = [(r[0], len((r[1] or "").encode()), len(x)) for r, x in zip(rows, _ids(word_tokenizer, rows))]
    for _ in range(2):
        counts = count_tokens(docs, word_tokenizer, cache, drops_space=True)
        assert _sorted(tuple(r) for r in counts.collect()) == _sorted(expected)
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("text_key").distinct().count()


def test_token_files_round_trip(spark, docs, rows, word_tokenizer):
    path = scratch_path(spark, "test-files")
    write_token_files(docs, path, word_tokenizer, end_id=2, shard_bytes=2000)
    expected = [(r[0], x + [2]) for r, x in zip(rows, _ids(word_tokenizer, rows))]
    found = sorted(read_documents(spark, path).collect(), key=lambda r: r.start)
    assert _sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == _sorted(
        (i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in expected
    )
    assert [r.start for r in found] == list(np.cumsum([0] + [r.n_tokens for r in found])[:-1])
    assert [-1 if r.doc_id is None else r.doc_id for r in found] == sorted(
        -1 if r[0] is None else r[0] for r in rows
    )
    for key in (4, 7, 999):
        assert _sorted(x.tolist() for x in read_ids(spark, path, key)) == _sorted(x for i, x in expected if i == key)


def test_perfect_hash_is_one_to_one():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(5000))


@pytest.mark.parametrize("limit", [300, 2000, 10**9])
def test_shards_fit_their_limit(spark, docs, rows, limit):
    many = docs.union(spark.createDataFrame([(77, "copy " * 10, "", 0)] * 60, docs.schema))
    found = assign_shards(many, limit).collect()
    assert len(found) == len(rows) + 60
    sizes, counts = Counter(), Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
        counts[r.shard] += 1
    assert all(size <= limit or counts[x] == 1 for x, size in sizes.items())
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    prefixes = {x.partition("-")[0] for x in sizes}
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)


def _linked(rows, size, percent):
    """The id, number of shingles and smallest linked id of each row, from comparing all pairs."""
    sets = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    lowest = [min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None) for g in group]
    return [(r[0], len(s), x) for r, s, x in zip(rows, sets, lowest)]


def test_similar_documents_match_brute_force(docs, rows):
    found = link_similar(docs, words=3, percent=60).select("doc_id", "n_shingles", "component_id")
    assert _sorted(tuple(r) for r in found.collect()) == _sorted(_linked(rows, 3, 60))


def test_copied_texts_link_to_a_longer_version(spark):
    # Invented texts: 270 shingles in ten copies, and a version with 30 more, which is exactly 90 % alike.
    rows, groups = [], (4, 16, 22, 30)
    for group in groups:
        words = [f"w{group}x{i}" for i in range(304)]
        random.Random(group).shuffle(words)
        rows += [(20 * group + i, " ".join(words[:274])) for i in range(10)]
        rows.append((20 * group + 10, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = link_similar(docs, words=5, percent=90).select("doc_id", "n_shingles", "component_id")
    expected = _linked(rows, 5, 90)
    assert [x for _, _, x in expected] == [20 * group for group in groups for _ in range(11)]
    assert _sorted(tuple(r) for r in found.collect()) == _sorted(expected)


def test_benchmark_passages(spark, docs, rows):
    items = spark.createDataFrame(
        [("a", rows[10][1][20:140]), ("b", "another TEXT"), ("c", None), ("d", "!?"), ("e", "not there at all")],
        "item_id string, text string",
    )
    found = {(r.doc_id, r.n_words): r for r in find_passages(docs, items).collect()}
    assert found[4, 2].n_hit == 2 and found[4, 2].item_ids == ["b"]
    hit = {key[0] for key, r in found.items() if "a" in r.item_ids}
    assert 10 in hit and sum(r.n_hit for r in found.values()) >= 12
    assert not any({"c", "d", "e"} & set(r.item_ids) for r in found.values())


def test_personal_data(docs, spark):
    # Invented addresses and numbers.
    text = "mail a.b@c.example.org from 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, +1 (509) 555-0100"
    assert mask(text) == "mail <EMAIL> from <IP> or 10.0.0.256, card <CARD>, <PHONE>"
    assert mask("plain 12 text") == "plain 12 text"
    assert find_personal_data(docs).where(F.size("spans") > 0).count() == 0


def test_fingerprints_add_up(spark):
    row = spark.createDataFrame([("One. Two.\nThree.", "Three.", "Two.\nOne.", None)], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.fingerprint(F.col(x)) for x in "abcd")
    found = row.select(
        (fingerprints.joined(b, c) == a).alias("sum"),
        (fingerprints.without(a, b) == c).alias("rest"),
        fingerprints.likeness(a, a).alias("same"),
        fingerprints.likeness(a, d).alias("none"),
    ).first()
    assert tuple(found) == (True, True, 1.0, 0.0)


def test_repeated_passages_match_brute_force(spark, docs, rows):
    # Copies with a changed byte here and there share only parts of their runs.
    whole = _text(120, 99)
    edited = [whole[:i] + "#" + whole[i + 1 :] for i in (30, 75, 76, 200, 333)]
    rows = [*rows, *[(100 + i, x, "clash", i) for i, x in enumerate([whole, *edited, "ab" * 90])]]
    docs = spark.createDataFrame(rows, docs.schema)
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(x[i : i + 40] for x in texts for i in range(len(x) - 39))
    expected = []
    for r, x in zip(rows, texts):
        gone = {j for i in range(len(x) - 39) if seen[x[i : i + 40]] > 1 for j in range(i, i + 40)}
        expected.append((r[0], len(x), len(gone), sum(j - 1 not in gone for j in gone)))
    found = remove_repeats(docs, min_bytes=40, batches=3).drop("kept_sha256")
    assert _sorted(tuple(r) for r in found.collect()) == _sorted(expected)


def test_sentence_pieces_equal_the_library(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(docs, path, chunk_chars=150)  # most texts take several chunks
    assert _sorted((r.doc_id, r.ids) for r in encoded.collect()) == _sorted((r[0], library.encode(r[1] or "")) for r in rows)
    decoded = decode_pieces(encoded, path)
    assert _sorted((r.doc_id, r.text) for r in decoded.collect()) == _sorted((r[0], r[1] or "") for r in rows)


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = docs.where("pmod(crc32(cast(cast(doc_id as string) as binary)), 3) = 1 and lang is not null")
    found = identify_languages(held, learn_languages(docs))
    assert found.where("lang = lang_pred").count() >= 0.95 * held.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(odd, None).collect()} == {"und"}


def test_empty_tables(docs, word_tokenizer, spark):
    none = docs.where("false")
    items = spark.createDataFrame([("a", "b c")], "item_id string, text string")
    assert link_similar(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert find_passages(none, items).count() == 0
    assert find_passages(docs, items.where("false")).where("n_hit > 0").count() == 0
    assert assign_shards(none, 10).count() == 0
    assert learn_languages(none.withColumn("lang", F.lit("en"))) is None
    path = scratch_path(spark, "no-documents")
    write_token_files(none, path, word_tokenizer, end_id=2)
    assert read_documents(spark, path).count() == 0
    assert count_tokens(none, word_tokenizer, scratch_path(spark, "no-counts")).count() == 0
    ring = fingerprints.with_next(none.select("doc_id", "text"), ["doc_id"], "text", {})
    assert ring.count() == 0
