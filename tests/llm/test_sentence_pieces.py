"""Piece encoding of giant texts, and what workers remember."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tradewind.llm.piece_encoding import PieceModel, prepare
from tradewind.llm.sentence_pieces import decode_pieces, encode_pieces, spread_chunks


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _odd_text(seed: int, n: int) -> str:
    """Invented text with runs of spaces, long words and letters that the model lacks."""
    chosen = random.Random(seed)
    parts = ["port", "grain ships", "  ", "   ", "été", "x" * 70, "\n", "雪", "tariffs,", "ab" * 30, " "]
    return "".join(chosen.choice(parts) + chosen.choice(["", " "]) for _ in range(n))


def test_chunks_give_the_ids_of_the_library(path, spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    texts = [_odd_text(i, 40 + 30 * i) for i in range(12)] + [" " * 500, "y" * 500, " a" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chunk_chars in (60, 230):
        found = {r.doc_id: r.ids for r in encode_pieces(docs, path, chunk_chars=chunk_chars).collect()}
        assert found == {i: library.encode(x) for i, x in enumerate(texts)}


def test_memory_keeps_its_limits_and_the_ids(path):
    small, large = PieceModel(path, max_words=50, max_pairs=80), PieceModel(path)
    for seed in range(10):
        text = prepare(_odd_text(seed, 60) + " ".join(f"word{seed}x{i}" for i in range(40)))
        assert small.encode(text).tolist() == large.encode(text).tolist()
        assert len(small.known) <= 50 and len(small.apart) <= 80


def test_chunks_of_one_text_take_several_tasks(spark):
    chunks = spark.range(9).selectExpr("cast('a' as binary) as text_key", "cast(id as int) as chunk").coalesce(1)
    spread = spread_chunks(chunks).selectExpr("spark_partition_id() as task").distinct()
    assert spread.count() >= 3


def test_decoding_takes_the_place_of_a_text_column(path, spark):
    rows = spark.createDataFrame([(1, "old", None)], "doc_id long, text string, ids array<int>")
    assert [tuple(r) for r in decode_pieces(rows, path).collect()] == [(1, "")]
    assert decode_pieces(rows.where("false"), path).count() == 0
    assert encode_pieces(rows.where("false"), path).count() == 0


def test_a_new_word_is_merged_once_for_all_texts(path, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    library, model = SentencePieceProcessor(model_file=path), PieceModel(path)
    merged, merge = [], model._merge_words

    def count(words, length):
        merged.extend(words.to_pylist())
        return merge(words, length)

    monkeypatch.setattr(model, "_merge_words", count)
    texts = ["", " ", *(_odd_text(i, 50) for i in range(40)), "a▁b  c", "\u0000 \U0001f6a2雪"]
    for _ in range(2):
        found = model.encode_all(pa.array([prepare(x) for x in texts], pa.string()))
        assert found.to_pylist() == [library.encode(x) for x in texts]
    assert len(merged) == len(set(merged)) > 0
