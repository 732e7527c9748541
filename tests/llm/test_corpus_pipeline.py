"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

from corpus_pipeline import drop_benchmark_copies


def test_short_benchmark_items_drop_only_their_own_copies(spark, tmp_path):
    # Invented items and documents.
    item = "how many ships left the port of Åland before noon today"
    items = [("a", "Paris"), ("b", "forty two"), ("c", item), ("d", None), ("e", "?!")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (1, "Grain went from Paris to Rouen"),
        (2, "paris!"),
        (3, "Forty-two."),
        (4, "forty two ships"),
        (5, f"They asked: {item}?"),
        (6, item.replace("port", "bay")),
        (7, "Paris Paris"),
        (8, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_benchmark_copies(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 6, 7, 8]
