"""Scratch folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from tradewind.session import checkpoint_root, path_exists, scratch_path


def test_scratch_paths_are_new_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second
    assert first.startswith(root + "/tradewind/x-")
    assert not path_exists(spark, first)


def test_path_exists(spark, tmp_path):
    assert path_exists(spark, str(tmp_path))
    assert not path_exists(spark, str(tmp_path / "missing"))
