"""Whitening against numpy's eigenvectors and plain sums of whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from tradewind.llm.whitening import fixed_point, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def _rows() -> list[tuple]:
    """Invented vectors that vary unequally, with repeats and unusable ones."""
    made = np.random.default_rng(7).normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 5
    rows = [(i, x.tolist(), "clash", 0) for i, x in enumerate(made.astype(np.float32))]
    rows += [(1000 + i, rows[3][1], "clash", 0) for i in range(40)] + [rows[5]]
    bad = [None, [None] * 6, [1.0, float("nan")] + [0.0] * 4, [float("-inf")] + [0.0] * 5]
    return rows + [(2000 + i, x, "clash", 0) for i, x in enumerate(bad)]


def test_whitened_rows_match_numpy(spark):
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = whiten(table.select("vec_id", fixed_point("embedding").alias("x")), components=4).collect()
    kept = [(i, [int(np.floor(64 * float(c))) + 1_000_000 for c in v]) for i, v, *_ in rows if i < 2000]
    fit = np.array(sorted({tuple(x) for _, x in kept}), object)
    n, total = len(fit), fit.sum(0)
    centred = (fit - total / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 4 * len(kept)
    by_key = {(r.vec_id, r.component): r for r in found}
    for k in range(4):
        ours = np.array([by_key[i, k + 1].whitened for i, _ in kept])
        plain = np.array([(np.array(x, float) - (total / n).astype(float)) @ vectors[:, k] for _, x in kept]) / np.sqrt(values[k])
        assert min(abs(ours - plain).max(), abs(ours + plain).max()) < 1e-8
        assert by_key[0, k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    for i, x in kept:
        assert by_key[i, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(x, total))
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_components_of_flat_and_equal_variances():
    chosen = np.random.default_rng(1)
    thin = chosen.normal(size=(5, 2))
    for matrix in (np.eye(7), thin @ thin.T, np.zeros((3, 3)), np.diag([1e9, 1.0, 1e-3, 0.0])):
        values, vectors = principal_components(matrix)
        expected = np.linalg.eigvalsh(matrix)[::-1]
        assert np.allclose(values, expected[: len(values)], rtol=1e-9)
        assert len(values) == np.linalg.matrix_rank(matrix, hermitian=True, tol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_large_equal_and_missing_vectors(spark):
    huge = spark.createDataFrame([(1, [1 << 40, 0]), (2, [-(1 << 40), 3]), (3, [7, 1])], "vec_id long, x array<long>")
    found = {(r.vec_id, r.component): r for r in whiten(huge).collect()}
    assert found[1, 1].deviation is None and found[3, 1].deviation == (3 * 7 - 7) ** 2 + (3 * 1 - 4) ** 2
    assert found[1, 1].identity_error < 1e-4
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], huge.schema)
    assert whiten(same).count() == 0
    assert whiten(huge.where("false")).count() == 0
    with pytest.raises(ValueError, match="one length"):
        whiten(huge.union(spark.createDataFrame([(4, [1])], huge.schema)))
