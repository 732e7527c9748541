"""Whitening vectors: uncorrelated components of variance 1, the strongest first.

Vectors are whole numbers (:func:`fixed_point`), so all sums over the table are
exact and don't depend on how rows are dealt to tasks.  Only sums with one entry
a dimension, or a pair of dimensions, reach Spark's driver.  There a pivoted
Cholesky factor of the scatter is rotated until its columns are orthogonal (the
one-sided Jacobi method); their norms give the eigenvalues and their directions
the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.session import scratch_path

#: Whole numbers up to this size are exact as doubles, and so are their sums.
_EXACT = 1 << 53


def fixed_point(vector: str, steps: int = 64, offset: int = 1_000_000) -> Column:
    """The entries of a float vector as whole ``steps`` of a unit, plus ``offset``.

    Null where the vector is null or holds a null, infinite or undefined entry.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(c))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``a`` with ``a @ a.T`` equal to a positive semidefinite matrix; one column for each rank."""
    rest, columns = matrix.copy(), []
    least = np.finfo(float).eps * len(matrix) * max(matrix.diagonal(), default=0.0)
    while len(columns) < len(matrix):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal."""
    a = np.concatenate([factor, np.zeros((len(factor), factor.shape[1] % 2))], axis=1)
    n = a.shape[1]
    players = np.arange(n)
    for _ in range(60):
        unlike = 0.0
        for _ in range(n - 1):
            # All pairs of a round are disjoint, so they turn at once.
            p, q = players[: n // 2], players[n // 2 :][::-1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            unlike = max(unlike, (np.abs(xy[turn]) / size[turn]).max(initial=0.0))
            half = (yy - xx) / (2 * np.where(turn, xy, 1.0))
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            a[:, p], a[:, q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
        if unlike < 1e-15:
            break
    return a[:, : factor.shape[1]] if not factor.shape[1] % 2 else a


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, falling, and their unit eigenvectors as columns.

    The largest entry of each eigenvector is positive.
    """
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((rotated * rotated).sum(0))
    falling = np.argsort(-norms, kind="stable")
    falling = falling[norms[falling] > 0]
    vectors = rotated[:, falling] / norms[falling]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])]) if vectors.size else 1.0
    return norms[falling] ** 2, vectors * signs


def _rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch["x"].flatten(), np.int64).reshape(batch.num_rows, -1)


def _exact_product(a: np.ndarray) -> np.ndarray:
    """``a.T @ a`` in whole numbers."""
    largest = int(np.abs(a).max(initial=0))
    if largest * largest * len(a) < _EXACT:
        return (a.astype(float).T @ a.astype(float)).astype(np.int64).astype(object)
    return a.astype(object).T @ a.astype(object)


def _summed(fit: DataFrame, table) -> np.ndarray:
    """The exact sum over all rows of the whole numbers that ``table`` gives for some of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = table(_rows_of(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([int(x) for x in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], names=["at", "value"])

    sums = fit.mapInArrow(add, "at int, value decimal(38,0)").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([int(r.value) for r in sums.orderBy("at").collect()], object)


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """One row for every vector and component: its place on that component in standard deviations.

    ``vec_id``, ``component`` (from 1), ``n`` (different vectors), ``deviation``
    (the sum over dimensions of ``(n * x - S)**2``, where ``S`` is the sum of all
    different vectors; null if it takes over 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of ``whitened`` is from the identity, at most).

    ``vector_col`` holds arrays of whole numbers of one length.  Null vectors are
    left out.  Each different vector counts once, however many rows have it.
    There are fewer components if the vectors span fewer dimensions, and no rows
    if all are equal.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(vector_col).isNotNull()).select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("x"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    kind = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit_path = scratch_path(spark, "different-vectors")
    rows.select("x").distinct().write.parquet(fit_path)
    fit = spark.read.parquet(fit_path)
    lengths = [r[0] for r in fit.select(F.size("x")).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors must have one length, not {lengths[0]} and {lengths[1]}")
    n = fit.count()
    if not n or not lengths[0]:
        return spark.createDataFrame([], kind)

    total = _summed(fit, lambda x: x.astype(object).sum(0) if np.abs(x).max() > 1 << 40 else x.sum(0))
    middle = np.array([int(s) // n for s in total], np.int64)
    left = total - n * middle.astype(object)
    d = len(middle)
    scatter = _summed(fit, lambda x: _exact_product(x - middle)).reshape(d, d) * n - np.outer(left, left)
    covariance = np.array([[int(x) / (n * n) for x in row] for row in scatter], float)
    values, directions = principal_components(covariance)
    chosen = min(components, len(values))
    if not chosen:
        return spark.createDataFrame([], kind)
    explained = values[:chosen] / covariance.trace()
    scaled, mean = directions[:, :chosen] / np.sqrt(values[:chosen]), np.array([int(x) / n for x in left], float)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - mean) @ scaled

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((chosen + 1, chosen))
        for batch in batches:
            found = project(_rows_of(batch))
            sums += np.concatenate([found.T @ found, found.sum(0)[None]])
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], names=["at", "value"])

    sums = fit.mapInArrow(gram, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    found = np.array([r.value for r in sums.collect()]).reshape(-1, chosen) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(chosen)).max(initial=0.0))

    def deviations(x: np.ndarray) -> pa.Array:
        furthest = n * int(np.abs(x - middle).max(initial=0)) + max(map(abs, left))
        if furthest * furthest * d < 1 << 63:
            return pa.array((((x - middle) * n - left.astype(np.int64)) ** 2).sum(1))
        exact = (((x - middle).astype(object) * n - left) ** 2).sum(1)
        return pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            x = _rows_of(batch) if size else np.zeros((0, d), np.int64)
            each = pa.array(np.repeat(np.arange(size), chosen))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(each),
                    pa.array(np.tile(np.arange(1, chosen + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * chosen, n)),
                    deviations(x).take(each),
                    pa.array(project(x).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * chosen, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(place, kind)
