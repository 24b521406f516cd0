"""Whitened principal components of embedding vectors.

Vectors are whole numbers, so that counts, sums and equality are exact. The components are fitted on every distinct
vector once, which keeps a vector that is repeated a million times from tilting them. Spark adds up the sums and then
the centred products; only the covariance itself, one number for each pair of dimensions, reaches the driver. There a
pivoted Cholesky factorisation V = L L' is followed by one-sided Jacobi rotations of the columns of L until they are
orthogonal: their squared norms are the eigenvalues of V and their directions its eigenvectors. Working on the factor
keeps small eigenvalues accurate, and V is never squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import Scratch

_EPS = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """Components fitted on ``n`` distinct vectors with sums ``sums``; row i of ``directions`` is component i + 1."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_steps(vector: str | Column, steps: int = 256) -> Column:
    """A vector in whole steps of 1/``steps``, rounded down; null if it is null or has a null or non-finite entry."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(fine, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _products(vectors: DataFrame, mean: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mean outer product of (x - mean) @ weights over the vectors ``x``."""
    size = weights.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            y = (_matrix(batch.column(0)) - mean) @ weights
            total, n = total + y.T @ y, n + len(y)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total)), pa.array([n] * size)], ["i", "row", "n"])

    rows = vectors.select("x").mapInArrow(partial, "i int, row array<double>, n bigint")
    summed = rows.select("i", F.posexplode("row").alias("j", "v"), "n").groupBy("i", "j").agg(F.sum("v"), F.sum("n"))
    out = np.zeros((size, size))
    for i, j, v, n in summed.toLocalIterator():
        out[i, j] = v / n
    return out


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """L with V = L L', one column for each dimension that adds variance; its rows are triangular in pivot order."""
    left, columns = np.diag(v).copy(), []
    least = len(v) * _EPS * left.max(initial=0)
    used = np.zeros(len(v), bool)
    while not used.all():
        p = int(np.argmax(np.where(used, -1, left)))
        if left[p] <= least:
            break
        done = np.array(columns).reshape(-1, len(v))
        column = np.where(used, 0.0, v[:, p] - done.T @ done[:, p]) / np.sqrt(left[p])
        column[p] = np.sqrt(left[p])
        columns.append(column)
        used[p] = True
        left -= column * column
    return np.array(columns).reshape(-1, len(v)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs are rotated at once."""
    a, size = factor.copy(), factor.shape[1]
    order, rotated = np.arange(size + size % 2), size > 1
    while rotated:
        rotated = False
        for _ in range(len(order) - 1):
            p, q = order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]
            real = (p < size) & (q < size)
            p, q = p[real], q[real]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > len(a) * _EPS * np.sqrt(xx * yy)
            if turn.any():
                rotated = True
                p, q, x, y = p[turn], q[turn], x[:, turn], y[:, turn]
                z = (yy[turn] - xx[turn]) / (2 * xy[turn])
                t = np.where(z >= 0, 1.0, -1.0) / (np.abs(z) + np.hypot(1, z))
                c = 1 / np.hypot(1, t)
                a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
            order = np.r_[order[0], order[-1], order[1:-1]]
    return a


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit the components with the largest variance on the distinct arrays (of bigint) in column ``x``.

    Nulls do not count. Directions without variance are no components, so there may be fewer than asked for. All
    vectors need the same length; the commonest one counts (the shortest of equals), others are left out. Without
    any vector the result is None.
    """
    scratch = Scratch(vectors.sparkSession, "distinct-vectors")
    distinct = scratch.save(vectors.select("x").where("size(x) > 0").distinct())
    length = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return None
    distinct, n = distinct.where(F.size("x") == length["size"]), length["count"]
    totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(19,0)")).alias("s"))
    sums = [int(row["s"]) for row in totals.orderBy("pos").collect()]
    mean = np.array([s / n for s in sums])
    v = _products(distinct, mean, np.eye(len(sums)))
    columns = orthogonal_columns(pivoted_cholesky(v))
    variances = (columns * columns).sum(0)
    top = np.argsort(-variances, kind="stable")[:components]
    directions = (columns[:, top] / np.sqrt(variances[top])).T
    whitened = _products(distinct, mean, directions.T / np.sqrt(variances[top]))
    error = float(np.abs(whitened - np.eye(len(top))).max(initial=0))
    return Whitening(n, sums, directions, variances[top], float(np.trace(v)), error)


def whiten(vector: str | Column, model: Whitening) -> Column:
    """struct(deviation, whitened): the scaled distance from the mean, and the vector along each component.

    ``deviation`` is the sum of (n x - S) squared over the dimensions, exactly. ``whitened`` has variance 1 and no
    correlation over the vectors that the model was fitted on. A vector of another length than theirs gives null.
    """
    size = len(model.sums)
    mean = np.array([s / model.n for s in model.sums])
    weights = model.directions.T / np.sqrt(model.variances)

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in arrays:
            fits = np.array([v.is_valid and len(v) == size for v in vectors], bool)
            x = _matrix(vectors.filter(pa.array(fits))) if fits.any() else np.zeros((0, size), np.int64)
            most = model.n * int(np.abs(x.astype(float)).max(initial=0) + 1) + max(map(abs, model.sums))
            exact = np.int64 if size * most * most < 1 << 62 else object
            off = x.astype(exact) * model.n - np.array(model.sums, exact)
            deviation, whitened = iter((off * off).sum(1).tolist()), iter((x - mean) @ weights)
            rows = [{"deviation": Decimal(next(deviation)), "whitened": next(whitened)} if ok else None for ok in fits]
            yield pa.array(rows, pa.struct([("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))]))

    vector = F.col(vector) if isinstance(vector, str) else vector
    return project(vector)
