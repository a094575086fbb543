"""Whitening of embeddings: their main directions, each scaled to variance one.

Vectors hold whole numbers (scale real ones first), so their sums are exact and the mean can be taken off
without rounding, however far from zero they lie. Blocks of centred rows are reduced by QR decomposition
wherever they are, and the small triangles are merged in the same way. The last triangle has all there is to know:
Householder reflections make it bidiagonal, the dqds algorithm finds its singular values to full relative
accuracy, and a twisted factorisation at each of them gives the direction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.vectors import matrix, of_one_length
from heatwatch.sources.workspace import stored

ROWS_AT_ONCE = 8192
# Partial results of all partitions are merged in so many groups, and these in fewer, before the driver gets them.
MERGES = (1024, 32)
NEGLIGIBLE = (100 * np.finfo(float).eps) ** 2
# Singular values whose squares differ by less than this share of the largest have no directions of their own.
TIED = 1e-11


def bidiagonalise(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, with square = U B V' for some orthogonal U."""
    a, n = square.astype(float).copy(), len(square)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector u so that x - 2 u u'x has one entry, the first."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(u)
        return u / norm if norm > 0 else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < n:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _dqds_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One quotient-difference transform; None if the shift is above the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds with shifts."""
    size = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if size == 0:
        return np.zeros(len(diagonal))
    q = np.maximum((diagonal / size) ** 2, 1e-60)
    out, blocks = [], [(q, (upper / size) ** 2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        cuts = np.flatnonzero(e <= NEGLIGIBLE * (shifted + np.minimum(q[:-1], q[1:])))
        if len(q) == 1:
            out.append(shifted + q[0])
        elif len(cuts):
            for a, b in zip([0, *(cuts + 1)], [*(cuts + 1), len(q)]):
                blocks.append((q[a:b], e[a : b - 1], shifted))
        else:
            # The smaller value of the last two rows is close to the smallest of all, or above it.
            low, high, between = q[-1] + e[-1], q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1]
            half = (high - low) / 2
            root = half + np.copysign(np.hypot(half, np.sqrt(between)), half)
            shift = min(max(low - between / root if root else low, 0.0), q.min())
            for _ in range(60):
                if (step := _dqds_step(q, e, shift)) is not None:
                    break
                shift *= 0.9 if _ == 0 else 0.5
            else:
                shift, step = 0.0, _dqds_step(q, e, 0.0)
            blocks.append((*step, shifted + shift))
    return np.sort(out)[::-1] * size**2


def directions(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) of a bidiagonal matrix for its squared singular values.

    B'B less a square is factorised from above and from below; the vector is read off where both meet with the
    smallest remainder. All squares are worked on at once. Tied ones share a space, which inverse iteration finds.
    """
    n, size = len(diagonal), np.sqrt(max(squares[0], 1e-300))
    a = np.where(np.abs(diagonal) < 1e-30 * size, 1e-30 * size, diagonal) / size
    b, value = upper / size, squares / size**2
    d, low = a * a, b / a[:-1]

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < 1e-290, 1e-290, x)

    top, bottom = np.empty((n, len(value))), np.empty((n, len(value)))
    above, below = np.empty((n, len(value))), np.empty((n, len(value)))
    top[0], bottom[-1] = -value, d[-1] - value
    for i in range(n - 1):
        above[i] = d[i] * low[i] / safe(top[i] + d[i])
        top[i + 1] = above[i] * low[i] * top[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / safe(d[i] * low[i] ** 2 + bottom[i + 1])
        below[i] = low[i] * ratio
        bottom[i] = bottom[i + 1] * ratio - value
    remainder = top + bottom + value

    def vector(column: int, twist: int) -> np.ndarray:
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -above[i, column] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -below[i, column] * z[i]
        return z / np.linalg.norm(z)

    out = np.empty((n, len(value)))
    first = 0
    while first < len(value):
        last = first + 1
        while last < len(value) and value[last - 1] - value[last] <= TIED:
            last += 1
        if last == first + 1:
            out[:, first] = vector(first, int(np.argmin(np.abs(remainder[:, first]))))
        else:
            out[:, first:last] = np.random.default_rng(0).normal(size=(n, last - first))
            square = np.diag(d + np.append(0, b * b)) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
            for _ in range(4):
                solved = np.linalg.solve(square - (value[first] + 1e-14) * np.eye(n), out[:, first:last])
                out[:, first:last] = np.linalg.qr(np.concatenate([out[:, :first], solved / np.linalg.norm(solved, axis=0)], axis=1))[0][:, first:]
        first = last
    return out


def _merged(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], combine: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """A matrix of `width` columns that each partition computes and that any two can be combined into one."""

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        yield pa.RecordBatch.from_pydict({"part": pa.array([0]), "cells": pa.array([partial(batches).tobytes()], pa.binary())})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        found = reduce(combine, (np.frombuffer(c).reshape(-1, width) for c in parts.sort_values("part")["cells"]))
        return pd.DataFrame({"part": parts["part"].iloc[:1], "cells": [found.tobytes()]})

    parts = rows.mapInArrow(one, "part long, cells binary").withColumn("part", F.spark_partition_id().cast("long"))
    for groups in MERGES:
        parts = parts.groupBy((F.col("part") % groups).alias("group")).applyInPandas(merge, "part long, cells binary")
    left = sorted(parts.collect())
    return reduce(combine, (np.frombuffer(p.cells).reshape(-1, width) for p in left)) if left else np.zeros((0, width))


@dataclass
class Whitening:
    """What whitens vectors: their number and exact sums, the directions (columns) and their variances."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, whole: np.ndarray) -> np.ndarray:
        return (whole * self.count - self.sums) / self.count

    def whitened(self, whole: np.ndarray) -> np.ndarray:
        return self.centred(whole) @ self.directions / np.sqrt(self.variances)


def fit(vectors: DataFrame, length: int, most_components: int) -> Whitening:
    """Learn from all rows of vectors (one column of whole-number vectors of this length).

    Directions are numbered by falling variance; those without any variance are left out.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(length, np.int64), 0
        for batch in batches:
            total += matrix(batch.column(0), length).sum(axis=0)
            count += batch.num_rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(length), "total": total, "rows": np.full(length, count)})

    added = vectors.mapInArrow(sums, "place long, total long, rows long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
    found = sorted(added.collect())
    if not found or not found[0].rows:
        return Whitening(0, np.zeros(length, np.int64), np.zeros((length, 0)), np.zeros(0), 0.0)
    start = Whitening(found[0].rows, np.array([f.total for f in found]), np.zeros((length, 0)), np.zeros(0), 0.0)

    def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.concatenate([a, b]), mode="r")

    def triangle(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((0, length))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = combine(out, start.centred(matrix(batch.column(0).slice(at, ROWS_AT_ONCE), length)))
        return out

    r = _merged(vectors, triangle, combine, length)
    r = np.concatenate([r, np.zeros((length - len(r), length))])
    diagonal, upper, v = bidiagonalise(r)
    squares = squared_singular_values(diagonal, upper)
    chosen = squares[:most_components]
    chosen = chosen[chosen > max(length, 10) * np.finfo(float).eps ** 2 * squares[0] * start.count]
    if not len(chosen):
        return start
    found = v @ directions(diagonal, upper, squares)[:, : len(chosen)]
    return Whitening(start.count, start.sums, found, chosen / start.count, float((r * r).sum()) / start.count)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of all whitened vectors differs from the identity matrix."""
    length, width = len(model.sums), len(model.variances)

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((width + 1, width))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                white = model.whitened(matrix(batch.column(0).slice(at, ROWS_AT_ONCE), length))
                out += np.concatenate([white.T @ white, white.sum(axis=0, keepdims=True)])
        return out

    if not width:
        return 0.0
    found = _merged(vectors, moments, np.add, width) / model.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())


def whiten(rows: DataFrame, most_components: int = 32) -> tuple[DataFrame, Whitening, float]:
    """Whitened vectors with the model behind them and its identity_error.

    rows has vec_id and vector, an array of longs; further columns are left aside. Returns, for every row with a
    vector: vec_id, deviation (exact sum of the squares of count * entry - sum) and whitened, an array with one
    double per component. Null vectors, vectors with a null entry and those of an unusual length are left out.
    Repeated rows count as often as they occur. Vectors that are all equal have no component.
    """
    rows, length = of_one_length(rows.select("vec_id", "vector"), "vector")
    rows = stored(rows, "vectors")
    model = fit(rows.select("vector"), length, most_components)
    error = identity_error(rows.select("vector"), model)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                whole = matrix(part["vector"], length)
                off = whole * model.count - model.sums
                if float(np.abs(off).max()) ** 2 * length >= 2.0**62:
                    off = off.astype(object)
                deviation = pa.array((off * off).sum(axis=1).tolist(), pa.decimal128(38, 0))
                white = model.whitened(whole)
                lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
                yield pa.RecordBatch.from_arrays([part["vec_id"], deviation, lists], ["vec_id", "deviation", "whitened"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(transform, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>"), model, error
