"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Sums and the covariance are gathered by Spark; only they, whose size depends on the
number of dimensions alone, reach the driver.  There the eigenvectors are found
interval by interval with contour integrals: solving shifted systems around a circle
projects random vectors onto the eigenvectors whose eigenvalues lie inside, and the
Rayleigh-Ritz step separates them.  Inertia counts say beforehand how many there
are, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are counted in steps of 1/64, from -1,000,000 on, so that sums are exact.
STEPS, ORIGIN = 64, 1_000_000
#: Larger entries count as this many steps, which keeps them within a long.
MOST_STEPS = 1 << 40
#: Eigenvalues sought by one contour, unless more lie too close together to be parted.
PER_CONTOUR = 8
#: Points on the upper half of a contour; the lower half mirrors them.
CONTOUR_POINTS = 12
#: Components with a smaller share of the variance are rounding errors and cannot be scaled to 1.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learns: row ``i`` of ``components`` belongs to ``variances[i]``."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def scaled(self) -> np.ndarray:
        """The matrix that centred vectors are multiplied with."""
        return self.components.T / np.sqrt(self.variances)


def usable(batches: Iterator[pa.RecordBatch], dimension: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-numbered entries of the vectors without null or non-finite entries, by length."""
    for batch in batches:
        column = batch.column("vector")
        size = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
        values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.maximum(size, 0))
        for length in np.unique(size[size > 0]) if dimension is None else [dimension]:
            rows = np.flatnonzero(size == length)
            entries = values[(ends[rows] - length)[:, None] + np.arange(length)]
            good = np.isfinite(entries).all(axis=1)
            steps = np.clip(np.floor(STEPS * entries[good]), -MOST_STEPS, MOST_STEPS)
            if len(steps):
                yield batch.column("id").take(pa.array(rows[good])), steps.astype(np.int64) + ORIGIN


def entry_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and sum of each entry, over the vectors of the most frequent length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for _, x in usable(batches):
            rows, sums = found.get(x.shape[1], (0, 0))
            found[x.shape[1]] = rows + len(x), sums + x.sum(axis=0)
        for length, (rows, sums) in found.items():
            yield pa.record_batch({"length": np.full(length, length), "entry": np.arange(length), "n": np.full(length, rows), "total": sums})

    sums = vectors.mapInArrow(add, "length long, entry long, n long, total long").groupBy("length", "entry")
    sums = sums.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    longest = sums.agg(F.max(F.struct("n", "length")).alias("most")).select("most.length")
    rows = sums.join(F.broadcast(longest), "length").orderBy("entry").collect()  # one row an entry
    return (rows[0]["n"] if rows else 0), np.array([row["total"] for row in rows], np.int64)


def covariance(vectors: DataFrame, rows: int, sums: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of all vectors after multiplication with ``onto``; they are centred before."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = onto.shape[1]
        products = np.zeros((size, size))
        for _, x in usable(batches, len(sums)):
            centred = (x - sums / rows) @ onto
            products += centred.T @ centred
        i, j = np.triu_indices(size)
        yield pa.record_batch({"i": i, "j": j, "product": products[i, j]})

    products = vectors.mapInArrow(multiply, "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    result = np.zeros((onto.shape[1],) * 2)
    for row in products.toLocalIterator():
        result[row["i"], row["j"]] = result[row["j"], row["i"]] = row["product"] / rows
    return result


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix (its inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for d, s in zip(diagonal[1:], side):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - shifts - s * s / pivot
        count += pivot > 0
    return count


def contours(diagonal: np.ndarray, side: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals ``(low, high, eigenvalues inside)`` that hold the ``wanted`` largest eigenvalues, falling.

    Bisection by inertia counts places the ends in the widest gaps.
    """
    radius = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    bottom, top = (diagonal - radius).min(), (diagonal + radius).max()
    margin = 1e-3 * (top - bottom) + np.finfo(float).eps * abs(top)
    number = np.arange(1, len(diagonal) + 1)
    low, high = np.full(len(diagonal), bottom - margin), np.full(len(diagonal), top + margin)
    for _ in range(40):
        middle = (low + high) / 2
        above = count_above(diagonal, side, middle) >= number
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    ends = np.concatenate(([top + margin], (low[:-1] + high[1:]) / 2, [bottom - margin]))
    gaps = np.concatenate(([0], low[:-1] - high[1:], [np.inf]))  # gap i lies below the first i eigenvalues
    found, done = [], 0
    while done < wanted:
        last = min(done + PER_CONTOUR, len(diagonal))
        cut = done + 1 + int(np.argmax(gaps[done + 1 : last + 1]))
        while gaps[cut] <= 1e-9 * (top - bottom):  # a cluster stays together
            cut += 1
        inside = np.diff(count_above(diagonal, side, ends[[done, cut]]))[0]
        found.append((ends[cut], ends[done], int(inside)))
        done = cut
    return found


def eigenvectors_within(matrix: np.ndarray, low: float, high: float, inside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues of a symmetric matrix between ``low`` and ``high``, falling, and their vectors as rows."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    inverses = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) for turn in turns]
    project = sum(weight * (radius * turn * inverse).real for weight, turn, inverse in zip(weights, turns, inverses)) / 2
    accuracy = 1e-13 * np.abs(matrix).sum(axis=1).max()
    width = min(size, 2 * inside + 4)
    while True:
        basis = np.random.default_rng(0).standard_normal((size, width))
        for _ in range(30):
            basis, _ = np.linalg.qr(project @ basis)
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ turned
            found = np.flatnonzero((values > low) & (values < high))[::-1]
            error = np.linalg.norm(matrix @ basis[:, found] - basis[:, found] * values[found], axis=0)
            if len(found) == inside and (error <= accuracy).all():
                return values[found], basis[:, found].T
        if width == size:
            raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {len(found)} were found")
        width = min(size, 2 * width)


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows."""
    if len(matrix) == 1 or not np.trace(matrix) > 0:
        return np.diag(matrix)[:1], np.eye(len(matrix))[:1]
    parts = [eigenvectors_within(matrix, *x) for x in contours(*tridiagonal(matrix), min(wanted, len(matrix)))]
    values, vectors = np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])
    return values[:wanted], vectors[:wanted]


def fit(table: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """Learn the strongest components of all usable vectors; None if there are no usable vectors or they are all equal."""
    vectors = table.select(F.lit(0).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    rows, sums = entry_sums(vectors)
    if not rows:
        return None
    matrix = covariance(vectors, rows, sums, np.eye(len(sums)))
    values, parts = largest_components(matrix, components)
    strong = values > LEAST_SHARE * np.trace(matrix)
    if not strong.any():
        return None
    found = Whitening(rows, sums, parts[strong], values[strong], float(np.trace(matrix)), 0.0)
    error = covariance(vectors, rows, sums, found.scaled) - np.eye(strong.sum())
    return Whitening(rows, sums, found.components, found.variances, found.total_variance, float(np.abs(error).max()))


def whiten(table: DataFrame, learnt: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Project every usable vector: ``id_column, deviation, whitened`` (one number a component).

    Left out are null vectors, those with null or non-finite entries, and those of
    another length than most.  ``deviation`` is the exact squared distance of a
    vector's steps from their mean, times the squared number of vectors; it is null
    where it exceeds a long.  Repeated rows and null ids stay.
    """
    shared = table.sparkSession.sparkContext.broadcast(learnt)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for ids, x in usable(batches, len(fitted.sums)):
            centred = x - fitted.sums / fitted.rows
            whitened = centred @ fitted.scaled
            away = fitted.rows * x - fitted.sums
            large = fitted.rows**2 * (centred**2).sum(axis=1) >= 2.0**62
            ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.record_batch({
                id_column: ids, "deviation": pa.array((away * away).sum(axis=1), mask=large),
                "whitened": pa.ListArray.from_arrays(ends, whitened.ravel()),
            })

    vectors = table.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    return vectors.mapInArrow(apply, f"`{id_column}` long, deviation long, whitened array<double>")
