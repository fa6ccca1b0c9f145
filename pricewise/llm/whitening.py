"""Whitening of vectors: projection on the principal components, each scaled to variance one.

Spark sums up the mean and the covariance; the covariance matrix is then split by
spectral divide and conquer. The polar factor of the matrix less a shift, found by
dynamically weighted Halley steps in QR form, has the eigenvalues 1 and -1 on the
two sides of the shift. It gives projectors onto both invariant subspaces, and each
half is split again until single components are left. The components are sent to
the tasks, which whiten all vectors. All that leaves the tasks before is a sum for
each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import unused_name

SHIFTS = (0.0, 0.11, -0.13, 0.23, -0.29, 0.37, -0.41)  # tried in turn, against the spread of the eigenvalues
ROWS = 4_096
EPS = np.finfo(float).eps


def matrix_sign(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 or -1."""
    n, one = len(a), np.eye(len(a))
    x, least = a / np.linalg.norm(a), 1e-15  # bounds the singular values of x from below
    while abs(1 - least) > 10 * EPS:
        square = least**2
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack((np.sqrt(w) * x, one)))[0]
        x = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        x, least = (x + x.T) / 2, min(1.0, least * (u + v * square) / (1 + w * square))
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift near the mean eigenvalue; None if all are equal."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    for shift in SHIFTS:
        sign = matrix_sign(a - (mean + shift * spread) * np.eye(n))
        above = round((n + np.trace(sign)) / 2)
        # A shift that is an eigenvalue itself leaves values other than 1 and -1.
        if 0 < above < n and np.abs(sign @ sign - np.eye(n)).max() < 1e-10:
            projector = (sign + np.eye(n)) / 2
            basis = projector @ np.random.default_rng(n).normal(size=(n, above))
            for _ in range(2):
                basis = projector @ np.linalg.qr(basis)[0]
            basis = np.linalg.qr(basis, mode="complete")[0]
            return basis[:, :above], basis[:, above:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns; the largest part of each is positive."""
    least = len(covariance) * EPS * np.linalg.norm(covariance)
    found, left = [], [np.eye(len(covariance))]
    while left:
        basis = left.pop()
        own = basis.T @ covariance @ basis
        own = (own + own.T) / 2
        # Where all eigenvalues are equal, any basis has unit eigenvectors.
        alike = np.linalg.norm(own - np.trace(own) / max(len(own), 1) * np.eye(len(own))) <= least
        halves = None if alike else _split(own)
        if halves:
            left += [basis @ half for half in halves]
        else:
            found += zip(np.diag(own), basis.T)
    values, vectors = np.array([value for value, _ in found]), np.array([vector for _, vector in found]).reshape(len(found), -1)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[order]
    if len(vectors):
        vectors *= np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])[:, None]
    return values[order], vectors.T


@dataclass
class Whitening:
    """``components``: unit eigenvectors as columns, by falling variance ``variances``; ``sums``: of each dimension."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    def explained(self) -> list[float | None]:
        """The share of each component in the total variance."""
        total = self.variances.sum()
        return [float(v / total) if total > 0 else None for v in self.variances]

    def apply(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The first ``most`` whitened parts of each vector; NaN for components without variance."""
        variances = self.variances[:most]
        real = variances > 100 * len(self.variances) * EPS * self.variances.max(initial=0)
        return (vectors - self.sums / self.rows) @ self.components[:, :most] / np.sqrt(np.where(real, variances, np.nan))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _total(vectors: DataFrame, dimension: int, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``size`` numbers that ``measure`` gives for a block of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                total += measure(_matrix(batch.column("vector").slice(a, ROWS), dimension))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "n"])

    sums = vectors.select("vector").mapInArrow(run, "at bigint, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[sums.column("at").to_numpy()] = sums.column("n").to_numpy()
    return total


def _covariance(rows: int, total: np.ndarray, dimension: int) -> np.ndarray:
    """From sums of products and of values around a point near the mean."""
    mean = total[dimension**2 :] / rows
    return total[: dimension**2].reshape(dimension, dimension) / rows - np.outer(mean, mean)


def _products(own: np.ndarray) -> np.ndarray:
    return np.concatenate(((own.T @ own).ravel(), own.sum(axis=0)))


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector``) without null vectors and parts and those not of the commonest length."""
    whole = vectors.filter("vector is not null").filter(F.forall("vector", F.isnotnull))
    common = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.filter(F.size("vector") == (common.n if common else 0))


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """The whitening of all rows of ``vectors``, whose ``vector`` are complete and of one length; None without rows.

    Repeated rows count each time. Values are centred before they are multiplied, so
    a large common offset costs no precision; sums of whole numbers are exact up to 2**53.
    """
    first = vectors.first()
    if first is None:
        return None
    dimension = len(first.vector)
    total = _total(vectors, dimension, dimension + 1, lambda own: np.append(own.sum(axis=0), len(own)))
    rows, sums = int(total[-1]), total[:-1]
    centre = sums / rows
    covariance = _covariance(rows, _total(vectors, dimension, dimension * (dimension + 1), lambda own: _products(own - centre)), dimension)
    return Whitening(rows, sums, *principal_components((covariance + covariance.T) / 2))


def whitening_error(vectors: DataFrame, model: Whitening, most: int) -> float | None:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry; None without variance."""
    size = min(most, len(model.variances))
    total = _total(vectors, len(model.sums), size * (size + 1), lambda own: _products(model.apply(own, most)))
    error = np.abs(_covariance(model.rows, total, size) - np.eye(size))
    return None if np.isnan(error).all() else float(np.nanmax(error))


def whiten(vectors: DataFrame, model: Whitening, most: int) -> DataFrame:
    """``vectors`` with ``whitened``, the first ``most`` whitened parts of every row; a component without variance gives null.

    If there is a column ``whitened`` already, the new one is ``whitened_``.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def whitened(column: pa.Array) -> pa.Array:
        white = shared.value.apply(_matrix(column, len(shared.value.sums)), most)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel(), from_pandas=True))

    return vectors.withColumn(unused_name(vectors, "whitened"), whitened("vector"))
