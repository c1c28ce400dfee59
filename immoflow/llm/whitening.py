"""Whitening of vectors by shifted Cholesky QR.

Whitened vectors have uncorrelated components of variance one. The centred rows
X are written as Q R, with orthonormal columns in Q: each pass sums the Gram
matrix of the rows so far, and solving the rows by its Cholesky factor brings
them closer to orthonormal. The first factor is taken with a small shift, so
that it exists for nearly dependent columns too. The product of the factors is
R, whose singular values and vectors are those of X. Squaring X itself would lose
half of the digits; here the last passes square rows that are all but
orthonormal. Only matrices of the vectors' length leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

MOST_PASSES = 20
# Once this near to orthonormal, one more factor is exact to rounding.
NEARLY = 1e-8


def _rows(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return batch.column("vec").flatten().to_numpy().reshape(len(batch), length)


def sum_over(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, length: int,
             kind: type = np.float64) -> np.ndarray:
    """The sum of ``part`` over all batches of rows, added up in a tree of tasks.
    ``part`` returns ``size`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            total += part(_rows(batch, length)).ravel()
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    return vectors.select("vec").mapInArrow(add, "total binary").rdd.map(
        lambda row: np.frombuffer(row.total, kind)).treeAggregate(np.zeros(size, kind), np.add, np.add, depth=3)


@dataclass
class Whitening:
    """The mean (``sums`` over ``n``), directions of falling variance as columns,
    their variances, and each one's share of the total variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def from_mean(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the rows' exact distance from the mean."""
        return self.n * rows - self.sums

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.from_mean(rows) / self.n @ (self.directions / np.sqrt(self.variances))

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference of the whitened rows' covariance from the identity."""
        k = len(self.variances)

        def moments(rows: np.ndarray) -> np.ndarray:
            white = np.column_stack([self.project(rows), np.ones(len(rows))])
            return white.T @ white

        found = sum_over(vectors, moments, (k + 1) ** 2, len(self.sums)).reshape(k + 1, k + 1) / max(self.n, 1)
        means = found[-1, :-1]
        return float(np.abs(found[:-1, :-1] - np.outer(means, means) - np.eye(k)).max(initial=0))


def fit_whitening(vectors: DataFrame, length: int, components: int) -> Whitening:
    """Learn the first ``components`` directions from all rows of ``vec``, arrays
    of ``length`` whole numbers.

    Directions in which the rows don't differ, up to rounding, are left out."""
    n, *sums = sum_over(vectors, lambda rows: np.r_[len(rows), rows.sum(axis=0)], length + 1, length, np.int64).tolist()
    model = Whitening(n, np.array(sums, np.int64), np.eye(length), np.ones(length), np.ones(length))
    if not n or not length:
        return Whitening(n, model.sums, np.empty((length, 0)), np.empty(0), np.empty(0))

    def gram(basis: np.ndarray, factor: np.ndarray) -> np.ndarray:
        def square(rows: np.ndarray) -> np.ndarray:
            solved = np.linalg.solve(factor.T, (model.project(rows) @ basis).T)
            return solved @ solved.T

        size = basis.shape[1]
        return sum_over(vectors, square, size * size, length).reshape(size, size)

    found = gram(np.eye(length), np.eye(length))
    size, sides = np.linalg.eigh(found)
    tiny = np.finfo(float).eps
    varied = size > 4 * length * tiny * size[-1]
    basis = np.eye(length) if varied.all() else sides[:, varied]
    rank = basis.shape[1]
    shift = 11 * (n * rank + rank * (rank + 1)) * tiny / 2 * size[-1]
    factor = np.linalg.cholesky(basis.T @ found @ basis + shift * np.eye(rank)).T
    for _ in range(MOST_PASSES if rank else 0):
        found = gram(basis, factor)
        factor = np.linalg.cholesky(found).T @ factor
        if np.abs(found - np.eye(rank)).max() < NEARLY:
            break
    _, spread, turned = np.linalg.svd(factor)
    directions = basis @ turned.T
    # Either sign is right; the largest entry decides.
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(rank)]) if rank else 1
    variances = spread ** 2 / n
    first = slice(0, components)
    return Whitening(n, model.sums, directions[:, first], variances[first], (variances / variances.sum())[first])


def whiten(vectors: DataFrame, components: int, id_col: str = "vec_id", vec_col: str = "vec") -> DataFrame:
    """Every vector in its first ``components`` whitened components.

    Vectors are arrays of whole numbers. Returns vec_id, n (rows learned from),
    deviation (the sum of squares of n times the distance from the mean, exact;
    NULL where it doesn't fit 64 bits), whitened and explained (arrays by falling
    variance) and identity_error, the largest difference of the whitened rows'
    covariance from the identity. Covariances have the divisor n.

    All rows take part but vectors that are NULL or hold NULL, and those of
    another length than most (the shorter, if two are as frequent). Repeated
    rows and ids count each time. If the vectors vary in fewer directions than
    ``components``, the arrays are shorter; a single row gives empty ones. No rows
    give none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vec_col).cast("array<long>").alias("vec")) \
        .where(F.forall("vec", lambda x: x.isNotNull()))
    rows = materialize(rows, f"{run_folder(spark, 'whitening')}/vectors")
    most = rows.groupBy(F.size("vec").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = most.length if most else 0
    rows = rows.where(F.size("vec") == length)
    model = fit_whitening(rows, length, components)
    error = model.identity_error(rows)
    result = pa.schema([("vec_id", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _rows(batch, length)
            away = model.from_mean(own)
            large = (away.astype(float) ** 2).sum(axis=1) > 9.2e18
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array((away ** 2).sum(axis=1), mask=large),
                pa.array(list(model.project(own)), pa.list_(pa.float64()))], schema=result)

    return rows.select(F.col("vec_id").cast("long"), "vec").mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>"
    ).select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
             F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
