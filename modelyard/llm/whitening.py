"""Whitening of vectors by shifted Cholesky QR.

The centred rows form a tall matrix A.  Each pass adds up the Gram matrix of the rows in
every task, and its Cholesky factor R gives rows with more nearly orthogonal columns by a
triangular solve.  The product of the factors is the R of A = QR, so its singular values and
right singular vectors are those of A, without squaring A's condition number as the
covariance does.  Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import with_fields
from modelyard.llm.vectors import matrix

_EPSILON = np.finfo(float).eps
MAX_PASSES = 8


@dataclass
class Whitening:
    """``pivot`` and ``shift`` add up to the mean; ``components`` holds unit vectors as columns,
    by falling ``variances``.  ``error`` is the largest entry of the whitened rows' covariance
    minus the identity, as measured."""

    n: int
    sums: np.ndarray
    pivot: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        # Subtracting whole numbers first keeps all digits when the mean is far from zero.
        return (rows - self.pivot) - self.shift

    def apply(self, rows: np.ndarray, k: int) -> np.ndarray:
        """The first ``k`` whitened coordinates; NaN for a component without variance."""
        scale = np.sqrt(self.variances[:k])
        known = scale > 0
        out = np.full((len(rows), len(scale)), np.nan)
        out[:, known] = self.centred(rows) @ (self.components[:, :k][:, known] / scale[known])
        return out


def _total(rows: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over blocks of all rows; empty without rows.

    Tasks add up their own blocks, and Spark adds those sums entry by entry.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                own = measure(matrix(batch[0])).ravel()
                sums = own if sums is None else sums + own
        if sums is not None:
            yield pa.RecordBatch.from_pydict({"entry": np.arange(len(sums)), "part": sums.astype(float)})

    entries = rows.select(vector).mapInArrow(partial, "entry bigint, part double").groupBy("entry").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in sorted(entries.collect())])


def _cholesky(gram: np.ndarray, n: int) -> np.ndarray:
    """Upper triangular R with R'R = gram, shifted just enough to exist."""
    d = len(gram)
    shift = 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(d)).T
        except np.linalg.LinAlgError:
            least = 11 * (n * d + d * (d + 1)) * _EPSILON * np.trace(gram)
            shift = max(10 * shift, least, np.finfo(float).tiny)


def fit_whitening(rows: DataFrame, vector: str, k: int | None = None) -> Whitening | None:
    """Mean and principal components of all rows; None without rows.

    The vectors must be of one length and hold finite numbers.  Whole numbers are summed
    exactly while the sums stay below 2^53.  ``k`` coordinates (default: all) are audited for
    ``error``.  Directions whose variance is lost in rounding count as having none.
    """
    sums = _total(rows, vector, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    if not len(sums):
        return None
    n, sums = int(sums[0]), sums[1:]
    pivot = np.round(sums / n)
    d = len(sums)
    model = Whitening(n, sums, pivot, (sums - n * pivot) / n, np.eye(d), np.zeros(d))
    factor = np.eye(d)
    for number in range(MAX_PASSES):
        done = factor

        def gram(x: np.ndarray) -> np.ndarray:
            q = np.linalg.solve(done.T, model.centred(x).T)
            return q @ q.T

        found = _total(rows, vector, gram).reshape(d, d)
        if not found.any():
            return model  # all rows are equal
        spread, basis = np.linalg.eigh(found)
        # Columns without variance stay at zero, the others become orthogonal.
        nothing = spread < d * _EPSILON
        if number and np.all((abs(spread - 1) < 0.1) | nothing):
            break
        factor = _cholesky(found, n) @ factor
    factor = np.sqrt(np.where(nothing, 0, spread))[:, None] * basis.T @ factor
    _, sizes, directions = np.linalg.svd(factor)
    sizes[sizes < sizes[0] * _EPSILON * d] = 0
    model.components, model.variances = directions.T, sizes ** 2 / n

    k = k or d
    known = int((model.variances[:k] > 0).sum())

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x, known)
        return np.concatenate([white.sum(axis=0)[None], white.T @ white])

    mean, *second = _total(rows, vector, moments).reshape(known + 1, known) / n
    model.error = float(abs(np.array(second) - np.outer(mean, mean) - np.eye(known)).max())
    return model


def whiten(rows: DataFrame, model: Whitening, vector: str, k: int) -> DataFrame:
    """All rows with ``whitened``, their first ``k`` coordinates; null for a component without variance.

    An existing column of that name is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rows = rows.drop("whitened")
    kept = rows.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = shared.value.apply(matrix(batch[vector]), k)
                ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                values = pa.array(white.ravel(), from_pandas=True)
                columns = [*(batch[c] for c in kept), pa.ListArray.from_arrays(pa.array(ends), values)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "whitened"])

    return rows.mapInArrow(project, with_fields(rows.schema, "whitened array<double>"))
