"""Whitening of embeddings by the leading eigenvectors of their covariance.

The covariance matrix is never formed.  The Jacobi-Davidson method only needs its
products with a few vectors, and each product is one pass over the table: every
task centres its rows and returns one small matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.blocks import matrix
from mandiflow.llm.samples import summed
from mandiflow.session import materialize

Product = Callable[[np.ndarray], np.ndarray]


def finite(vector: str) -> Column:
    """Whether a vector is neither null nor empty nor holds null or non-finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def _orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the part of ``block`` that is orthogonal to ``others``."""
    for _ in range(2):
        for other in others:
            block = block - other @ (other.T @ block)
        norms = np.linalg.norm(block, axis=0)
        block = block[:, norms > 0] / norms[norms > 0]
    u, s, _ = np.linalg.svd(block, full_matrices=False)
    return u[:, s > 1e-8]


def _minres(product: Product, values: np.ndarray, against: np.ndarray, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve (A - value) t = right orthogonally to ``against``, for every column and its value at once.

    Minimal residuals over the Krylov space of each column; a step costs one product for all columns.
    """
    project = lambda x: x - against @ (against.T @ x)
    size = lambda x: np.linalg.norm(x, axis=0)
    old, new = np.zeros_like(right), project(right)
    beta = size(new)
    rest = beta.copy()
    new = new / np.maximum(beta, 1e-300)
    found, way, before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, sin, cos_before, sin_before = np.ones(len(beta)), np.zeros(len(beta)), np.ones(len(beta)), np.zeros(len(beta))
    beta = np.zeros(len(beta))
    for _ in range(steps):
        y = project(product(new) - new * values)
        alpha = (new * y).sum(0)
        y = project(y - new * alpha - old * beta)
        beta_next = size(y)
        # Two earlier rotations applied to the new column of the tridiagonal matrix, then its own.
        far, near = sin_before * beta, cos * cos_before * beta + sin * alpha
        diagonal = cos * alpha - sin * cos_before * beta
        norm = np.maximum(np.hypot(diagonal, beta_next), 1e-300)
        cos_before, sin_before, cos, sin = cos, sin, diagonal / norm, beta_next / norm
        before, way = way, (new - way * near - before * far) / norm
        found = found + way * (cos * rest)
        rest = -sin * rest
        old, new, beta = new, y / np.maximum(beta_next, 1e-300), beta_next
    return found


def leading_eigenpairs(product: Product, dimensions: int, k: int, inner_steps: int = 4, keep: int = 96,
                       max_rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric positive matrix and their vectors, as columns.

    ``product`` multiplies the matrix with the columns given.  Jacobi-Davidson:
    Ritz pairs of a growing search space, widened by corrections from a few
    steps of MINRES.  A pair is locked once its residual is down to rounding; the
    search goes on until no Ritz value exceeds a locked one.  ``keep`` bounds
    the search space, which then restarts from its best part.
    """
    k = min(k, dimensions)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((dimensions, min(dimensions, k + 4))))
    image = product(basis)
    for _ in range(max_rounds):
        small = basis.T @ image
        theta, inner = np.linalg.eigh((small + small.T) / 2)
        theta, inner = theta[::-1], inner[:, ::-1]
        scale = max([*theta[:1], *values[:1], 1e-300])
        if len(values) >= k and (not len(theta) or theta[0] <= values.min() + 1e-12 * scale):
            break
        ritz, moved = basis @ inner, image @ inner
        wanted = min(max(k - len(values), 1), len(theta))
        residual = moved - ritz * theta
        residual = residual - locked @ (locked.T @ residual)
        done = np.linalg.norm(residual[:, :wanted], axis=0) <= 4 * np.finfo(float).eps * np.sqrt(dimensions) * scale
        ready = wanted if done.all() else int(done.argmin())
        if locked.shape[1] + basis.shape[1] == dimensions:  # the search space is everything: its pairs are exact
            locked, values = np.hstack([locked, ritz]), np.append(values, theta)
            break
        if ready:  # lock the leading pairs that are exact, and search on beside them
            locked, values = np.hstack([locked, ritz[:, :ready]]), np.append(values, theta[:ready])
            basis, image = ritz[:, ready:], moved[:, ready:]
            if basis.shape[1]:
                continue
        elif basis.shape[1] > keep:
            basis, image = ritz[:, :k + keep // 4], moved[:, :k + keep // 4]
        if basis.shape[1]:
            right = -residual[:, ready:wanted]
            change = _minres(product, theta[ready:wanted], np.hstack([locked, ritz[:, :wanted]]), right, inner_steps)
        else:
            change = np.random.default_rng(len(values)).standard_normal((dimensions, 1))
        change = _orthonormal(change, locked, basis)[:, :dimensions - locked.shape[1] - basis.shape[1]]
        if not change.shape[1]:
            change = _orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((dimensions, 1)), locked, basis)
        basis, image = np.hstack([basis, change]), np.hstack([image, product(change)])
    order = np.argsort(-values, kind="stable")[:k]
    return values[order], locked[:, order]


def usable(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is finite and as long as most are (the shorter, if two lengths are equally common); written once."""
    rows = materialize(table.sparkSession, table.where(finite(vector)), "vectors")
    usual = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(vector) == (usual["size"] if usual else 0))


def _summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    return summed(rows.select(F.col(vector).cast("array<double>")), lambda batch: part(matrix(batch.column(0))))


@dataclass(frozen=True)
class Whitening:
    """Means, the leading eigenpairs of the covariance (vectors as columns) and its trace."""
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def weights(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)

    def explained(self) -> list[float]:
        return (self.values / self.trace).tolist()


def covariance_product(rows: DataFrame, vector: str, mean: np.ndarray, n: int) -> Product:
    """Multiplies the covariance of the rows with the columns of a matrix, in one pass over the table."""
    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ columns)
        return _summed(rows, vector, part).reshape(columns.shape) / n
    return product


def fit_whitening(rows: DataFrame, vector: str, k: int) -> Whitening:
    """Fit on all rows, which :func:`usable` has given.

    Components without variance cannot be whitened and are left out, so equal
    vectors, a single one or an empty table give no component.
    """
    n = rows.count()
    if not n:
        return Whitening(np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    mean = _summed(rows, vector, lambda x: x.sum(0)) / n
    trace = float(_summed(rows, vector, lambda x: np.square(x - mean).sum(keepdims=True))[0]) / n
    values, vectors = leading_eigenpairs(covariance_product(rows, vector, mean, n), len(mean), k)
    real = values > 1e-12 * trace
    return Whitening(mean, values[real], vectors[:, real], trace)


def whiten(rows: DataFrame, vector: str, model: Whitening, output: str = "whitened") -> DataFrame:
    """Add the whitened components of each row's vector as an array of doubles, replacing a column of that name."""
    mean, weights = model.mean, model.weights()

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return vectors
        return pd.Series(list((np.stack(vectors.to_numpy()) - mean) @ weights))

    return rows.withColumn(output, project(F.col(vector).cast("array<double>")))


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: its largest absolute difference."""
    if not len(model.values):
        return 0.0
    weights, mean = model.weights(), model.mean

    def part(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ weights
        return y.T @ y
    covariance = _summed(rows, vector, part).reshape(len(model.values), -1) / rows.count()
    return float(np.abs(covariance - np.eye(len(covariance))).max())
