"""Bounded samples and the small logistic model fitted on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``part``, which gives as many numbers for each; empty without rows."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(batch).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total, pa.float64())], ["cell", "value"])

    cells = rows.mapInArrow(work, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, cells))])


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Documents of at most ``per_class`` labelled ids of either class, with their class in ``_label``.

    ``_total`` counts all labelled ids of the class, sampled or not.

    The ids with the smallest hash are taken, so the choice is the same on every
    run.  Labels that are neither 0 nor 1 are ignored, and of a repeated id the
    larger label counts.
    """
    known = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("_label"))
             .withColumn("_order", F.xxhash64("doc_id")))
    picked = [known.where(F.col("_label") == c).orderBy("_order", "doc_id").limit(per_class) for c in (0, 1)]
    totals = known.groupBy("_label").agg(F.count("*").alias("_total"))
    ids = picked[0].unionByName(picked[1]).join(F.broadcast(totals), "_label").select(F.col("doc_id").alias("_id"), "_label", "_total")
    return docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_id")).drop("_id")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> DataFrame:
    """:func:`labelled_rows` without texts over ``max_chars`` characters, which bounds what the Spark driver has to hold."""
    return labelled_rows(docs, labels, label, per_class).where(F.length("text") <= max_chars)


def hashed_sample(rows: DataFrame, id: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by a hash of their id: the same ones on every run."""
    steps = 1 << 40
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id), F.lit(steps)) < steps * size // max(size, rows.count()))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Newton fit of a ridge-penalised logistic regression; weights with the intercept last.

    Columns are standardised for the fit and the weights given back on the
    original scale.  One class alone gives a constant model of its smoothed rate.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    w = np.zeros(x.shape[1] + 1)
    w[-1] = np.log(rate / (1 - rate))
    if len(set(y.tolist())) < 2:
        return w
    mean, scale = x.mean(0), x.std(0)
    scale[scale < 1e-9] = np.inf
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    ridge = np.full(z.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = sigmoid(z @ w)
        grad = z.T @ (p - y) + ridge * w
        hess = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(ridge)
        step = np.linalg.solve(hess, grad)
        w -= step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    w[:-1] /= scale
    w[-1] -= w[:-1] @ mean
    return w


def calibrate(x: np.ndarray, y: np.ndarray, totals: dict[int, int]) -> np.ndarray:
    """Logistic fit on a sample of both classes, its intercept moved to their shares in ``totals``.

    Classes are sampled up to a fixed number each; without the move, the scores
    would depend on how much of the larger class was left out.  One class alone
    teaches no difference: every score is then one half.
    """
    if not 0 < y.sum() < len(y):
        return np.zeros(x.shape[1] + 1)
    w = fit_logistic(x, y)
    w[-1] += np.log(totals[1] / totals[0]) - np.log(y.sum() / (len(y) - y.sum()))
    return w


def sigmoid(v: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(v, -40, 40)))


def apply_logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])
