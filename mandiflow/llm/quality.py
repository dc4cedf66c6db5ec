"""Text quality by co-training.

Two classifiers see different sides of a document: one its text, the other its
metadata (source, language, length).  In each round either one labels all
unlabelled documents it is sure of, and the other one learns from them.  A
last calibration on labelled documents kept out of training weighs both views.
"""

from __future__ import annotations

import operator
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.samples import apply_logistic, calibrate, labelled_rows, sigmoid, summed
from mandiflow.session import materialize

LANG_BUCKETS, SOURCE_BUCKETS = 16, 64

# One class for every byte: space, line break, lower case, upper case, digit, sentence marks, shouting, signs, other.
_CLASS = np.full(256, 8, np.uint8)
for _k, _chars in enumerate((b" \t", b"\r\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"()-",
                             b"!?", b"#$%&*+/<=>@[\\]^_`{|}~")):
    _CLASS[list(_chars)] = _k


@dataclass(frozen=True)
class QualityModel:
    text: tuple[float, ...]
    metadata: tuple[float, ...]
    both: tuple[float, ...]


def text_view(text: str | None) -> np.ndarray:
    """Shares of character classes, and how much words and lines repeat, over the whole text."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_CLASS[raw], minlength=9) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    n = len(words)
    repeats = sum(map(operator.eq, words, words[1:])) / max(1, n)
    variety = np.log1p(len(set(words))) / np.log1p(n) if n else 0.0
    letters = max(1e-9, shares[2] + shares[3])
    return np.array([*shares, shares[3] / letters, repeats, variety, len(set(lines)) / len(lines),
                     min(len(text) / max(1, n), 50.0) / 10, float(n == 0), float(n < 20)])


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """Language and source as hashed indicators, and the length; null is a value of its own."""
    v = np.zeros(LANG_BUCKETS + SOURCE_BUCKETS + 3)
    v[zlib.crc32(repr(lang).encode()) % LANG_BUCKETS] = 1
    v[LANG_BUCKETS + zlib.crc32(repr(source).encode()) % SOURCE_BUCKETS] = 1
    size = np.log1p(max(0, n_chars or 0)) / 10
    v[-3:] = size, size * size, float(n_chars is None)
    return v


def _metadata_columns(docs: DataFrame) -> list[Column]:
    """The three metadata columns, null where the table lacks one."""
    types = {"lang": "string", "source": "string", "n_chars": "long"}
    return [(F.col(c) if c in docs.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]


Views = tuple[np.ndarray, np.ndarray]


def _views(batch: pa.RecordBatch) -> Views:
    """Both views of the rows (text features, language, source, length), each with a last column of ones."""
    text = np.array(batch.column(0).to_pylist(), float)
    meta = np.array([metadata_view(*r) for r in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))])
    return tuple(np.hstack([x, np.ones((len(x), 1))]) for x in (text, meta))


def _slopes(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Row count, gradient and curvature of the logistic loss, in one row of numbers."""
    p = sigmoid(x @ w)
    return np.concatenate([[len(x)], x.T @ (p - y), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])


def co_train(known: Views, y: np.ndarray, free: DataFrame, rounds: int = 3, steps: int = 4, sure: float = 0.95,
             penalty: float = 1.0) -> Views:
    """Weights of both views, the intercepts last.

    In a round each view learns from the labelled rows and from all unlabelled ones
    where the other view was at least ``sure`` before the round.  Together those
    count as much as the labelled rows, however many they are.  Every Newton step
    is one pass over ``free``, which returns sums only.
    """
    sizes = [x.shape[1] for x in known]
    moments = summed(free, lambda batch: np.concatenate([m for x in _views(batch) for m in (x.sum(0), np.square(x).sum(0))]))
    spread, at = [], 0
    for x, size in zip(known, sizes):
        both = moments[at:at + 2 * size].reshape(2, size) if len(moments) else np.zeros((2, size))
        total, squares = both[0] + x.sum(0), both[1] + np.square(x).sum(0)
        spread.append(np.maximum(squares / total[-1] - np.square(total / total[-1]), 0) + 1e-12)
        at += 2 * size
    # The penalty is that of columns with unit variance; the intercept has next to none.
    ridges = [np.append(penalty * v[:-1], 1e-6) for v in spread]
    weights = [np.zeros(size) for size in sizes]

    def improve(view: int, others: np.ndarray) -> None:
        size, w = sizes[view], weights[view]
        sums = _slopes(known[view], y, w)
        if others[0]:
            sums = sums + others * (len(y) / others[0])
        change = np.linalg.solve(sums[1 + size:].reshape(size, size) + np.diag(ridges[view] + 1e-9), sums[1:1 + size] + ridges[view] * w)
        most = np.abs(known[view] @ change).max()
        weights[view] = w - change * min(1.0, 5.0 / (most + 1e-12))

    for view in (0, 1):
        for _ in range(25):
            improve(view, np.zeros(1 + sizes[view] + sizes[view] ** 2))
    for _ in range(rounds if len(moments) else 0):
        teachers = list(weights)
        for _ in range(steps):
            learners = list(weights)

            def lessons(batch: pa.RecordBatch) -> np.ndarray:
                views, found = _views(batch), []
                for own, other in ((0, 1), (1, 0)):
                    p = sigmoid(views[other] @ teachers[other])
                    clear = np.maximum(p, 1 - p) >= sure
                    found.append(_slopes(views[own][clear], (p[clear] >= 0.5).astype(float), learners[own]))
                return np.concatenate(found)

            sums = summed(free, lessons)
            cut = 1 + sizes[0] + sizes[0] ** 2
            improve(0, sums[:cut])
            improve(1, sums[cut:])
    return weights[0], weights[1]


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of either class and on all unlabelled ones.

    Only numbers computed from the texts reach the Spark driver: those of the
    labelled sample, and sums.  Without labelled documents of both classes every score is one half.
    """
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_view(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

    columns = ["_text", "lang", "source", "n_chars"]
    docs = materialize(docs.sparkSession, docs.select("doc_id", features("text").alias("_text"), *_metadata_columns(docs)), "views")
    known = labelled_rows(docs, labels, "quality", per_class).select("doc_id", "_label", "_total", *columns).collect()
    known.sort(key=lambda r: (r.doc_id, r._text))
    if not known:
        return QualityModel((0.0,) * (len(text_view("")) + 1), (0.0,) * (len(metadata_view("", "", 0)) + 1), (0.0,) * 3)
    text, meta = _views(pa.RecordBatch.from_arrays([pa.array([r[c] for r in known]) for c in columns], columns))
    y = np.array([r._label for r in known], float)
    kept = np.arange(len(known)) % 3 == 0
    learn = ~kept if (~kept).any() else kept
    free = docs.join(labels.select("doc_id"), "doc_id", "left_anti").select(*columns)
    w_text, w_meta = co_train((text[learn], meta[learn]), y[learn], materialize(docs.sparkSession, free, "unlabelled"))
    both = np.stack([_logit(sigmoid(text[kept] @ w_text)), _logit(sigmoid(meta[kept] @ w_meta))], 1)
    # The penalty keeps either view from ruling alone.
    w_both = calibrate(both, y[kept], {r._label: r._total for r in known})
    return QualityModel(*(tuple(map(float, w)) for w in (w_text, w_meta, w_both)))


def score_quality(docs: DataFrame, model: QualityModel, score: str = "quality") -> DataFrame:
    """Add the chance (0 to 1) that each document is good.

    Null texts count as empty ones, missing metadata as unknown.  An existing
    column named like ``score`` is replaced; all other columns stay.
    """
    w_text, w_meta, w_both = (np.array(w) for w in (model.text, model.metadata, model.both))

    @F.arrow_udf("double")
    def scored(texts: pa.Array, langs: pa.Array, sources: pa.Array, sizes: pa.Array) -> pa.Array:
        text = np.array([text_view(t.as_py()) for t in texts]).reshape(len(texts), -1)
        rows = zip(langs.to_pylist(), sources.to_pylist(), sizes.to_pylist())
        meta = np.array([metadata_view(*r) for r in rows]).reshape(len(texts), -1)
        both = np.stack([_logit(apply_logistic(text, w_text)), _logit(apply_logistic(meta, w_meta))], 1)
        return pa.array(apply_logistic(both, w_both))

    return docs.withColumn(score, scored.asNondeterministic()("text", *_metadata_columns(docs)))
