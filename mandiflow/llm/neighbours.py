"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Every tree is a sorted array of long bit strings, one bit for each side of a
random plane.  A query goes down each tree to the entries that share its longest
prefix, then all trees go up together, a bit at a time, until enough entries
have been met.  Those are compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.blocks import Search, search_blocks, usable_vectors

BITS = 24


def prefix_forest(ids: np.ndarray, x: np.ndarray, k: int, trees: int, share: float, seed: int = 7) -> Search:
    """Index rows by ascending id; a search climbs until it has met ``share`` of them."""
    size = np.sqrt(np.einsum("ij,ij->i", x, x))
    unit = (x / size[:, None]).astype(np.float32)
    draw = np.random.default_rng(seed)
    planes = [draw.normal(size=(x.shape[1], BITS)).astype(np.float32) for _ in range(trees)]
    weights = 1 << np.arange(BITS - 1, -1, -1)
    hashes = [(unit @ p > 0) @ weights for p in planes]
    orders = [np.argsort(h, kind="stable") for h in hashes]
    arrays = [h[o] for h, o in zip(hashes, orders)]
    least_met = max(k + 1, share * len(ids))

    def search(own: np.ndarray, q: np.ndarray, _: np.ndarray):
        q_size = np.sqrt(np.einsum("ij,ij->i", q, q))
        q_unit = (q / q_size[:, None]).astype(np.float32)
        # Where the entries with a common prefix start and end: by tree, bits left open, and query.
        spans = np.empty((2, trees, BITS + 1, len(q)), np.int64)
        for t, array in enumerate(arrays):
            key = (q_unit @ planes[t] > 0) @ weights
            for free in range(BITS + 1):
                low = key >> free << free
                spans[:, t, free] = np.searchsorted(array, low), np.searchsorted(array, low + (1 << free))
        met = (spans[1] - spans[0]).sum(0)
        level = np.minimum((met < least_met).sum(0), BITS)
        places, rows, scores = [], [], []
        for i in range(len(q)):
            # Trees meet some entries more than once, so the climb may have to go on.
            for free in range(level[i], BITS + 1):
                seen = np.zeros(len(ids), bool)
                for order, a, b in zip(orders, *spans[:, :, free, i]):
                    seen[order[a:b]] = True
                if seen.sum() >= least_met:
                    break
            found = np.flatnonzero(seen & (ids != own[i]))
            rough = unit[found] @ q_unit[i]
            if len(found) > k:
                found = found[rough >= np.partition(rough, -k)[-k] - 1e-5]
            score = np.einsum("ij,j->i", x[found], q[i]) / (size[found] * q_size[i])
            first = np.lexsort((found, -score))[:k]
            places.append(np.full(len(first), i))
            rows.append(ids[found[first]])
            scores.append(score[first])
        return np.concatenate(places), np.concatenate(rows), np.concatenate(scores)

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, trees: int = 32, share: float = 0.5,
                       block_rows: int = 16_384, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every query, other than the query's own id.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the cosine in
    double precision; equal scores go to the smaller id.  Zero vectors take no
    part, nor do those that ``usable_vectors`` leaves out.  The rows are dealt by
    a hash over blocks of about ``block_rows`` with a forest each, and every query
    is put to all of them.  ``trees`` and ``share`` trade time for recall.
    """
    rows = usable_vectors(vectors, id, vector).where(F.exists("v", lambda c: c != 0))
    blocks = max(1, -(-rows.count() // block_rows))
    asked = rows.join(queries.select(F.col(id).cast("long").alias("id")).distinct(), "id", "left_semi")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("least", F.lit(-1.0))
    found = search_blocks(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), asked, k,
                          lambda ids, x: prefix_forest(ids, x, k, trees, share))
    return found.withColumnRenamed("id", id)
