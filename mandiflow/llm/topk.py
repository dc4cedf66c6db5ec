"""Exact search for the largest inner products with two cover trees.

Rows and queries are both put into trees whose nodes hold a centre and the
radius that covers all below it.  No product between two nodes can exceed what
centres and radii allow, so a pair of nodes is left out as soon as that is less
than the worst k-th score in the group of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.blocks import Search, matrix, search_blocks, usable_vectors
from mandiflow.llm.samples import hashed_sample
from mandiflow.session import materialize

CELLS, SAMPLE, BLOCK_ROWS = 16, 2048, 8192
_LEAF, _PLACES = 256, 1 << 14  # _PLACES: more than the rows of any block


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray) -> Node:
    """Halve the covering radius from level to level, down to leaves of few rows or of equal ones.

    Rows that lie too far apart to be covered in groups stay together in one leaf.
    """
    centre = x[rows[0]]
    away = np.sqrt(((x[rows] - centre) ** 2).sum(1))
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    rest, alone = rows, []
    while len(rest) and len(alone) < 8:
        near = ((x[rest] - x[rest[0]]) ** 2).sum(1) <= (node.radius / 2) ** 2
        if near.sum() * 8 < _LEAF:
            alone.append(rest[near])
        else:
            node.children.append(cover_tree(x, rest[near]))
        rest = rest[~near]
    if node.children and (left := np.concatenate([*alone, rest])).size:
        far = math.sqrt(((x[left] - centre) ** 2).sum(1).max())
        node.children.append(Node(left, centre, far))
    return node


def _most(q: Node, d: Node) -> float:
    """No product of a vector below ``q`` and one below ``d`` is larger."""
    a, b = math.sqrt(q.centre @ q.centre), math.sqrt(d.centre @ d.centre)
    return float(q.centre @ d.centre) + a * d.radius + b * q.radius + q.radius * d.radius


def dual_tree_search(ids: np.ndarray, x: np.ndarray, k: int) -> Search:
    """Index rows of whole numbers, at most ``_PLACES`` by ascending id, for searches of their ``k`` best."""
    tree = cover_tree(x, np.arange(len(x)))

    def search(own: np.ndarray, q: np.ndarray, least: np.ndarray):
        # One number says it all: the score first, then the place from the end, so that equal scores go to smaller ids.
        best = np.full((len(q), k), -np.inf)
        itself = np.where(np.isin(own, ids), np.searchsorted(ids, own), -1)
        pairs = [(cover_tree(q, np.arange(len(q))), tree)]
        while pairs:
            a, b = pairs.pop()
            worst = np.maximum(np.floor(best[a.rows].min(1) / _PLACES), least[a.rows]).min()
            if _most(a, b) < worst - 1e-6 * abs(worst):
                continue
            if a.children or b.children:
                split = [(c, d) for c in a.children or [a] for d in b.children or [b]]
                pairs += sorted(split, key=lambda p: _most(*p))  # the most promising pair comes next
                continue
            for at in range(0, len(b.rows), 2048):
                rows = b.rows[at:at + 2048]
                scores = (q[a.rows] @ x[rows].T) * _PLACES + (_PLACES - 1 - rows)
                scores[itself[a.rows][:, None] == rows] = -np.inf
                scores = np.hstack([best[a.rows], scores])
                best[a.rows] = np.partition(scores, -k, axis=1)[:, -k:]
        place, column = np.nonzero(best > -np.inf)
        found = best[place, column]
        score = np.floor(found / _PLACES)
        return place, ids[(_PLACES - 1 - (found - score * _PLACES)).astype(int)], score

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every query, other than the query's own id.

    ``queries`` are rows of the same kind.  Vectors must hold whole numbers, with
    products below 2^38.  Returns ``query_id``, ``rank`` from 1, the id and
    ``score``; equal scores go to the smaller id.  See ``usable_vectors`` for the
    rows that take no part.

    The top level of the tree are ``CELLS`` centres far apart in a sample of about
    ``SAMPLE`` rows.  Cells with more than ``BLOCK_ROWS`` rows are dealt over
    several blocks, each with a tree of its own.  The sample also gives each query
    a first bound on its k-th score, which spares it the blocks out of reach.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id, vector)
    sample = hashed_sample(rows, "id", SAMPLE).orderBy("id").collect()
    known_ids = np.array([r.id for r in sample], np.int64)
    known = np.array([r.v for r in sample] or np.empty((0, 1)))
    centres = known[:1]
    while 0 < len(centres) < min(CELLS, len(known)):
        away = ((known[:, None] - centres) ** 2).sum(2).min(1)
        centres = np.vstack([centres, known[away.argmax()]])

    @F.arrow_udf("struct<cell: int, away: double>")
    def nearest(column: pa.Array) -> pa.Array:
        x = matrix(column)
        away = np.stack([((x - c) ** 2).sum(1) for c in centres], 1)
        return pa.StructArray.from_arrays([pa.array(away.argmin(1), pa.int32()), pa.array(np.sqrt(away.min(1)))], ["cell", "away"])

    rows = materialize(spark, rows.withColumn("near", nearest("v")).select("id", "v", "near.*"), "cells")
    cells = {r.cell: (r.n, r.radius) for r in rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    parts = {c: -(-2 * n // BLOCK_ROWS) for c, (n, _) in cells.items()}  # twice as many: a hash deals unevenly
    count = F.element_at(F.create_map(*(F.lit(v) for item in (parts or {0: 1}).items() for v in item)), F.col("cell"))
    block = lambda cell, part: cell * F.lit(1 << 32) + part

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, q = np.asarray(part.column(0)), matrix(part.column(1))
                scores = q @ known.T
                scores[ids[:, None] == known_ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(known) >= k else np.full(len(ids), -np.inf)
                for c, (_, radius) in cells.items():
                    reach = q @ centres[c] + np.sqrt((q ** 2).sum(1)) * radius
                    kept = np.flatnonzero(reach >= least - 1e-6 * np.abs(least))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(kept), part.column(1).take(kept), pa.array(least[kept]),
                                                      pa.array(np.full(len(kept), c, np.int32))], ["id", "v", "least", "cell"])

    asked = rows.join(queries.select(F.col(id).cast("long").alias("id")).distinct(), "id", "left_semi").select("id", "v")
    asked = (asked.mapInArrow(routed, "id long, v array<double>, least double, cell int")
             .withColumn("part", F.explode(F.sequence(F.lit(0), count - 1))).withColumn("block", block(F.col("cell"), F.col("part"))))
    rows = rows.withColumn("block", block(F.col("cell"), F.pmod(F.xxhash64("id"), count)))
    found = search_blocks(rows, asked, k, lambda ids, x: dual_tree_search(ids, x, k))
    return found.select("query_id", "rank", F.col("id").alias(id), F.col("score").cast("long").alias("score"))
