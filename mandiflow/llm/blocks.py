"""Searching vectors in blocks: every query row meets every block of rows that it may need.

Rows and queries of a block are brought together by one shuffle and sorted, rows
first.  A task keeps the index of one block and streams the queries past it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.session import materialize

# (ids of the queries, their vectors, other columns) -> places in the query batch, row ids, scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, id: str, vector: str) -> DataFrame:
    """Columns ``id`` and ``v`` (doubles) of the vectors that can be compared, one for each id.

    Left out are null ids, vectors that are null, empty or hold null or non-finite
    components, and those of another length than most have.  Of rows that repeat
    an id the smallest vector counts.
    """
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    rows = table.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", number))
    rows = materialize(table.sparkSession, rows.groupBy("id").agg(F.min("v").alias("v")), "vectors")
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Slices of one block (first column) and of one kind (second column)."""
    for batch in batches:
        keys = np.stack([np.asarray(batch.column(k).cast(pa.int64())) for k in (0, 1)], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)]):
            if b > a:
                yield (int(keys[a, 0]), bool(keys[a, 1])), batch.slice(a, b - a)


def search_blocks(rows: DataFrame, queries: DataFrame, k: int, index: Callable[[np.ndarray, np.ndarray], Search]) -> DataFrame:
    """The ``k`` best rows of each query: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    ``rows`` has ``block``, ``id`` and ``v``, ``queries`` also ``least``, a score
    known to be reached.  ``index`` gets the ids and vectors of one block, by
    ascending id, and returns its search.  Equal scores go to the smaller id.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        at, search = None, None
        for (block, is_query), part in _runs(batches):
            if block != at:
                at, search, held = block, None, []
            if not is_query:
                held.append(part)
                continue
            if search is None:
                if not held:
                    continue
                search = index(np.concatenate([np.asarray(h.column(2)) for h in held]),
                               np.concatenate([matrix(h.column(3)) for h in held]))
                held = held[:1]
            ids = np.asarray(part.column(2))
            for a in range(0, len(ids), 1024):
                own = ids[a:a + 1024]
                place, found, score = search(own, matrix(part.column(3).slice(a, 1024)), np.asarray(part.column(4))[a:a + 1024])
                yield pa.RecordBatch.from_arrays([pa.array(own[place]), pa.array(found), pa.array(score.astype(float))],
                                                 ["query_id", "id", "score"])

    both = (rows.select("block", F.lit(False).alias("is_query"), "id", "v", F.lit(0.0).alias("least"))
            .unionByName(queries.select("block", F.lit(True).alias("is_query"), "id", "v", "least")))
    found = (both.repartition("block").sortWithinPartitions("block", "is_query", "id")
             .mapInArrow(searched, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
