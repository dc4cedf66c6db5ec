"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of the edges (``a``, ``b``) to one ``root`` of its component.

    In each round every node joins the neighbour (or itself) that comes first in
    a random order, and the edges move on to those.  A round leaves a constant
    share of the nodes in expectation, whatever the shape of the graph; the steps
    are then read backwards.  No node's neighbours are ever gathered in one place.
    """
    spark, steps = edges.sparkSession, []
    while True:
        edges = materialize(spark, edges.where("a <> b").distinct(), "edges")
        if edges.isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("order"), F.col(c).alias("node"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least(order("a"), order("b")))["node"].alias("next"))
        steps.append(step := materialize(spark, step, "step"))
        for side in ("a", "b"):
            moved = step.select(F.col("node").alias(side), "next")
            edges = edges.join(moved, side).drop(side).withColumnRenamed("next", side)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop().withColumnRenamed("next", "root")
    while steps:
        later = roots.select(F.col("node").alias("next"), "root")
        roots = steps.pop().join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    return roots
