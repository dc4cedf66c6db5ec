"""Exact percentiles without a buffer that grows with the rows.

Spark's own ``percentile`` holds every distinct value of a group in one place.
Here fixed-size sketches first bracket each wanted rank.  Only the few values
within a bracket are then counted and put in order, next to a plain count of the
rows below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.session import materialize


def exact_percentiles(rows: DataFrame, value: Column | str, fractions: Sequence[float], by: str | None = None,
                      accuracy: int = 10_000) -> DataFrame:
    """``by`` and ``percentiles``, an array of the interpolated percentiles of ``value`` at the ``fractions``.

    Nulls do not count; a group without values has no row, except that without
    ``by`` there is always one.  A sketch that missed its rank is noticed, and its
    bracket is made ten times wider.
    """
    spark = rows.sparkSession
    value = F.col(value) if isinstance(value, str) else value
    group = F.col(by) if by else F.lit(0)
    known = materialize(spark, rows.select(group.alias("g"), value.cast("double").alias("v")).where("v is not null"), "values")
    wanted = F.array(*[F.lit(float(f)) for f in fractions])
    while True:
        margin = 2 / accuracy
        sides = [f - margin for f in fractions] + [f + margin for f in fractions]
        sketched = F.percentile_approx("v", F.array(*[F.lit(min(max(s, 0.0), 1.0)) for s in sides]), accuracy)
        ends = [F.min("v") if s <= 0 else F.max("v") if s >= 1 else sketched[i] for i, s in enumerate(sides)]
        brackets = known.groupBy("g").agg(F.count("*").alias("n"), F.array(*ends).alias("side"))
        brackets = materialize(spark, brackets.withColumnRenamed("g", "own"), "brackets")
        near = known.join(brackets, F.col("g").eqNullSafe(F.col("own")))
        at = range(len(fractions))
        below = near.groupBy("own").agg(F.first("n").alias("n"), F.array(*[F.count_if(F.col("v") < F.col("side")[i]) for i in at]).alias("below"))
        ranks = below.select("own", F.posexplode(F.arrays_zip("below", wanted.alias("f"))).alias("at", "r"), "n").select(
            "own", "at", F.col("r.below").alias("below"), (F.col("r.f") * (F.col("n") - 1)).alias("place"))

        within = F.filter(F.array(*map(F.lit, at)), lambda i: F.col("v").between(F.col("side")[i], F.col("side")[i + len(fractions)]))
        counts = near.select("own", F.explode(within).alias("at"), "v").groupBy("own", "at", "v").count().withColumnsRenamed({"own": "o", "at": "a"})
        upto = F.sum("count").over(Window.partitionBy("o", "a").orderBy("v")) + F.col("below")
        ordered = counts.join(ranks, F.col("o").eqNullSafe(F.col("own")) & (F.col("a") == F.col("at"))).withColumn("upto", upto)
        reached = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("v")))
        found = ordered.groupBy("own", "at").agg(F.first("place").alias("place"), F.first("below").alias("below"),
                                                 reached(F.floor("place")).alias("low"), reached(F.ceil("place")).alias("high"))
        found = materialize(spark, found, "percentiles")
        if accuracy <= 1 or found.where("high is null or below > floor(place)").isEmpty():
            break
        accuracy //= 10
    part = F.col("place") - F.floor("place")
    found = found.withColumn("p", (1 - part) * F.col("low") + part * F.col("high"))
    values = F.transform(F.sort_array(F.collect_list(F.struct("at", "p"))), lambda x: x["p"])
    if by:
        return found.groupBy(F.col("own").alias(by)).agg(values.alias("percentiles"))
    return found.agg(F.when(F.count("*") > 0, values).alias("percentiles"))
