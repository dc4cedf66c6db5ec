"""Per-commodity interquartile fences and outlier removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.operators.common import attach_totals


def iqr_fences(clean: DataFrame, by: str = "commodity", column: str = "modal_price",
               k: float = 1.5) -> DataFrame:
    """``lower = max(0, q1 - k*iqr)``, ``upper = q3 + k*iqr`` per group.

    Rows are counted per value and running counts find the quartiles, so no task
    holds all values of a group in memory, as Spark's ``percentile`` would.
    """
    counts = clean.groupBy(by, column).agg(F.count(column).alias("_n"))
    group = Window.partitionBy(by)
    ranked = counts.select(by, F.col(column).cast("double").alias("_v"), F.sum("_n").over(group).alias("_rows"),
                           F.sum("_n").over(group.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"))

    def quartile(share: float):
        place = share * (F.max("_rows") - 1)
        at = lambda end: F.min(F.when(F.col("_upto") > end(share * (F.col("_rows") - 1)), F.col("_v")))
        part = place - F.floor(place)
        return (1 - part) * at(F.floor) + part * at(F.ceil)

    quart = ranked.groupBy(by).agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return quart.select(by, "q1", "q3",
                        F.greatest(F.lit(0.0), F.col("q1") - k * iqr).alias("lower"),
                        (F.col("q3") + k * iqr).alias("upper"))


def remove_iqr_outliers(clean: DataFrame, fences: DataFrame, by: str = "commodity",
                        column: str = "modal_price") -> DataFrame:
    """Keep rows with a date, ordered prices and ``lower <= value <= upper``.

    There is one fence row per group.  Spark knows the size of the written
    fences and broadcasts them only while they are small.  A group with no fence
    is dropped by the inner join.
    """
    joined = clean.join(fences.select(by, "lower", "upper"), by, "inner")
    keep = (F.col("arrival_date").isNotNull()
            & (F.col("min_price") <= F.col(column)) & (F.col(column) <= F.col("max_price"))
            & (F.col("lower") <= F.col(column)) & (F.col(column) <= F.col("upper")))
    return joined.filter(keep).select(*clean.columns)


def outlier_report(original: DataFrame, kept: DataFrame) -> DataFrame:
    """Original, removed and kept row counts."""
    o = original.agg(F.count(F.lit(1)).alias("original_rows"))
    k = kept.agg(F.count(F.lit(1)).alias("kept_rows"))
    return attach_totals(o, k).select(
        "original_rows", (F.col("original_rows") - F.col("kept_rows")).alias("removed_rows"), "kept_rows")
