"""Profiles of raw and clean price records.

Percentiles interpolate linearly between the two nearest ranks (fraction p of
n-1 positions).  Those over all rows come from ``exact_percentiles``; those per
commodity from Spark's ``percentile``, which keeps one counter per distinct price of a
commodity.  The ``approx_*`` variants are faster and not exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.operators.cleaning import PRICE_COLUMNS
from mandiflow.operators.common import attach_totals
from mandiflow.operators.percentiles import exact_percentiles
from mandiflow.sources.raw_prices import RAW_COLUMNS

# Percentiles (in percent) of the modal price distribution report.
DISTRIBUTION_PERCENTILES = (0.1, 1.0, 5.0, 25.0, 50.0, 75.0, 95.0, 99.0, 99.9)
# Distinct-count columns of the coverage summary: output name -> column.
COVERAGE_COLUMNS = (("states", "state"), ("districts", "district"), ("markets", "market"),
                    ("commodities", "commodity"), ("varieties", "variety"),
                    ("grades", "grade"), ("dates", "arrival_date"))


def null_counts(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Missing values per column, one row per column; one scan, no shuffle."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count") \
        .select("column_name", F.col("null_count").cast("bigint"))


def coverage_summary(clean: DataFrame) -> DataFrame:
    """Rows, exact distinct counts, date range and modal price range."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(c).alias(name) for name, c in COVERAGE_COLUMNS],
        F.min("arrival_date").alias("first_date"), F.max("arrival_date").alias("last_date"),
        F.min("modal_price").alias("min_modal_price"), F.max("modal_price").alias("max_modal_price"))


def approx_coverage_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ distinct counts, capped at the row count."""
    rows = F.count(F.lit(1))
    return clean.agg(
        rows.alias("rows"),
        *[F.least(F.approx_count_distinct(c, rsd), rows).alias(name) for name, c in COVERAGE_COLUMNS])


def records_by_year(clean: DataFrame) -> DataFrame:
    """Clean records per arrival year, ascending."""
    return (clean.groupBy(F.year("arrival_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("records")).orderBy("year"))


def describe_prices(clean: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per price column."""
    long = clean.unpivot([], list(columns), "column_name", "value")
    quartiles = exact_percentiles(long, "value", (0.25, 0.5, 0.75), "column_name")
    return (long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
        .join(quartiles, "column_name", "left")
        .select("column_name", "count", "mean", "std", "min",
                *[F.col("percentiles")[i].alias(q) for i, q in enumerate(("p25", "p50", "p75"))], "max"))


def price_distribution(clean: DataFrame, column: str = "modal_price",
                       percentiles: Sequence[float] = DISTRIBUTION_PERCENTILES) -> DataFrame:
    """Exact percentiles of one price column over all rows."""
    values = exact_percentiles(clean, column, [p / 100.0 for p in percentiles])
    pct = F.array(*[F.lit(float(p)) for p in percentiles])
    known = F.coalesce("percentiles", F.array_repeat(F.lit(None).cast("double"), len(percentiles)))
    return (values.select(F.explode(F.arrays_zip(pct.alias("percentile"), known.alias(column))).alias("z"))
            .select("z.percentile", f"z.{column}"))


def commodity_price_stats(clean: DataFrame) -> DataFrame:
    """Per commodity: records, min, median, mean, p95, p99, p99.9 and max."""
    q = F.percentile("modal_price", F.array(*[F.lit(p) for p in (0.5, 0.95, 0.99, 0.999)]))
    return (clean.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("records"), F.min("modal_price").alias("minimum"),
        q.alias("q"), F.avg("modal_price").alias("mean"), F.max("modal_price").alias("maximum"))
        .select("commodity", "records", "minimum", F.col("q")[0].alias("median"), "mean",
                F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
                F.col("q")[3].alias("p99_9"), "maximum")
        .orderBy(F.desc("maximum"), F.asc("commodity")))


def approx_commodity_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per commodity median, p95 and p99 with bounded rank error.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory does
    not grow with the number of distinct prices; with ``accuracy`` 10000 the
    rank error is at most n/10000.
    """
    q = F.percentile_approx("modal_price", [0.5, 0.95, 0.99], accuracy)
    return (clean.groupBy("commodity")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("commodity", "records", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))


def top_by_max(stats: DataFrame, k: int = 30) -> DataFrame:
    """The k commodity statistics rows with the largest maximum, ranked."""
    top = stats.orderBy(F.desc("maximum"), F.asc("commodity")).limit(k)
    w = Window.orderBy(F.desc("maximum"), F.asc("commodity"))
    return top.select(F.row_number().over(w).alias("rank"), *stats.columns)


_LISTING = ("record_id", "state", "district", "market", "commodity", "variety",
            "arrival_date", "min_price", "max_price", "modal_price")


def extreme_high_prices(clean: DataFrame, above: float = 100000.0, k: int = 50) -> DataFrame:
    """The k highest records with modal price above a threshold, and their total.

    The top-k is a ``TakeOrderedAndProject`` (a bounded heap per partition);
    the total is a separate global count, attached to the k rows.
    """
    hits = clean.filter(F.col("modal_price") > F.lit(above))
    order = [F.desc("modal_price"), F.asc("record_id")]
    top = hits.orderBy(*order).limit(k).select(*_LISTING)
    total = hits.agg(F.count(F.lit(1)).alias("total_above"))
    w = Window.orderBy(*order)
    return (attach_totals(top, total)
            .select(F.row_number().over(w).alias("rank"), *_LISTING, "total_above"))


def suspicious_low_prices(clean: DataFrame, below: float = 10.0, k: int = 20,
                          order_by: str = "record_id") -> DataFrame:
    """The first k records (by ``order_by``) with modal price below a threshold."""
    hits = clean.filter(F.col("modal_price") < F.lit(below))
    order = [F.asc(order_by)] + ([F.asc("record_id")] if order_by != "record_id" else [])
    top = hits.orderBy(*order).limit(k).select(*_LISTING)
    total = hits.agg(F.count(F.lit(1)).alias("total_below"))
    w = Window.orderBy(*order)
    return (attach_totals(top, total)
            .select(F.row_number().over(w).alias("rank"), *_LISTING, "total_below"))


def code_conflicts(df: DataFrame) -> DataFrame:
    """Commodities carrying more than one distinct non-null code.

    Distinct (commodity, code) pairs are computed first, so each commodity's
    group holds only its few distinct codes.
    """
    pairs = df.filter(F.col("commodity_code").isNotNull()).select("commodity", "commodity_code").distinct()
    return (pairs.groupBy("commodity")
            .agg(F.sort_array(F.collect_list("commodity_code")).alias("codes"))
            .withColumn("n_codes", F.size("codes").cast("int"))
            .filter(F.col("n_codes") >= 2))


def commodity_code_map(df: DataFrame, order_by: str = "record_id") -> DataFrame:
    """Each commodity's code on its first record (by ``order_by``); may be NULL."""
    return (df.groupBy("commodity")
            .agg(F.min_by(F.struct(F.col("commodity_code")), F.col(order_by)).alias("first"),
                 F.min(order_by).alias("first_record_id"))
            .select("commodity", F.col("first.commodity_code").alias("commodity_code"),
                    "first_record_id"))
