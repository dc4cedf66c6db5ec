"""Whole reports that combine several profiles into one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import profiling
from mandiflow.plans.stages import PriceStages

_REPORT_SCHEMA = ("section", "item", "value", "record_id", "text")


def _long(df: DataFrame, section: str, item_col: str | None, value_cols: list[str]) -> DataFrame:
    """(section, item, value) rows from wide or keyed report rows."""
    if item_col is None:
        long = df.select(*[F.col(c).cast("string").alias(c) for c in value_cols]) \
            .unpivot([], value_cols, "item", "value")
    else:
        long = df.select(F.col(item_col).cast("string").alias("item"),
                         F.col(value_cols[0]).cast("string").alias("value"))
    return long.select(F.lit(section).alias("section"), "item", "value",
                       F.lit(None).cast("bigint").alias("record_id"), F.lit(None).cast("string").alias("text"))


def validate_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, date range, modal price range and records per year of the clean prices.

    The clean rows are written once and both profiles read them.
    """
    clean = PriceStages(spark, data_dir).clean
    cov = profiling.coverage_summary(clean)
    years = profiling.records_by_year(clean)
    return (_long(cov, "coverage", None, cov.columns)
            .unionByName(_long(years, "records_by_year", "year", ["records"])))


def price_outlier_check(spark: SparkSession, data_dir: str, high_k: int = 30, low_k: int = 20) -> DataFrame:
    """Modal price percentiles, counts and listings of extreme and suspicious prices."""
    clean = PriceStages(spark, data_dir).clean
    dist = profiling.price_distribution(clean)
    high = profiling.extreme_high_prices(clean, k=high_k)
    low = profiling.suspicious_low_prices(clean, k=low_k)
    counts = clean.agg(F.count_if(F.col("modal_price") > 100000).alias("above_100000"),
                       F.count_if(F.col("modal_price") < 10).alias("below_10"),
                       F.count(F.lit(1)).alias("records"))

    def listing(df, section):
        return df.select(F.lit(section).alias("section"), F.col("rank").cast("string").alias("item"),
                         F.col("modal_price").cast("string").alias("value"), "record_id",
                         F.concat_ws(" | ", "state", "district", "market", "commodity",
                                     F.col("arrival_date").cast("string")).alias("text"))
    return (_long(dist, "percentile", "percentile", ["modal_price"])
            .unionByName(_long(counts, "count", None, counts.columns))
            .unionByName(listing(high, "extreme_high"))
            .unionByName(listing(low, "suspicious_low")))
