"""The price preparation chain as lazily built, reusable stages.

``raw -> clean -> model_ready -> featured -> splits``.  A stage is computed
once per job run; stages that several later steps read (the clean rows feed
both the fences and the filter, the featured rows feed the splits, encoders
and models) are written to Parquet under the shared output root first, so
each is computed once and later reads prune columns and push filters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import cleaning, encoding, features, history, outliers, profiling, splits
from mandiflow.session import materialize
from mandiflow.sources.raw_prices import read_raw_reports
from mandiflow.sources.tables import read_table


class PriceStages:
    """Stages of the price chain for one data folder and one job run."""

    def __init__(self, spark: SparkSession, data_dir: str, tables=("price_reports", "legacy_price_reports")):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw_reports(self.spark, self.data_dir, self.tables)

    @cached_property
    def clean_lazy(self) -> DataFrame:
        return cleaning.clean_prices(self.raw)

    @cached_property
    def clean(self) -> DataFrame:
        return materialize(self.spark, self.clean_lazy, "clean_prices")

    @cached_property
    def fences(self) -> DataFrame:
        # Written first, so that Spark knows how few they are and broadcasts them.
        return materialize(self.spark, outliers.iqr_fences(self.clean), "fences")

    @cached_property
    def model_ready(self) -> DataFrame:
        return outliers.remove_iqr_outliers(self.clean, self.fences)

    @cached_property
    def featured(self) -> DataFrame:
        return materialize(self.spark, features.calendar_features(self.model_ready), "featured")

    @cached_property
    def history(self) -> DataFrame:
        """The six history features per state, market, code and month."""
        monthly = materialize(self.spark, history.monthly_averages(self.featured), "monthly")
        return materialize(self.spark, history.historical_features(self.featured, monthly), "history")

    @cached_property
    def split_rows(self) -> DataFrame:
        return splits.time_split(self.featured)

    @cached_property
    def code_map(self) -> DataFrame:
        return materialize(self.spark, profiling.commodity_code_map(self.model_ready), "code_map")

    # -- first and second model generations ----------------------------
    @cached_property
    def sized_sample(self) -> DataFrame:
        """Fixed-size sample per split (record_id, split)."""
        return materialize(self.spark, splits.sample_to_size(
            self.split_rows.select("record_id", "split")), "sized_sample")

    @cached_property
    def sampled_featured(self) -> DataFrame:
        """Featured rows of the fixed-size sample, with crosses and angles."""
        rows = self.featured.join(self.sized_sample, "record_id", "inner")
        return features.interaction_features(features.cyclical_features(rows))

    @cached_property
    def target_maps(self) -> DataFrame:
        train = self.sampled_featured.filter(F.col("split") == "train")
        return materialize(self.spark, encoding.fit_target_encoding(train), "target_maps")

    @cached_property
    def ordinal_maps(self) -> DataFrame:
        train = self.split_rows.filter(F.col("split") == "train")
        return materialize(self.spark, encoding.fit_ordinal(train), "ordinal_maps")

    # -- final model ----------------------------------------------------
    @cached_property
    def capped_sample(self) -> DataFrame:
        rows = splits.time_split(self.featured, test_end=2026).select("record_id", "split")
        return materialize(self.spark, splits.sample_capped_fraction(rows), "capped_sample")

    @cached_property
    def frequency_maps(self) -> DataFrame:
        train = self.featured.join(self.capped_sample.filter(F.col("split") == "train"), "record_id")
        return materialize(self.spark, encoding.fit_frequency(train), "frequency_maps")
