"""Jobs over the raw price reports: ingest, clean, profile, outliers, features.

Every job takes ``(spark, data_dir)``, reads the tables of that folder and
returns a DataFrame.  Jobs that produce a table others rely on also write it
under the shared output root (see :mod:`mandiflow.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import cleaning, encoding, features, history, outliers, profiling, splits
from mandiflow.plans.stages import PriceStages
from mandiflow.session import materialize
from mandiflow.sources import raw_prices
from mandiflow.sources.tables import publish, read_table

CLEAN_OUTPUT = ("record_id",) + cleaning.CLEAN_COLUMNS
FEATURED_OUTPUT = CLEAN_OUTPUT + features.CALENDAR_COLUMNS + ("season", "year_month")


# -- ingest and clean -------------------------------------------------------

def ingest_raw_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw report tables as one text table under the plain header spelling."""
    raw = PriceStages(spark, data_dir).raw
    return publish(spark, raw, data_dir, "raw_price_reports",
                   columns=raw_prices.LINEAGE_COLUMNS + raw_prices.RAW_COLUMNS)


def clean_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed, valid, de-duplicated prices, written partitioned by year."""
    clean = PriceStages(spark, data_dir).clean_lazy.withColumn("year", F.year("arrival_date"))
    return publish(spark, clean, data_dir, "clean_prices", partition_by=("year",), columns=CLEAN_OUTPUT)


def clean_price_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict cleaner output: raw de-duplication first, every column required."""
    strict = cleaning.clean_prices_strict(PriceStages(spark, data_dir).raw)
    return publish(spark, strict, data_dir, "clean_prices_strict")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_report(PriceStages(spark, data_dir).raw)


def price_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of rejected raw rows with the first rule each fails."""
    rejected = cleaning.rejected_rows(PriceStages(spark, data_dir).raw)
    return publish(spark, rejected, data_dir, "rejected_price_rows")


def inspect_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_prices.inspect_sources(
        (t, read_table(spark, data_dir, t)) for t in raw_prices.PRICE_TABLES)


# -- profiles ---------------------------------------------------------------

def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(PriceStages(spark, data_dir).raw)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.coverage_summary(PriceStages(spark, data_dir).clean_lazy)


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_coverage_counts(PriceStages(spark, data_dir).clean_lazy)


def records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.records_by_year(PriceStages(spark, data_dir).clean_lazy)


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_prices(PriceStages(spark, data_dir).clean)


def modal_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.price_distribution(PriceStages(spark, data_dir).clean_lazy)


def commodity_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-commodity statistics report, written and returned by maximum descending."""
    stats = profiling.commodity_price_stats(PriceStages(spark, data_dir).clean_lazy)
    out = publish(spark, stats, data_dir, "commodity_price_statistics")
    return out.orderBy(F.desc("maximum"), F.asc("commodity"))


def top_commodities_by_max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = profiling.commodity_price_stats(PriceStages(spark, data_dir).clean_lazy)
    return profiling.top_by_max(stats, 30)


def extreme_high_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.extreme_high_prices(PriceStages(spark, data_dir).clean_lazy)


def suspicious_low_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.suspicious_low_prices(PriceStages(spark, data_dir).clean_lazy)


def approx_commodity_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_commodity_quantiles(PriceStages(spark, data_dir).clean_lazy)


def commodity_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.code_conflicts(PriceStages(spark, data_dir).model_ready)


def commodity_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity name to the code of its first record; written for the model bundle."""
    m = PriceStages(spark, data_dir).code_map
    return publish(spark, m, data_dir, "commodity_code_map",
                   columns=("commodity", "commodity_code"))


# -- outliers ---------------------------------------------------------------

def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_fences(PriceStages(spark, data_dir).clean_lazy)


def remove_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows inside their commodity's fences, written as the model-ready table."""
    return publish(spark, PriceStages(spark, data_dir).model_ready, data_dir,
                   "model_ready_prices", columns=CLEAN_OUTPUT)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    st = PriceStages(spark, data_dir)
    return outliers.outlier_report(st.clean, st.model_ready)


# -- features and history ---------------------------------------------------

def build_featured_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows with calendar fields and season, written as the featured table."""
    featured = features.calendar_features(PriceStages(spark, data_dir).model_ready)
    return publish(spark, featured, data_dir, "featured_prices", columns=FEATURED_OUTPUT)


def _featured_lazy(spark, data_dir):
    return features.calendar_features(PriceStages(spark, data_dir).model_ready)


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.cyclical_features(_featured_lazy(spark, data_dir)) \
        .select("record_id", *features.CYCLICAL_COLUMNS)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured_lazy(spark, data_dir).select("record_id", *features.interaction_columns())


def log_price_target(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _featured_lazy(spark, data_dir).select("record_id", features.log_target("modal_price").alias("label"))
    return f.select("record_id", "label", features.price_from_log("label").alias("price_back"))


def commodity_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.commodity_monthly_trend(PriceStages(spark, data_dir).model_ready)


def monthly_price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_averages(_featured_lazy(spark, data_dir))


def previous_month_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = history.monthly_averages(_featured_lazy(spark, data_dir))
    return history.previous_month(monthly).select(
        *history.SERIES_KEYS, "year", "month", "month_index", "prev_month_avg")


def previous_year_same_month(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = history.monthly_averages(_featured_lazy(spark, data_dir))
    mc = monthly.filter(F.col("grain") == "market_commodity")
    return history.previous_year(mc).select(
        "market", "commodity_code", "year", "month", "month_index", "prev_year_avg")


def trailing_three_month_average(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = history.monthly_averages(_featured_lazy(spark, data_dir))
    mc = monthly.filter(F.col("grain") == "market_commodity")
    return history.trailing_three(mc).select(
        "market", "commodity_code", "year", "month", "month_index", "prev_3_avg")


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six history features per state, market, code and month; written."""
    out = publish(spark, PriceStages(spark, data_dir).history, data_dir, "historical_features")
    return out.orderBy("year", "month", "state", "market", "commodity_code")


# -- splits and samples -----------------------------------------------------

def split_price_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label featured rows by time split and write one table per split."""
    st = PriceStages(spark, data_dir)
    raw_prices.require_columns(st.featured, ("record_id", "arrival_date", "modal_price"), "featured prices")
    labelled = st.split_rows
    return publish(spark, labelled, data_dir, "price_splits", partition_by=("split",),
                   columns=("record_id", "year", "split"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_summary(_featured_lazy(spark, data_dir))


def sample_capped_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = splits.time_split(_featured_lazy(spark, data_dir), test_end=2026).select("record_id", "split")
    return splits.sample_capped_fraction(rows).select("record_id", "split")


def sample_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = splits.time_split(_featured_lazy(spark, data_dir)).select("record_id", "split")
    return splits.sample_to_size(rows).select("record_id", "split")


# -- encoders ---------------------------------------------------------------

def fit_ordinal_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen ids of the seven categoricals on train rows; written."""
    maps = PriceStages(spark, data_dir).ordinal_maps
    return publish(spark, maps, data_dir, "category_maps")


def apply_ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    st = PriceStages(spark, data_dir)
    return encoding.apply_ordinal(st.featured, st.ordinal_maps)


def prepare_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encoded fixed-size samples per split; maps and samples written."""
    st = PriceStages(spark, data_dir)
    publish(spark, st.ordinal_maps, data_dir, "category_maps")
    sampled = st.featured.join(st.sized_sample, "record_id", "inner")
    ids = encoding.apply_ordinal(sampled, st.ordinal_maps, keep=("record_id",))
    out = sampled.join(ids, "record_id", "inner").select(
        "record_id", "split", *[f"{c}_id" for c in encoding.CATEGORICALS], "commodity_code",
        *features.CALENDAR_COLUMNS, "modal_price")
    return publish(spark, out, data_dir, "training_samples", partition_by=("split",),
                   columns=out.columns)


def fit_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    maps = PriceStages(spark, data_dir).target_maps
    return publish(spark, maps, data_dir, "target_encoding_maps")


def apply_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    st = PriceStages(spark, data_dir)
    rows = features.interaction_features(st.featured)
    return encoding.apply_target_encoding(rows, st.target_maps)


def fit_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    maps = PriceStages(spark, data_dir).frequency_maps
    return publish(spark, maps, data_dir, "frequency_maps")


def apply_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    st = PriceStages(spark, data_dir)
    return encoding.apply_frequency(st.featured, st.frequency_maps)


def lenient_frequency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    st = PriceStages(spark, data_dir)
    return encoding.lenient_frequency(st.table("prediction_requests"), st.frequency_maps)


def resolve_commodity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    st = PriceStages(spark, data_dir)
    return encoding.resolve_commodity_code(st.table("prediction_requests"), st.code_map)


# -- streams ----------------------------------------------------------------

def incremental_price_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean price reports as they arrive, appending to a clean table."""
    from mandiflow.streaming.jobs import incremental_clean_ingest
    return incremental_clean_ingest(spark, data_dir)


def streaming_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity and month averages of arriving reports, late arrivals counted apart."""
    from mandiflow.streaming.jobs import monthly_averages_stream
    return monthly_averages_stream(spark, data_dir)
