"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_views
from mandiflow.plans import evaluation, evaluation_sql, marketplace, marketplace_sql, prices, prices_sql

PAIRS = {
    "clean_price_records": (prices.clean_price_records, prices_sql.CLEAN_PRICE_RECORDS_SQL),
    "cleaning_report": (prices.cleaning_report, prices_sql.CLEANING_REPORT_SQL),
    "null_counts": (prices.null_counts, prices_sql.NULL_COUNTS_SQL),
    "coverage_summary": (prices.coverage_summary, prices_sql.COVERAGE_SUMMARY_SQL),
    "records_by_year": (prices.records_by_year, prices_sql.RECORDS_BY_YEAR_SQL),
    "describe_prices": (prices.describe_prices, prices_sql.DESCRIBE_PRICES_SQL),
    "modal_price_distribution": (prices.modal_price_distribution, prices_sql.MODAL_PRICE_DISTRIBUTION_SQL),
    "commodity_price_statistics": (prices.commodity_price_statistics, prices_sql.COMMODITY_PRICE_STATISTICS_SQL),
    "top_commodities_by_max_price": (prices.top_commodities_by_max_price, prices_sql.TOP_COMMODITIES_BY_MAX_PRICE_SQL),
    "extreme_high_prices": (prices.extreme_high_prices, prices_sql.EXTREME_HIGH_PRICES_SQL),
    "suspicious_low_prices": (prices.suspicious_low_prices, prices_sql.SUSPICIOUS_LOW_PRICES_SQL),
    "iqr_fences": (prices.iqr_fences, prices_sql.IQR_FENCES_SQL),
    "remove_price_outliers": (prices.remove_price_outliers, prices_sql.REMOVE_PRICE_OUTLIERS_SQL),
    "outlier_report": (prices.outlier_report, prices_sql.OUTLIER_REPORT_SQL),
    "commodity_code_conflicts": (prices.commodity_code_conflicts, prices_sql.COMMODITY_CODE_CONFLICTS_SQL),
    "commodity_code_map": (prices.commodity_code_map, prices_sql.COMMODITY_CODE_MAP_SQL),
    "commodity_monthly_trend": (prices.commodity_monthly_trend, prices_sql.COMMODITY_MONTHLY_TREND_SQL),
    "split_summary": (prices.split_summary, prices_sql.SPLIT_SUMMARY_SQL),
    "monthly_price_averages": (prices.monthly_price_averages, prices_sql.MONTHLY_PRICE_AVERAGES_SQL),
    "previous_month_averages": (prices.previous_month_averages, prices_sql.PREVIOUS_MONTH_AVERAGES_SQL),
    "historical_features": (prices.historical_features, prices_sql.HISTORICAL_FEATURES_SQL),
    "prediction_errors": (evaluation.prediction_errors, evaluation_sql.PREDICTION_ERRORS_SQL),
    "regression_metrics": (evaluation.regression_metrics, evaluation_sql.REGRESSION_METRICS_SQL),
    "error_summary": (evaluation.error_summary, evaluation_sql.ERROR_SUMMARY_SQL),
    "normal_price_metrics": (evaluation.normal_price_metrics, evaluation_sql.NORMAL_PRICE_METRICS_SQL),
    "tolerance_accuracy": (evaluation.tolerance_accuracy, evaluation_sql.TOLERANCE_ACCURACY_SQL),
    "metrics_by_price_band": (evaluation.metrics_by_price_band, evaluation_sql.METRICS_BY_PRICE_BAND_SQL),
    "commodity_performance": (evaluation.commodity_performance, evaluation_sql.COMMODITY_PERFORMANCE_SQL),
    "robust_evaluation_summary": (evaluation.robust_evaluation_summary, evaluation_sql.ROBUST_EVALUATION_SUMMARY_SQL),
    "final_model_results": (evaluation.final_model_results, evaluation_sql.FINAL_MODEL_RESULTS_SQL),
    "buyers_wanting_commodity": (marketplace.buyers_wanting_commodity, marketplace_sql.BUYERS_WANTING_COMMODITY_SQL),
    "validate_phones": (marketplace.validate_phones, marketplace_sql.VALIDATE_PHONES_SQL),
    "lookup_entities_by_id": (marketplace.lookup_entities_by_id, marketplace_sql.LOOKUP_ENTITIES_BY_ID_SQL),
}


@pytest.fixture(scope="module")
def duck(data_root):
    return duck_views(os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, duck, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, os.path.join(data_root, "sf0.01")), duck.sql(sql))


@pytest.mark.parametrize("name", ["clean_price_records", "cleaning_report", "remove_price_outliers",
                                  "commodity_code_map", "validate_phones", "regression_metrics"])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    """The small tables with nulls, repeated rows and repeated keys agree too."""
    job, sql = PAIRS[name]
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), duck_views(odd).sql(sql))
