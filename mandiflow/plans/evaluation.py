"""Jobs that evaluate saved price predictions (the ``price_predictions`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import evaluation as ev
from mandiflow.sources.tables import publish, read_table
from mandiflow.session import table_path


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_predictions", spread=True)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prediction_errors(_predictions(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.regression_metrics(_predictions(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_summary(_predictions(spark, data_dir))


def normal_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.normal_price_metrics(_predictions(spark, data_dir))


def tolerance_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.tolerance_accuracy(_predictions(spark, data_dir))


def metrics_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_by_price_band(_predictions(spark, data_dir))


def commodity_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and commodity performance report; written and returned ordered."""
    perf = ev.commodity_performance(_predictions(spark, data_dir))
    return publish(spark, perf, data_dir, "commodity_performance").orderBy("split", "mae", "commodity")


def best_worst_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_worst_commodities(ev.commodity_performance(_predictions(spark, data_dir)))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_histogram(_predictions(spark, data_dir))


def actual_vs_predicted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.actual_vs_predicted_sample(_predictions(spark, data_dir))


def robust_evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, ev.robust_summary(_predictions(spark, data_dir)), data_dir,
                   "robust_evaluation_summary")


def final_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, ev.final_results(_predictions(spark, data_dir)), data_dir,
                   "final_model_results")


def analyze_model_errors(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """Write the error analysis reports of one split and list them.

    Reports: per-row errors, error summary, regression metrics, commodity
    performance, best and worst commodities, error histogram and the
    actual-versus-predicted sample (the data behind the plots).  Returns one
    row per report with its row count and location.
    """
    preds = _predictions(spark, data_dir).filter(F.col("split") == split)
    perf = ev.commodity_performance(preds)
    reports = {
        "prediction_errors": ev.prediction_errors(preds),
        "error_summary": ev.error_summary(preds),
        "regression_metrics": ev.regression_metrics(preds).filter(F.col("split") != "all"),
        "commodity_performance": perf,
        "best_worst_commodities": ev.best_worst_commodities(perf, split=split),
        "error_histogram": ev.error_histogram(preds),
        "actual_vs_predicted_sample": ev.actual_vs_predicted_sample(preds),
    }
    parts = []
    for name, df in reports.items():
        out = publish(spark, df, data_dir, f"analysis_{split}/{name}")
        parts.append(out.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows",
            F.lit(table_path(spark, data_dir, f"analysis_{split}/{name}")).alias("path")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
