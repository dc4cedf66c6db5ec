"""Evaluation of scored price predictions.

Every function takes a table with ``actual`` and ``predicted`` columns (and
``split`` / ``commodity`` where grouped).  Rows without a prediction are not
scored.  Means are plain aggregates, computed in one grouped pass with conditional
aggregates; medians come from ``exact_percentiles``.

R-squared is ``1 - SSE/SST`` with ``SST = n * var_pop(actual)``; it may be
negative and is NULL for fewer than two rows or constant actuals.  (Spark's
``regr_r2`` is the squared correlation, a different quantity.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.operators.common import attach_totals
from mandiflow.operators.percentiles import exact_percentiles
from mandiflow.operators.splits import smallest_by_hash

NORMAL_PRICE_CAP = 100000.0
TOLERANCE_LIMITS = (500, 1000, 2000, 5000)
# Price bands of the actual price, inclusive upper edges: (name, low, high).
PRICE_BANDS = (("0-1000", None, 1000.0), ("1001-5000", 1000.0, 5000.0),
               ("5001-10000", 5000.0, 10000.0), ("10001-25000", 10000.0, 25000.0),
               ("25001-100000", 25000.0, 100000.0))
HISTOGRAM_BINS = 50


def scored(df: DataFrame) -> DataFrame:
    """Rows with a prediction, with ``abs_error``."""
    return (df.filter(F.col("predicted").isNotNull())
            .withColumn("abs_error", F.abs(F.col("actual") - F.col("predicted"))))


def prediction_errors(df: DataFrame, key: str = "prediction_id") -> DataFrame:
    abs_err = F.abs(F.col("actual") - F.col("predicted"))
    return df.select(key, "split", abs_err.alias("abs_error"),
                     (F.try_divide(abs_err, F.col("actual")) * 100).alias("pct_error"))


def metric_aggs(cond: Column | None = None, prefix: str = "") -> list[Column]:
    """n, mae, rmse and the parts of r2 over rows meeting ``cond``."""
    def only(c):
        return c if cond is None else F.when(cond, c)
    err = F.col("actual") - F.col("predicted")
    return [F.count(only(F.lit(1))).alias(prefix + "n"),
            F.avg(only(F.col("abs_error"))).alias(prefix + "mae"),
            F.sqrt(F.avg(only(err * err))).alias(prefix + "rmse"),
            F.sum(only(err * err)).alias(prefix + "_sse"),
            F.var_pop(only(F.col("actual"))).alias(prefix + "_var")]


def r2_from(prefix: str = "") -> Column:
    n, sse, var = F.col(prefix + "n"), F.col(prefix + "_sse"), F.col(prefix + "_var")
    sst = n * var
    return F.when((n >= 2) & (sst > 0), F.lit(1.0) - sse / sst)


def _finish(df: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*keys, F.col("n").cast("bigint").alias("n"), "mae", "rmse",
                     r2_from().alias("r2"), *extra)


def regression_metrics(df: DataFrame) -> DataFrame:
    """n, MAE, RMSE and R² per split and over all rows (split ``all``)."""
    s = scored(df)
    per = s.rollup("split").agg(*metric_aggs(), F.grouping("split").alias("_g"))
    per = per.withColumn("split", F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")))
    return _finish(per, ["split"])


def error_summary(df: DataFrame) -> DataFrame:
    s = scored(df)
    pct = F.when(F.col("actual") != 0, F.col("abs_error") / F.col("actual") * 100)
    means = s.groupBy("split").agg(
        F.avg("abs_error").alias("mean_abs_error"),
        F.max("abs_error").alias("max_abs_error"),
        F.avg(pct).alias("mean_pct_error"))
    return _with_median(means, s).select("split", "mean_abs_error", "median_abs_error", "max_abs_error", "mean_pct_error")


def _with_median(per_split: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the exact ``median_abs_error`` of each split; a null split is one of its own."""
    medians = exact_percentiles(rows, "abs_error", [0.5], "split").select(
        F.col("split").alias("_split"), F.col("percentiles")[0].alias("median_abs_error"))
    return per_split.join(medians, F.col("split").eqNullSafe(F.col("_split")), "left").drop("_split")


def normal_price_metrics(df: DataFrame, cap: float = NORMAL_PRICE_CAP) -> DataFrame:
    s = scored(df).filter(F.col("actual") <= cap)
    per = _with_median(s.groupBy("split").agg(*metric_aggs()), s)
    return _finish(per, ["split"], ["median_abs_error"])


def tolerance_accuracy(df: DataFrame, limits: Sequence[int] = TOLERANCE_LIMITS,
                       cap: float = NORMAL_PRICE_CAP) -> DataFrame:
    s = scored(df).filter(F.col("actual") <= cap)
    counts = s.groupBy("split").agg(
        F.count(F.lit(1)).alias("_normal"),
        *[F.count_if(F.col("abs_error") <= lim).alias(f"w{lim}") for lim in limits])
    pairs = F.array(*[F.struct(F.lit(lim).alias("limit"), F.col(f"w{lim}").alias("within"))
                      for lim in limits])
    return (counts.select("split", "_normal", F.explode(pairs).alias("p"))
            .select("split", F.col("p.limit").cast("int").alias("limit"),
                    F.col("p.within").cast("bigint").alias("within"),
                    (100.0 * F.col("p.within") / F.col("_normal")).alias("pct")))


def price_band(actual: Column | str = "actual", bands=PRICE_BANDS) -> Column:
    a = F.col(actual) if isinstance(actual, str) else actual
    expr = None
    for name, _lo, hi in bands:
        expr = F.when(a <= hi, F.lit(name)) if expr is None else expr.when(a <= hi, F.lit(name))
    return expr


def metrics_by_price_band(df: DataFrame) -> DataFrame:
    s = scored(df).withColumn("band", price_band()).filter(F.col("band").isNotNull())
    return _finish(s.groupBy("split", "band").agg(*metric_aggs()), ["split", "band"])


def commodity_performance(df: DataFrame) -> DataFrame:
    s = scored(df)
    return (s.groupBy("split", "commodity").agg(
        F.count(F.lit(1)).alias("records"), F.avg("actual").alias("actual_average"),
        F.avg("predicted").alias("predicted_average"), F.avg("abs_error").alias("mae"))
        .orderBy("split", "mae", "commodity"))


def best_worst_commodities(performance: DataFrame, split: str = "test", k: int = 10) -> DataFrame:
    rows = performance.filter(F.col("split") == split).drop("split")
    cols = rows.columns
    best = rows.orderBy(F.asc("mae"), F.asc("commodity")).limit(k)
    worst = rows.orderBy(F.desc("mae"), F.asc("commodity")).limit(k)
    wb = Window.orderBy(F.asc("mae"), F.asc("commodity"))
    ww = Window.orderBy(F.desc("mae"), F.asc("commodity"))
    return (best.select(F.lit("best").alias("side"), F.row_number().over(wb).alias("rank"), *cols)
            .unionByName(worst.select(F.lit("worst").alias("side"), F.row_number().over(ww).alias("rank"), *cols)))


def error_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS, cap: float = NORMAL_PRICE_CAP) -> DataFrame:
    """Equal-width bins of absolute error per split and subset, empty bins included."""
    s = scored(df)
    subsets = F.array(F.lit("all"), F.when(F.col("actual") <= cap, F.lit("normal")))
    tagged = s.select("split", "abs_error", F.explode(subsets).alias("subset")).filter(F.col("subset").isNotNull())
    rng = tagged.groupBy("split", "subset").agg(F.min("abs_error").alias("_lo0"), F.max("abs_error").alias("_hi0"))
    rng = rng.select("split", "subset",
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                     F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = (tagged.join(F.broadcast(rng), ["split", "subset"])
              .withColumn("bin", F.least(F.floor((F.col("abs_error") - F.col("_lo")) / width).cast("int") + 1,
                                         F.lit(bins)))
              .groupBy("split", "subset", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("split", "subset", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["split", "subset", "bin"], "left")
            .select("split", "subset", F.col("bin").cast("int"),
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("_lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def actual_vs_predicted_sample(df: DataFrame, n: int = 5000, key: str = "prediction_id",
                               seed: int = 42) -> DataFrame:
    s = scored(df).select(key, "split", "actual", "predicted")
    sample = smallest_by_hash(s, n, key=key, by="split", seed=seed).drop("h")
    axis = sample.groupBy("split").agg(F.max(F.greatest("actual", "predicted")).alias("axis_max"))
    return sample.join(F.broadcast(axis), "split").select(key, "split", "actual", "predicted", "axis_max")


def _metric_rows(values: DataFrame, names: Sequence[tuple[str, str]]) -> DataFrame:
    """One (metric, value) row per (name, column), in the order given."""
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value"))
                    for name, c in names])
    return values.select(F.explode(arr).alias("m")).select("m.metric", "m.value")


def robust_summary(df: DataFrame, split: str = "test", cap: float = NORMAL_PRICE_CAP,
                   limits: Sequence[int] = TOLERANCE_LIMITS) -> DataFrame:
    """Eleven metrics over one split: overall, normal-price and tolerance shares."""
    s = scored(df).filter(F.col("split") == split)
    normal = F.col("actual") <= cap
    agg = s.agg(*metric_aggs(), *metric_aggs(normal, "nm_"),
                *[F.count_if(normal & (F.col("abs_error") <= lim)).alias(f"w{lim}") for lim in limits])
    median = exact_percentiles(s, F.when(normal, F.col("abs_error")), [0.5])
    agg = attach_totals(agg, median.select(F.col("percentiles")[0].alias("median_normal")))
    agg = agg.select("*", r2_from().alias("r2"), r2_from("nm_").alias("nm_r2"),
                     *[F.when(F.col("nm_n") > 0, 100.0 * F.col(f"w{lim}") / F.col("nm_n")).alias(f"p{lim}")
                       for lim in limits])
    names = [("Overall MAE", "mae"), ("Overall RMSE", "rmse"), ("Overall R2", "r2"),
             ("Normal Price MAE", "nm_mae"), ("Normal Price RMSE", "nm_rmse"), ("Normal Price R2", "nm_r2"),
             ("Median Normal Error", "median_normal")] + [(f"Within {lim}", f"p{lim}") for lim in limits]
    return _metric_rows(agg, names)


def final_results(df: DataFrame, cap: float = NORMAL_PRICE_CAP) -> DataFrame:
    """Nine metrics: validation, test and normal-price test error."""
    s = scored(df)
    val = F.col("split") == "validation"
    test = F.col("split") == "test"
    agg = s.agg(*metric_aggs(val, "v_"), *metric_aggs(test, "t_"),
                *metric_aggs(test & (F.col("actual") <= cap), "nt_"))
    agg = agg.select("*", r2_from("v_").alias("v_r2"), r2_from("t_").alias("t_r2"), r2_from("nt_").alias("nt_r2"))
    names = [("Validation MAE", "v_mae"), ("Validation RMSE", "v_rmse"), ("Validation R2", "v_r2"),
             ("2026 Test MAE", "t_mae"), ("2026 Test RMSE", "t_rmse"), ("2026 Test R2", "t_r2"),
             ("Normal Price MAE", "nt_mae"), ("Normal Price RMSE", "nt_rmse"), ("Normal Price R2", "nt_r2")]
    return _metric_rows(agg, names)
