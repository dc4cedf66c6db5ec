"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

from __future__ import annotations

_SCORED = """WITH scored AS (
  SELECT *, abs(actual - predicted) AS abs_error FROM price_predictions WHERE predicted IS NOT NULL)
"""


def _metrics(where: str = "TRUE") -> str:
    return (f"count(*) FILTER (WHERE {where}) AS n, avg(abs_error) FILTER (WHERE {where}) AS mae, "
            f"sqrt(avg((actual - predicted) * (actual - predicted)) FILTER (WHERE {where})) AS rmse, "
            f"CASE WHEN count(*) FILTER (WHERE {where}) >= 2 AND var_pop(actual) FILTER (WHERE {where}) > 0 "
            f"THEN 1 - sum((actual - predicted) * (actual - predicted)) FILTER (WHERE {where}) / "
            f"(count(*) FILTER (WHERE {where}) * var_pop(actual) FILTER (WHERE {where})) END AS r2")


PREDICTION_ERRORS_SQL = """
SELECT prediction_id, split, abs(actual - predicted) AS abs_error,
  CASE WHEN actual <> 0 THEN abs(actual - predicted) / actual * 100 END AS pct_error
FROM price_predictions"""

REGRESSION_METRICS_SQL = _SCORED + f"""
SELECT split, {_metrics()} FROM scored GROUP BY split
UNION ALL SELECT 'all', {_metrics()} FROM scored"""

ERROR_SUMMARY_SQL = _SCORED + """
SELECT split, avg(abs_error) AS mean_abs_error, quantile_cont(abs_error, 0.5) AS median_abs_error,
  max(abs_error) AS max_abs_error, avg(CASE WHEN actual <> 0 THEN abs_error / actual * 100 END) AS mean_pct_error
FROM scored GROUP BY split"""

NORMAL_PRICE_METRICS_SQL = _SCORED + f"""
SELECT split, {_metrics()}, quantile_cont(abs_error, 0.5) AS median_abs_error
FROM scored WHERE actual <= 100000 GROUP BY split"""

TOLERANCE_ACCURACY_SQL = _SCORED + """
SELECT split, CAST(l AS INTEGER) AS "limit", count(*) FILTER (WHERE abs_error <= l) AS within,
  100.0 * count(*) FILTER (WHERE abs_error <= l) / count(*) AS pct
FROM scored, (VALUES (500), (1000), (2000), (5000)) t(l)
WHERE actual <= 100000 GROUP BY split, l"""

METRICS_BY_PRICE_BAND_SQL = _SCORED + f"""
SELECT split, band, {_metrics()} FROM (
  SELECT *, CASE WHEN actual <= 1000 THEN '0-1000' WHEN actual <= 5000 THEN '1001-5000'
    WHEN actual <= 10000 THEN '5001-10000' WHEN actual <= 25000 THEN '10001-25000'
    WHEN actual <= 100000 THEN '25001-100000' END AS band FROM scored)
WHERE band IS NOT NULL GROUP BY split, band"""

COMMODITY_PERFORMANCE_SQL = _SCORED + """
SELECT split, commodity, count(*) AS records, avg(actual) AS actual_average,
  avg(predicted) AS predicted_average, avg(abs_error) AS mae
FROM scored GROUP BY split, commodity ORDER BY split, mae, commodity"""

ROBUST_EVALUATION_SUMMARY_SQL = _SCORED + f"""
, t AS (SELECT * FROM scored WHERE split = 'test'),
a AS (SELECT {_metrics()} FROM t),
nm AS (SELECT {_metrics('actual <= 100000')},
  quantile_cont(abs_error, 0.5) FILTER (WHERE actual <= 100000) AS med,
  100.0 * count(*) FILTER (WHERE actual <= 100000 AND abs_error <= 500) / nullif(count(*) FILTER (WHERE actual <= 100000), 0) AS w500,
  100.0 * count(*) FILTER (WHERE actual <= 100000 AND abs_error <= 1000) / nullif(count(*) FILTER (WHERE actual <= 100000), 0) AS w1000,
  100.0 * count(*) FILTER (WHERE actual <= 100000 AND abs_error <= 2000) / nullif(count(*) FILTER (WHERE actual <= 100000), 0) AS w2000,
  100.0 * count(*) FILTER (WHERE actual <= 100000 AND abs_error <= 5000) / nullif(count(*) FILTER (WHERE actual <= 100000), 0) AS w5000
  FROM t)
SELECT metric, value FROM (
  SELECT 'Overall MAE' AS metric, mae AS value FROM a UNION ALL SELECT 'Overall RMSE', rmse FROM a
  UNION ALL SELECT 'Overall R2', r2 FROM a UNION ALL SELECT 'Normal Price MAE', mae FROM nm
  UNION ALL SELECT 'Normal Price RMSE', rmse FROM nm UNION ALL SELECT 'Normal Price R2', r2 FROM nm
  UNION ALL SELECT 'Median Normal Error', med FROM nm UNION ALL SELECT 'Within 500', w500 FROM nm
  UNION ALL SELECT 'Within 1000', w1000 FROM nm UNION ALL SELECT 'Within 2000', w2000 FROM nm
  UNION ALL SELECT 'Within 5000', w5000 FROM nm)"""

FINAL_MODEL_RESULTS_SQL = _SCORED + f"""
, v AS (SELECT {_metrics()} FROM scored WHERE split = 'validation'),
t AS (SELECT {_metrics()} FROM scored WHERE split = 'test'),
nt AS (SELECT {_metrics()} FROM scored WHERE split = 'test' AND actual <= 100000)
SELECT 'Validation MAE' AS metric, mae AS value FROM v UNION ALL SELECT 'Validation RMSE', rmse FROM v
UNION ALL SELECT 'Validation R2', r2 FROM v UNION ALL SELECT '2026 Test MAE', mae FROM t
UNION ALL SELECT '2026 Test RMSE', rmse FROM t UNION ALL SELECT '2026 Test R2', r2 FROM t
UNION ALL SELECT 'Normal Price MAE', mae FROM nt UNION ALL SELECT 'Normal Price RMSE', rmse FROM nt
UNION ALL SELECT 'Normal Price R2', r2 FROM nt"""
