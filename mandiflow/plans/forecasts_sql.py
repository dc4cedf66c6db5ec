"""Reference SQL (DuckDB dialect) stating how well the simple price forecasts do."""

from __future__ import annotations

from mandiflow.plans.prices_sql import HISTORICAL_FEATURES_SQL, REMOVE_PRICE_OUTLIERS_SQL

FORECAST_ERRORS_SQL = f"""
WITH history AS ({HISTORICAL_FEATURES_SQL}),
priced AS (
  SELECT *, year(arrival_date) AS year, month(arrival_date) AS month FROM ({REMOVE_PRICE_OUTLIERS_SQL})),
held_out AS (
  SELECT CASE WHEN p.year = 2025 THEN 'validation' ELSE 'test' END AS split, p.modal_price AS actual, h.*,
    (SELECT quantile_cont(modal_price, 0.5) FROM priced WHERE year <= 2024) AS median
  FROM priced p LEFT JOIN history h ON h.state = p.state AND h.market = p.market AND h.year = p.year
    AND h.month = p.month AND h.commodity_code IS NOT DISTINCT FROM p.commodity_code
  WHERE p.year >= 2025),
forecasts AS (
  SELECT split, 'train_median' AS forecast, actual, median AS predicted FROM held_out
  UNION ALL SELECT split, 'prev_month', actual, prev_month_market_commodity FROM held_out
  UNION ALL SELECT split, 'prev_year', actual, prev_year_market_commodity FROM held_out
  UNION ALL SELECT split, 'prev_3_avg', actual, prev_3_avg_market_commodity FROM held_out),
found AS (
  SELECT split, forecast, count(*) AS n, avg(abs(actual - predicted)) AS mae,
    sqrt(avg((actual - predicted) ** 2)) AS rmse,
    CASE WHEN count(*) >= 2 AND var_pop(actual) > 0
      THEN 1 - sum((actual - predicted) ** 2) / (count(*) * var_pop(actual)) END AS r2
  FROM forecasts WHERE predicted IS NOT NULL GROUP BY split, forecast)
SELECT s.split, f.forecast, coalesce(n, 0) AS n, mae, rmse, r2
FROM (VALUES ('validation'), ('test')) s(split)
CROSS JOIN (VALUES ('train_median'), ('prev_month'), ('prev_year'), ('prev_3_avg')) f(forecast)
LEFT JOIN found USING (split, forecast)"""
