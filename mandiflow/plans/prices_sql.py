"""Reference SQL (DuckDB dialect) stating what the price jobs return.

Used by the tests to check the Spark jobs against an independent engine over
the same tables, registered as views under their table names.  The clean
price rows are defined once, as common table expressions, and each query
adds its own final ``SELECT``.
"""

from __future__ import annotations

# Unicode white space trimmed from text, as an SQL expression (the same set
# as ``mandiflow.functions.text.WHITE_SPACE``).
WHITE_SPACE_SQL = "(" + " || ".join(
    f"chr({cp})" for cp in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
                            8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
                            8232, 8233, 8239, 8287, 12288)) + ")"

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _t(col: str) -> str:
    return f"trim({col}, {WHITE_SPACE_SQL})"


def _price(col: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(col)}, '{_DEC}') THEN TRY_CAST({_t(col)} AS DOUBLE) END"


def _date(col: str) -> str:
    t = _t(col)
    return ("coalesce("
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END)")


CLEAN_PRICES_CTE = f"""
raw AS (
  SELECT record_id, State, District, Market, Commodity, Variety, Grade, Arrival_Date,
         Min_Price, Max_Price, Modal_Price, Commodity_Code FROM price_reports
  UNION ALL
  SELECT record_id, State, District, Market, Commodity, Variety, Grade, Arrival_Date,
         Min_x0020_Price, Max_x0020_Price, Modal_x0020_Price, Commodity_Code FROM legacy_price_reports
),
parsed0 AS (
  SELECT record_id,
    nullif({_t('State')}, '') AS state, nullif({_t('District')}, '') AS district,
    nullif({_t('Market')}, '') AS market, nullif({_t('Commodity')}, '') AS commodity,
    nullif({_t('Variety')}, '') AS variety, nullif({_t('Grade')}, '') AS grade,
    {_date('Arrival_Date')} AS arrival_date,
    {_price('Min_Price')} AS min_price, {_price('Max_Price')} AS max_price,
    {_price('Modal_Price')} AS modal_price,
    CASE WHEN regexp_full_match({_t('Commodity_Code')}, '[+-]?[0-9]+')
         THEN TRY_CAST({_t('Commodity_Code')} AS INTEGER) END AS commodity_code
  FROM raw
),
parsed AS (
  SELECT *, CASE
    WHEN state IS NULL OR district IS NULL OR market IS NULL OR commodity IS NULL
      OR arrival_date IS NULL OR min_price IS NULL OR max_price IS NULL OR modal_price IS NULL
      THEN 'missing'
    WHEN min_price <= 0 OR max_price <= 0 OR modal_price <= 0 THEN 'non_positive'
    WHEN NOT (min_price <= modal_price AND modal_price <= max_price) THEN 'bad_range'
  END AS reason
  FROM parsed0
),
clean AS (
  SELECT min(record_id) AS record_id, state, district, market, commodity, variety, grade,
         arrival_date, min_price, max_price, modal_price, commodity_code
  FROM parsed WHERE reason IS NULL
  GROUP BY state, district, market, commodity, variety, grade, arrival_date,
           min_price, max_price, modal_price, commodity_code
),
fences AS (
  SELECT commodity, quantile_cont(modal_price, 0.25) AS q1, quantile_cont(modal_price, 0.75) AS q3
  FROM clean GROUP BY commodity
),
model_ready AS (
  SELECT c.* FROM clean c JOIN fences f USING (commodity)
  WHERE c.modal_price >= greatest(0.0, f.q1 - 1.5 * (f.q3 - f.q1))
    AND c.modal_price <= f.q3 + 1.5 * (f.q3 - f.q1)
)"""


def with_clean(select: str) -> str:
    return f"WITH {CLEAN_PRICES_CTE}\n{select}"


CLEAN_PRICE_RECORDS_SQL = with_clean("SELECT * FROM clean")

CLEANING_REPORT_SQL = with_clean("""
SELECT count(*) AS input_rows,
  count(*) FILTER (WHERE reason = 'missing') AS missing_rows,
  count(*) FILTER (WHERE arrival_date IS NULL) AS invalid_date_rows,
  count(*) FILTER (WHERE reason = 'non_positive') AS non_positive_rows,
  count(*) FILTER (WHERE reason = 'bad_range') AS bad_range_rows,
  count(*) FILTER (WHERE reason IS NULL) - (SELECT count(*) FROM clean) AS duplicate_rows,
  (SELECT count(*) FROM clean) AS clean_rows
FROM parsed""")

NULL_COUNTS_SQL = with_clean("""
SELECT column_name, null_count FROM (
  SELECT count(*) - count(State) AS State, count(*) - count(District) AS District,
    count(*) - count(Market) AS Market, count(*) - count(Commodity) AS Commodity,
    count(*) - count(Variety) AS Variety, count(*) - count(Grade) AS Grade,
    count(*) - count(Arrival_Date) AS Arrival_Date, count(*) - count(Min_Price) AS Min_Price,
    count(*) - count(Max_Price) AS Max_Price, count(*) - count(Modal_Price) AS Modal_Price,
    count(*) - count(Commodity_Code) AS Commodity_Code FROM raw
) UNPIVOT (null_count FOR column_name IN (State, District, Market, Commodity, Variety, Grade,
  Arrival_Date, Min_Price, Max_Price, Modal_Price, Commodity_Code))""")

COVERAGE_SUMMARY_SQL = with_clean("""
SELECT count(*) AS rows, count(DISTINCT state) AS states, count(DISTINCT district) AS districts,
  count(DISTINCT market) AS markets, count(DISTINCT commodity) AS commodities,
  count(DISTINCT variety) AS varieties, count(DISTINCT grade) AS grades,
  count(DISTINCT arrival_date) AS dates, min(arrival_date) AS first_date, max(arrival_date) AS last_date,
  min(modal_price) AS min_modal_price, max(modal_price) AS max_modal_price
FROM clean""")

RECORDS_BY_YEAR_SQL = with_clean("""
SELECT CAST(year(arrival_date) AS INTEGER) AS year, count(*) AS records
FROM clean GROUP BY 1 ORDER BY 1""")

DESCRIBE_PRICES_SQL = with_clean("""
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT min_price, max_price, modal_price FROM clean)
UNPIVOT (value FOR column_name IN (min_price, max_price, modal_price))
GROUP BY column_name""")

MODAL_PRICE_DISTRIBUTION_SQL = with_clean("""
SELECT unnest([0.1, 1.0, 5.0, 25.0, 50.0, 75.0, 95.0, 99.0, 99.9]::DOUBLE[]) AS percentile,
  unnest(quantile_cont(modal_price, [0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999])) AS modal_price
FROM clean""")

COMMODITY_PRICE_STATISTICS_SQL = with_clean("""
SELECT commodity, count(*) AS records, min(modal_price) AS minimum,
  quantile_cont(modal_price, 0.5) AS median, avg(modal_price) AS mean,
  quantile_cont(modal_price, 0.95) AS p95, quantile_cont(modal_price, 0.99) AS p99,
  quantile_cont(modal_price, 0.999) AS p99_9, max(modal_price) AS maximum
FROM clean GROUP BY commodity ORDER BY maximum DESC, commodity""")

TOP_COMMODITIES_BY_MAX_PRICE_SQL = COMMODITY_PRICE_STATISTICS_SQL.replace(
    "SELECT commodity, count(*) AS records",
    "SELECT CAST(row_number() OVER (ORDER BY max(modal_price) DESC, commodity) AS INTEGER) AS rank, "
    "commodity, count(*) AS records") + " LIMIT 30"

_LISTING = ("record_id, state, district, market, commodity, variety, arrival_date, "
            "min_price, max_price, modal_price")

EXTREME_HIGH_PRICES_SQL = with_clean(f"""
SELECT CAST(row_number() OVER (ORDER BY modal_price DESC, record_id) AS INTEGER) AS rank, {_LISTING},
  (SELECT count(*) FROM clean WHERE modal_price > 100000) AS total_above
FROM clean WHERE modal_price > 100000 ORDER BY modal_price DESC, record_id LIMIT 50""")

SUSPICIOUS_LOW_PRICES_SQL = with_clean(f"""
SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS rank, {_LISTING},
  (SELECT count(*) FROM clean WHERE modal_price < 10) AS total_below
FROM clean WHERE modal_price < 10 ORDER BY record_id LIMIT 20""")

IQR_FENCES_SQL = with_clean("""
SELECT commodity, q1, q3, greatest(0.0, q1 - 1.5 * (q3 - q1)) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM fences""")

REMOVE_PRICE_OUTLIERS_SQL = with_clean("SELECT * FROM model_ready")

OUTLIER_REPORT_SQL = with_clean("""
SELECT (SELECT count(*) FROM clean) AS original_rows,
  (SELECT count(*) FROM clean) - (SELECT count(*) FROM model_ready) AS removed_rows,
  (SELECT count(*) FROM model_ready) AS kept_rows""")

COMMODITY_CODE_CONFLICTS_SQL = with_clean("""
SELECT commodity, list_sort(list(DISTINCT commodity_code)) AS codes,
  CAST(count(DISTINCT commodity_code) AS INTEGER) AS n_codes
FROM model_ready WHERE commodity_code IS NOT NULL GROUP BY commodity
HAVING count(DISTINCT commodity_code) >= 2""")

COMMODITY_CODE_MAP_SQL = with_clean("""
SELECT commodity, arg_min(struct_pack(c := commodity_code), record_id).c AS commodity_code
FROM model_ready GROUP BY commodity""")

COMMODITY_MONTHLY_TREND_SQL = with_clean("""
, monthly AS (
  SELECT commodity, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
    CAST(year(arrival_date) * 12 + month(arrival_date) AS INTEGER) AS month_index,
    count(*) AS records, avg(modal_price) AS avg_price
  FROM model_ready GROUP BY ALL)
SELECT m.*, p.avg_price AS prev_month_avg
FROM monthly m LEFT JOIN monthly p ON p.commodity = m.commodity AND p.month_index = m.month_index - 1
ORDER BY m.commodity, m.month_index""").replace("\n, monthly AS", ", monthly AS")

SPLIT_SUMMARY_SQL = with_clean("""
, featured AS (SELECT *, year(arrival_date) AS year FROM model_ready),
counts AS (
  SELECT CASE WHEN year <= 2024 THEN 'train' WHEN year = 2025 THEN 'validation' ELSE 'test' END AS split,
    count(*) AS rows FROM featured WHERE arrival_date IS NOT NULL AND modal_price IS NOT NULL GROUP BY 1)
SELECT s.split, coalesce(c.rows, 0) AS rows, 100.0 * coalesce(c.rows, 0) / (SELECT sum(rows) FROM counts) AS pct
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN counts c USING (split)
UNION ALL
SELECT 'invalid', (SELECT count(*) FROM featured WHERE arrival_date IS NULL OR modal_price IS NULL), NULL""").replace(
    "\n, featured AS", ", featured AS")

_MONTHLY_CTE = """
, featured AS (
  SELECT *, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month
  FROM model_ready),
monthly AS (
  SELECT 'market_commodity' AS grain, CAST(NULL AS VARCHAR) AS state, market, commodity_code, year, month,
    count(*) AS records, sum(modal_price) / count(*) AS avg_price
  FROM featured WHERE market IS NOT NULL AND commodity_code IS NOT NULL GROUP BY market, commodity_code, year, month
  UNION ALL
  SELECT 'state_commodity', state, NULL, commodity_code, year, month, count(*), sum(modal_price) / count(*)
  FROM featured WHERE state IS NOT NULL AND commodity_code IS NOT NULL GROUP BY state, commodity_code, year, month
  UNION ALL
  SELECT 'commodity', NULL, NULL, commodity_code, year, month, count(*), sum(modal_price) / count(*)
  FROM featured WHERE commodity_code IS NOT NULL GROUP BY commodity_code, year, month
  UNION ALL
  SELECT 'market', NULL, market, NULL, year, month, count(*), sum(modal_price) / count(*)
  FROM featured WHERE market IS NOT NULL GROUP BY market, year, month),
indexed AS (SELECT *, CAST(year * 12 + month AS INTEGER) AS month_index FROM monthly),
prev AS (
  SELECT a.grain, a.state, a.market, a.commodity_code, a.year, a.month, a.month_index, b.avg_price AS prev_month_avg
  FROM indexed a LEFT JOIN indexed b
    ON a.grain = b.grain AND a.state IS NOT DISTINCT FROM b.state AND a.market IS NOT DISTINCT FROM b.market
   AND a.commodity_code IS NOT DISTINCT FROM b.commodity_code AND b.month_index = a.month_index - 1)"""

MONTHLY_PRICE_AVERAGES_SQL = with_clean(_MONTHLY_CTE + """
SELECT grain, state, market, commodity_code, year, month, month_index, records, avg_price FROM indexed""")

PREVIOUS_MONTH_AVERAGES_SQL = with_clean(_MONTHLY_CTE + """
SELECT grain, state, market, commodity_code, year, month, month_index, prev_month_avg FROM prev""")

HISTORICAL_FEATURES_SQL = with_clean(_MONTHLY_CTE + """,
mc AS (
  SELECT a.market, a.commodity_code, a.month_index, b.avg_price AS prev_year_avg,
    avg(a.avg_price) OVER (PARTITION BY a.market, a.commodity_code ORDER BY a.month_index
                           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev_3_avg
  FROM indexed a LEFT JOIN indexed b ON b.grain = 'market_commodity' AND b.market = a.market
    AND b.commodity_code = a.commodity_code AND b.month_index = a.month_index - 12
  WHERE a.grain = 'market_commodity'),
spine AS (SELECT DISTINCT state, market, commodity_code, year, month,
                 CAST(year * 12 + month AS INTEGER) AS month_index FROM featured)
SELECT s.state, s.market, s.commodity_code, s.year, s.month, s.month_index,
  p1.prev_month_avg AS prev_month_market_commodity, p2.prev_month_avg AS prev_month_state_commodity,
  p3.prev_month_avg AS prev_month_commodity, p4.prev_month_avg AS prev_month_market,
  mc.prev_year_avg AS prev_year_market_commodity, mc.prev_3_avg AS prev_3_avg_market_commodity
FROM spine s
LEFT JOIN prev p1 ON p1.grain = 'market_commodity' AND p1.market = s.market
  AND p1.commodity_code = s.commodity_code AND p1.month_index = s.month_index
LEFT JOIN prev p2 ON p2.grain = 'state_commodity' AND p2.state = s.state
  AND p2.commodity_code = s.commodity_code AND p2.month_index = s.month_index
LEFT JOIN prev p3 ON p3.grain = 'commodity' AND p3.commodity_code = s.commodity_code AND p3.month_index = s.month_index
LEFT JOIN prev p4 ON p4.grain = 'market' AND p4.market = s.market AND p4.month_index = s.month_index
LEFT JOIN mc ON mc.market = s.market AND mc.commodity_code = s.commodity_code AND mc.month_index = s.month_index
ORDER BY s.year, s.month, s.state, s.market, s.commodity_code""")
