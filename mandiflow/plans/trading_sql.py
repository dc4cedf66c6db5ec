"""Reference SQL (DuckDB dialect) stating what the trading jobs return, by plain joins of all pairs."""

from __future__ import annotations

from mandiflow.plans.prices_sql import CLEAN_PRICE_RECORDS_SQL, WHITE_SPACE_SQL


def _f(col: str) -> str:
    return f"nullif(lower(trim({col}, {WHITE_SPACE_SQL})), '')"


BEST_MARKETS_FOR_PRODUCE_SQL = f"""
WITH quoted AS (
  SELECT {_f('p.commodity')} AS crop, {_f('m.state')} AS state, p.market_id, p.price_id, p.price_date,
    p.modal_price * CASE {_f('p.unit')} WHEN 'rs/quintal' THEN 1 WHEN 'rs/kg' THEN 100 END AS price
  FROM market_prices p JOIN markets m USING (market_id)),
hits AS (
  SELECT l.produce_id, q.*, row_number() OVER (
    PARTITION BY l.produce_id ORDER BY q.price DESC, q.price_date DESC, q.price_id) AS place
  FROM produce l JOIN farmers f USING (farmer_id) JOIN quoted q
    ON q.crop = {_f('l.crop')} AND q.state = {_f('f.state')}
    AND q.price_date BETWEEN l.harvest_date - 30 AND l.harvest_date
  WHERE q.price IS NOT NULL),
seen AS (SELECT produce_id, count(DISTINCT market_id) AS markets FROM hits GROUP BY produce_id)
SELECT l.produce_id, coalesce(s.markets, 0) AS markets, h.market_id, h.price_id, h.price_date, h.price
FROM produce l LEFT JOIN seen s USING (produce_id)
LEFT JOIN (SELECT * FROM hits WHERE place = 1) h USING (produce_id)"""

MATCH_REQUIREMENTS_TO_PRODUCE_SQL = f"""
WITH pairs AS (
  SELECT r.requirement_id, p.produce_id, p.farmer_id, p.expected_price, coalesce(p.quantity, 0) AS quantity,
    row_number() OVER (PARTITION BY r.requirement_id ORDER BY p.expected_price, p.produce_id) AS place
  FROM buyer_requirements r JOIN produce p
    ON {_f('p.crop')} = {_f('r.commodity')} AND {_f('p.unit')} = {_f('r.unit')}
    AND p.expected_price <= r.offered_price
    AND (coalesce({_f('r.quality_requirement')}, 'any') = 'any' OR {_f('p.quality')} = {_f('r.quality_requirement')})),
sums AS (SELECT requirement_id, count(*) AS n, sum(quantity) AS q FROM pairs GROUP BY requirement_id)
SELECT r.requirement_id, r.buyer_id, coalesce(s.n, 0) AS listings, coalesce(s.q, 0) AS available_quantity,
  b.produce_id AS best_produce_id, b.farmer_id AS best_farmer_id, b.expected_price AS best_price
FROM buyer_requirements r LEFT JOIN sums s USING (requirement_id)
LEFT JOIN (SELECT * FROM pairs WHERE place = 1) b USING (requirement_id)"""

PUBLISH_MARKET_PRICES_SQL = f"""
WITH clean AS ({CLEAN_PRICE_RECORDS_SQL}),
placed AS (
  SELECT c.record_id, min(m.market_id) AS market_id
  FROM clean c JOIN markets m ON {_f('m.market_name')} = {_f('c.market')}
    AND {_f('m.district')} = {_f('c.district')} AND {_f('m.state')} = {_f('c.state')}
  GROUP BY c.record_id),
fresh AS (
  SELECT c.*, placed.market_id FROM clean c JOIN placed USING (record_id)
  WHERE NOT EXISTS (SELECT 1 FROM market_prices p WHERE p.market_id = placed.market_id
    AND {_f('p.commodity')} = {_f('c.commodity')} AND p.price_date = c.arrival_date))
SELECT record_id, (SELECT coalesce(max(price_id), 0) FROM market_prices) + row_number() OVER (ORDER BY record_id) AS price_id,
  market_id, commodity, arrival_date AS price_date, min_price, max_price, modal_price
FROM fresh"""
