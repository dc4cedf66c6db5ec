"""Reference SQL (DuckDB dialect) stating what some marketplace jobs return."""

from __future__ import annotations

from mandiflow.plans.prices_sql import WHITE_SPACE_SQL

BUYERS_WANTING_COMMODITY_SQL = """
SELECT DISTINCT r.commodity, r.buyer_id FROM buyer_requirements r
WHERE r.buyer_id IN (SELECT buyer_id FROM buyers)"""

VALIDATE_PHONES_SQL = f"""
SELECT 'farmer' AS entity, farmer_id AS id, phone,
  coalesce(regexp_full_match(trim(phone, {WHITE_SPACE_SQL}), '[6-9][0-9]{{9}}'), false) AS valid FROM farmers
UNION ALL
SELECT 'buyer', buyer_id, phone,
  coalesce(regexp_full_match(trim(phone, {WHITE_SPACE_SQL}), '[6-9][0-9]{{9}}'), false) FROM buyers"""

LOOKUP_ENTITIES_BY_ID_SQL = """
WITH gets AS (
  SELECT seq, CASE WHEN regexp_full_match(path, '/api/farmers/[0-9]+') THEN 'farmer'
                   WHEN regexp_full_match(path, '/api/buyers/[0-9]+') THEN 'buyer'
                   WHEN regexp_full_match(path, '/api/produce/[0-9]+') THEN 'produce' END AS entity,
    TRY_CAST(regexp_extract(path, '([0-9]+)$', 1) AS BIGINT) AS entity_id
  FROM api_requests WHERE method = 'GET'),
found AS (
  SELECT 'farmer' AS entity, farmer_id AS entity_id, name, CAST(NULL AS VARCHAR) AS crop FROM farmers
  UNION ALL SELECT 'buyer', buyer_id, name, NULL FROM buyers
  UNION ALL SELECT 'produce', produce_id, NULL, crop FROM produce)
SELECT g.seq, g.entity, g.entity_id,
  CASE WHEN g.entity <> 'farmer' AND g.entity_id = 0 THEN 'VALIDATION_ERROR'
       WHEN f.entity IS NOT NULL THEN 'OK' ELSE 'NOT_FOUND' END AS outcome,
  CASE WHEN NOT (g.entity <> 'farmer' AND g.entity_id = 0) THEN f.name END AS name,
  CASE WHEN NOT (g.entity <> 'farmer' AND g.entity_id = 0) THEN f.crop END AS crop
FROM gets g LEFT JOIN found f ON f.entity = g.entity AND f.entity_id = g.entity_id
WHERE g.entity IS NOT NULL"""
