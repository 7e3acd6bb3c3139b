"""DuckDB statements of the enrichment joins and the billing job."""

from cellwise.plans.cdr_sql import HOURLY_USAGE_SQL, RUNNING_BALANCE_SQL, UNIFY_CDR_SQL
from cellwise.plans.crm_sql import ACCOUNT_HISTORY_SQL, CDC_DEVICES_SQL, CRM_DIMENSIONS_SQL
from cellwise.plans.forex_sql import FX_HOURLY_RATES_SQL, ohlcv_sql

ENRICH_USERS_SQL = f"""
SELECT h.*, d.account_id, d.owner_name, d.city
FROM ({HOURLY_USAGE_SQL}) h LEFT JOIN ({CRM_DIMENSIONS_SQL}) d ON d.msisdn = h.msisdn
"""

ENRICH_DEVICES_SQL = f"""
SELECT h.*, v.device_id, v.device_name, v.device_type, v.device_os
FROM ({HOURLY_USAGE_SQL}) h
LEFT JOIN (
  SELECT d.msisdn, v.* FROM ({CRM_DIMENSIONS_SQL}) d JOIN ({CDC_DEVICES_SQL}) v ON v.account_id = d.account_id
) v ON v.msisdn = h.msisdn
"""

ENRICH_FX_SQL = f"""
SELECT h.*, r.rates
FROM ({HOURLY_USAGE_SQL}) h LEFT JOIN ({FX_HOURLY_RATES_SQL}) r ON r.hour_start = h.hour_start
"""

BILLING_JOB_SQL = f"""
SELECT b.msisdn, b.hour_start, b.hour_cost_zar, h.hour_voice_seconds, h.hour_data_bytes, b.running_balance_zar,
       d.account_id, d.owner_name, d.city, d.device_count, r.rates
FROM ({RUNNING_BALANCE_SQL}) b
JOIN ({HOURLY_USAGE_SQL}) h ON h.msisdn = b.msisdn AND h.hour_start = b.hour_start
LEFT JOIN ({CRM_DIMENSIONS_SQL}) d ON d.msisdn = b.msisdn
LEFT JOIN ({FX_HOURLY_RATES_SQL}) r ON r.hour_start = b.hour_start
"""

ACCOUNT_BILLING_SQL = f"""
WITH u AS (SELECT *, row_number() OVER () AS n FROM ({UNIFY_CDR_SQL})),
held AS (
  SELECT u.n, h.account_id FROM u JOIN ({ACCOUNT_HISTORY_SQL}) h
  ON h.phone_number = u.msisdn AND h.valid_from <= u.event_ts AND (h.valid_to IS NULL OR h.valid_to > u.event_ts)
  QUALIFY row_number() OVER (PARTITION BY u.n ORDER BY h.modified_ts DESC NULLS LAST, h.account_id DESC) = 1
), bill AS (
  SELECT account_id, CAST(event_ts AS DATE) AS date,
         CAST(coalesce(sum(duration_sec) FILTER (cdr_type = 'voice'), 0) AS BIGINT) AS voice_seconds,
         CAST(coalesce(sum(bytes) FILTER (cdr_type = 'data'), 0) AS BIGINT) AS data_bytes
  FROM u LEFT JOIN held USING (n) GROUP BY ALL
)
SELECT *, voice_seconds / 60.0 + data_bytes * 49.0::DOUBLE / 1e9 AS cost_zar FROM bill
"""

CURRENCY_BILLING_SQL = f"""
WITH candles AS (
  SELECT pair, window_start, close, CASE WHEN pair[4:] = 'ZAR' THEN pair[:3] ELSE pair[4:] END AS currency
  FROM ({ohlcv_sql(3600)}) WHERE length(pair) = 6 AND (pair[:3] = 'ZAR') <> (pair[4:] = 'ZAR')
), wanted AS (
  SELECT * FROM ({HOURLY_USAGE_SQL}) CROSS JOIN (SELECT DISTINCT pair, currency FROM candles)
)
SELECT w.msisdn, w.hour_start, w.pair, w.currency, c.close AS rate,
       CASE WHEN w.pair[:3] = 'ZAR' THEN w.hour_cost_zar * c.close ELSE w.hour_cost_zar / nullif(c.close, 0) END AS cost
FROM wanted w ASOF LEFT JOIN candles c ON c.pair = w.pair AND c.window_start <= w.hour_start
"""

CATALOG_BILLING_SQL = f"""
WITH priced AS (
  SELECT *, coalesce(hour_voice_seconds, 0) / 60.0 * 1.5 + coalesce(hour_data_bytes, 0) * 60.0::DOUBLE / 1e9 AS cost FROM ({BILLING_JOB_SQL})
)
SELECT * EXCLUDE (cost) REPLACE (cost AS hour_cost_zar,
       sum(cost) OVER (PARTITION BY msisdn ORDER BY hour_start) AS running_balance_zar) FROM priced
"""
