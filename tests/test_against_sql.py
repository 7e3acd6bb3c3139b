"""Every table-level result equals an independent DuckDB statement of it, on the odd tables
(NULLs, malformed values, repeated rows and keys) and on the smallest scale."""

from __future__ import annotations

import pytest

from cellwise.plans import (
    billing,
    billing_sql,
    cdr,
    cdr_sql,
    crm,
    crm_sql,
    forex,
    forex_sql,
    messages,
    messages_sql,
)
from compare import compare, duckdb_with_tables

CASES = {
    "scan_cdr_files": (cdr.scan_cdr_files, cdr_sql.SCAN_CDR_FILES_SQL),
    "route_by_filename": (cdr.route_by_filename, cdr_sql.ROUTE_BY_FILENAME_SQL),
    "unify_cdr": (cdr.unify_cdr, cdr_sql.UNIFY_CDR_SQL),
    "conform_schema": (cdr.conform_schema, cdr_sql.CONFORM_SCHEMA_SQL),
    "reject_invalid_drops": (cdr.reject_invalid_drops, cdr_sql.REJECT_INVALID_DROPS_SQL),
    "ingest_new_files": (cdr.ingest_new_files, cdr_sql.INGEST_NEW_FILES_SQL),
    "file_ingest_job": (cdr.file_ingest_job, cdr_sql.FILE_INGEST_SQL),
    "publish_messages": (cdr.publish_messages, cdr_sql.PUBLISH_MESSAGES_SQL),
    "export_cdr_csv": (cdr.export_cdr_csv, cdr_sql.EXPORT_CDR_CSV_SQL),
    "cdr_summary": (cdr.cdr_summary, cdr_sql.CDR_SUMMARY_SQL),
    "cdr_summary_multi": (cdr.cdr_summary_multi, cdr_sql.CDR_SUMMARY_MULTI_SQL),
    "tower_runs": (cdr.tower_runs, cdr_sql.TOWER_RUNS_SQL),
    "tower_sessions": (cdr.tower_sessions, cdr_sql.TOWER_SESSIONS_SQL),
    "cdr_analytics_job": (cdr.cdr_analytics_job, cdr_sql.TOWER_SESSIONS_SQL),
    "rate_usage_decimal": (cdr.rate_usage_decimal, cdr_sql.RATE_USAGE_DECIMAL_SQL),
    "hourly_usage": (cdr.hourly_usage, cdr_sql.HOURLY_USAGE_SQL),
    "running_balance": (cdr.running_balance, cdr_sql.RUNNING_BALANCE_SQL),
    "daily_usage_from_files": (cdr.daily_usage_from_files, cdr_sql.DAILY_USAGE_FROM_FILES_SQL),
    "scan_topics": (messages.scan_topics, messages_sql.SCAN_TOPICS_SQL),
    "route_messages": (messages.route_messages, messages_sql.ROUTE_MESSAGES_SQL),
    "dedup_offsets": (messages.dedup_offsets, messages_sql.DEDUP_OFFSETS_SQL),
    "decode_cdr_data": (messages.decode_cdr_data, messages_sql.DECODE_CDR_DATA_SQL),
    "decode_cdr_voice": (messages.decode_cdr_voice, messages_sql.DECODE_CDR_VOICE_SQL),
    "reject_invalid": (messages.reject_invalid, messages_sql.REJECT_INVALID_SQL),
    "ingest_stats": (messages.ingest_stats, messages_sql.INGEST_STATS_SQL),
    "rate_usage_binary": (messages.rate_usage_binary, messages_sql.RATE_USAGE_BINARY_SQL),
    "daily_usage": (messages.daily_usage, messages_sql.DAILY_USAGE_SQL),
    "daily_usage_latest": (messages.daily_usage_latest, messages_sql.DAILY_USAGE_LATEST_SQL),
    "categorize_usage": (messages.categorize_usage, messages_sql.CATEGORIZE_USAGE_SQL),
    "validate_requests": (messages.validate_requests, messages_sql.VALIDATE_REQUESTS_SQL),
    "usage_lookup": (messages.usage_lookup, messages_sql.USAGE_LOOKUP_SQL),
    "request_rejections": (messages.request_rejections, messages_sql.REQUEST_REJECTIONS_SQL),
    "usage_report": (messages.usage_report, messages_sql.USAGE_REPORT_SQL),
    "decode_cdc": (crm.decode_cdc, crm_sql.DECODE_CDC_SQL),
    "cdc_quarantine": (crm.cdc_quarantine, crm_sql.CDC_QUARANTINE_SQL),
    "cdc_accounts": (crm.cdc_accounts, crm_sql.CDC_ACCOUNTS_SQL),
    "cdc_accounts_literal": (crm.cdc_accounts_literal, crm_sql.CDC_ACCOUNTS_LITERAL_SQL),
    "cdc_addresses": (crm.cdc_addresses, crm_sql.CDC_ADDRESSES_SQL),
    "cdc_devices": (crm.cdc_devices, crm_sql.CDC_DEVICES_SQL),
    "cdc_replica_job": (crm.cdc_replica_job, crm_sql.TABLE_COUNTS_SQL),
    "table_counts": (crm.table_counts, crm_sql.TABLE_COUNTS_SQL),
    "crm_dimensions": (crm.crm_dimensions, crm_sql.CRM_DIMENSIONS_SQL),
    "enrich_users": (billing.enrich_users, billing_sql.ENRICH_USERS_SQL),
    "enrich_devices": (billing.enrich_devices, billing_sql.ENRICH_DEVICES_SQL),
    "enrich_fx": (billing.enrich_fx, billing_sql.ENRICH_FX_SQL),
    "billing_job": (billing.billing_job, billing_sql.BILLING_JOB_SQL),
    "account_history": (crm.account_history, crm_sql.ACCOUNT_HISTORY_SQL),
    "device_registry": (crm.device_registry, crm_sql.DEVICE_REGISTRY_SQL),
    "tower_moves": (cdr.tower_moves, cdr_sql.TOWER_MOVES_SQL),
    "tower_load_job": (cdr.tower_load_job, cdr_sql.TOWER_LOAD_SQL),
    "usage_reconciliation_job": (messages.usage_reconciliation_job, messages_sql.USAGE_RECONCILIATION_SQL),
    "account_billing_job": (billing.account_billing_job, billing_sql.ACCOUNT_BILLING_SQL),
    "currency_billing_job": (billing.currency_billing_job, billing_sql.CURRENCY_BILLING_SQL),
    "billing_from_catalog_job": (billing.billing_from_catalog_job, billing_sql.CATALOG_BILLING_SQL),
    "publish_ticks": (forex.publish_ticks, forex_sql.PUBLISH_TICKS_SQL),
    "decode_ticks": (forex.decode_ticks, forex_sql.DECODE_TICKS_SQL),
    "tick_quarantine": (forex.tick_quarantine, forex_sql.TICK_QUARANTINE_SQL),
    "ticks_to_prices": (forex.ticks_to_prices, forex_sql.TICKS_TO_PRICES_SQL),
    "ohlcv": (forex.ohlcv, forex_sql.OHLCV_SQL),
    "ohlcv_multi": (forex.ohlcv_multi, forex_sql.OHLCV_MULTI_SQL),
    "fx_hourly_rates": (forex.fx_hourly_rates, forex_sql.FX_HOURLY_RATES_SQL),
    "true_range": (forex.true_range, forex_sql.TRUE_RANGE_SQL),
    "atr": (forex.atr, forex_sql.ATR_SQL),
    "ema": (forex.ema, forex_sql.EMA_SQL),
    "fx_indicators": (forex.fx_indicators, forex_sql.FX_INDICATORS_SQL),
    "forex_job": (forex.forex_job, forex_sql.FX_INDICATORS_SQL),
}


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duckdb_with_tables(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement_on_odd_tables(spark, odd_dir, odd_con, name):
    query, sql = CASES[name]
    ok, message = compare(query(spark, odd_dir), odd_con, sql)
    assert ok, message


@pytest.mark.parametrize("name", ["unify_cdr", "daily_usage", "cdc_accounts", "fx_indicators", "billing_job"])
def test_matches_duckdb_statement_at_small_scale(spark, small_dir, name):
    query, sql = CASES[name]
    ok, message = compare(query(spark, small_dir), duckdb_with_tables(small_dir), sql)
    assert ok, message
