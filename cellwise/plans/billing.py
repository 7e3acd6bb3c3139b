"""Hourly billing: enrichment entry points and the whole billing job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.tariff import DECIMAL_TARIFF, Tariff
from cellwise.operators import accounts, cdc, drops, enrich, forex, usage
from cellwise.plans import crm as crm_plans
from cellwise.plans import forex as forex_plans
from cellwise.session import run_folder
from cellwise.sources import sinks
from cellwise.sources.drops import read_catalog_table
from cellwise.sources.tables import read_table

# An hourly rate table has one row per hour; ten years of hours stay under this bound.
MAX_BROADCAST_RATE_ROWS = 100_000
BILLING_COLUMNS = ["msisdn", "hour_start", "hour_cost_zar", "hour_voice_seconds", "hour_data_bytes",
                   "running_balance_zar", "account_id", "owner_name", "city", "device_count", "rates"]


def _hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    data = read_table(spark, base_dir, "data_drops")
    voice = read_table(spark, base_dir, "voice_drops")
    return usage.hourly_usage(drops.unify_cdr(data, voice))


def enrich_users(spark: SparkSession, base_dir: str) -> DataFrame:
    dims = crm_plans.crm_dimensions(spark, base_dir)
    return enrich.enrich_users(_hourly(spark, base_dir), dims)


def enrich_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    r = crm_plans.replicas(spark, base_dir)
    dims = cdc.crm_dimensions(r["accounts"], r["addresses"], r["devices"])
    return enrich.enrich_devices(_hourly(spark, base_dir), dims, r["devices"])


def enrich_fx(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "enrich_fx")
    rates = sinks.materialize(spark, forex_plans.fx_hourly_rates(spark, base_dir), f"{out}/fx_hourly_rates")
    return enrich.enrich_fx(_hourly(spark, base_dir), sinks.broadcast_if_small(rates, MAX_BROADCAST_RATE_ROWS))


def run_billing(spark: SparkSession, data_drops: DataFrame, voice_drops: DataFrame, crm_log: DataFrame,
                tick_log: DataFrame, out_dir: str) -> DataFrame:
    """Build the CRM replicas and subscriber dimension, the hourly FX rates, and replace the
    hourly billing table: cost with running balance per subscriber, enriched with account,
    device count and same-hour rates.

    The running balance is computed on the hourly table before any join, so joins can never
    change it. Dimension and rate tables are written first; the rate table (one row per
    hour) is broadcast only after its row count is checked.
    """
    replicas = crm_plans.run_cdc_replication(spark, crm_log, f"{out_dir}/crm")
    dims = sinks.materialize(
        spark, cdc.crm_dimensions(replicas["accounts"], replicas["addresses"], replicas["devices"]),
        f"{out_dir}/crm_dimensions")
    ticks, _ = forex.decode_ticks(tick_log)
    hourly_candles = forex.ohlcv(forex.ticks_to_prices(ticks), 3600)
    rates = sinks.materialize(spark, forex.fx_hourly_rates(hourly_candles), f"{out_dir}/fx_hourly_rates")

    hourly = usage.running_balance(usage.hourly_usage(drops.unify_cdr(data_drops, voice_drops)))
    users = dims.select("msisdn", "account_id", "owner_name", "city", "device_count")
    billed = hourly.join(users, "msisdn", "left")
    billed = enrich.enrich_fx(billed, sinks.broadcast_if_small(rates, MAX_BROADCAST_RATE_ROWS))
    return sinks.materialize(spark, billed.select(*BILLING_COLUMNS), f"{out_dir}/hourly_billing")


def billing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "billing_job")
    return run_billing(
        spark,
        read_table(spark, base_dir, "data_drops"),
        read_table(spark, base_dir, "voice_drops"),
        read_table(spark, base_dir, "crm_log"),
        read_table(spark, base_dir, "tick_log"),
        out,
    )


def account_billing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the daily bill of each account, charged for the usage of a number while it held it."""
    out = run_folder(spark, "account_billing_job")
    cdr = drops.unify_cdr(read_table(spark, base_dir, "data_drops"), read_table(spark, base_dir, "voice_drops"))
    return sinks.materialize(spark, accounts.account_bills(cdr, crm_plans.account_history(spark, base_dir)), f"{out}/account_bills")


def currency_billing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the table of hourly costs in each quoted currency, at the last rate known in the hour."""
    out = run_folder(spark, "currency_billing_job")
    hourly = sinks.materialize(spark, _hourly(spark, base_dir), f"{out}/hourly_usage")
    rates = enrich.known_rates(forex_plans.candles(spark, base_dir, 3600), hourly.select("hour_start").distinct())
    rates = sinks.broadcast_if_small(sinks.materialize(spark, rates, f"{out}/known_rates"), MAX_BROADCAST_RATE_ROWS)
    return sinks.materialize(spark, enrich.in_currencies(hourly, rates), f"{out}/currency_billing")


@dataclass(frozen=True)
class CatalogTables:
    """Catalog names of the dimension tables that billing reads."""
    users: str = "prepared.crm_users"
    devices: str = "prepared.crm_devices"
    rates: str = "prepared.forex_hourly_rates"


def store_dimensions(spark: SparkSession, base_dir: str, out_dir: str, tables: CatalogTables = CatalogTables()) -> None:
    """Store the subscriber dimension, the subscribers' devices and the hourly rates under their catalog names."""
    replicas = crm_plans.replicas(spark, base_dir)
    users = sinks.materialize(spark, cdc.crm_dimensions(replicas["accounts"], replicas["addresses"], replicas["devices"]), f"{out_dir}/dimensions")
    found = {tables.users: users, tables.devices: enrich.subscriber_devices(users, replicas["devices"]),
             tables.rates: forex_plans.fx_hourly_rates(spark, base_dir)}
    for name, table in found.items():
        sinks.store_in_catalog(table, name, f"{out_dir}/{name}")


def run_catalog_billing(spark: SparkSession, data_drops: DataFrame, voice_drops: DataFrame, out_dir: str,
                        tables: CatalogTables = CatalogTables(), tariff: Tariff = DECIMAL_TARIFF) -> DataFrame:
    """Replace the hourly billing table, with dimensions read from the catalog and costs by ``tariff``."""
    hourly = usage.running_balance(usage.hourly_usage(drops.unify_cdr(data_drops, voice_drops), tariff))
    devices = read_catalog_table(spark, tables.devices).groupBy("msisdn").agg(F.count(F.lit(1)).alias("_devices"))
    users = read_catalog_table(spark, tables.users).select("msisdn", "account_id", "owner_name", "city").join(devices, "msisdn", "left")
    users = users.withColumn("device_count", F.coalesce("_devices", F.lit(0))).drop("_devices")
    rates = sinks.broadcast_if_small(read_catalog_table(spark, tables.rates), MAX_BROADCAST_RATE_ROWS)
    billed = enrich.enrich_fx(hourly.join(users, "msisdn", "left"), rates)
    return sinks.materialize(spark, billed.select(*BILLING_COLUMNS), f"{out_dir}/hourly_billing")


def billing_from_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly billing from catalog tables, at 1.5 ZAR per minute and 60 ZAR per gigabyte."""
    out = run_folder(spark, "billing_from_catalog_job")
    store_dimensions(spark, base_dir, out)
    return run_catalog_billing(spark, read_table(spark, base_dir, "data_drops"), read_table(spark, base_dir, "voice_drops"),
                               out, tariff=Tariff(1.5, 60.0, 1e9))
