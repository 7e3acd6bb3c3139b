"""CRM replication: table-level entry points and the replication job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import accounts, cdc
from cellwise.session import run_folder
from cellwise.sources import sinks
from cellwise.sources.tables import read_table


def changes(spark: SparkSession, base_dir: str, dedup: bool = True) -> DataFrame:
    """Decoded changes; ``dedup=False`` keeps redelivered copies, which replicas ignore anyway
    (a copy has the same log position as its original), saving a shuffle of raw messages."""
    return cdc.decode_cdc(read_table(spark, base_dir, "crm_log"), dedup=dedup)[0]


def decode_cdc(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes(spark, base_dir).select("topic", "partition", "offset", "op", "table_name", "shape",
                                           "key_id", "modified_ts", "event_ms")


def cdc_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.replica(changes(spark, base_dir, dedup=False), cdc.ACCOUNTS)


def cdc_accounts_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.replica(changes(spark, base_dir, dedup=False), cdc.ACCOUNTS, deletes="ignore")


def cdc_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.replica(changes(spark, base_dir, dedup=False), cdc.ADDRESSES)


def cdc_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.replica(changes(spark, base_dir, dedup=False), cdc.DEVICES)


def replicas(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return cdc.replicas(changes(spark, base_dir, dedup=False))


def crm_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    r = replicas(spark, base_dir)
    return cdc.crm_dimensions(r["accounts"], r["addresses"], r["devices"])


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.table_counts(replicas(spark, base_dir))


def cdc_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM change messages that are never applied: unparsable values and unknown tables."""
    decoded, unparsable = cdc.decode_cdc(read_table(spark, base_dir, "crm_log"))
    return cdc.quarantine_rows(decoded, unparsable).select("topic", "partition", "offset", "reason")


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.account_history(changes(spark, base_dir, dedup=False))


def device_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return accounts.device_registry(changes(spark, base_dir, dedup=False))


def run_cdc_replication(spark: SparkSession, crm_log: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Decode the change log, route events by ``source.table`` and replace the three replicas.

    Unparsable values and events of tables that are not replicated are written to a
    quarantine table with a reason; tombstones are skipped. Returns the written replicas.
    """
    decoded, unparsable = cdc.decode_cdc(crm_log)
    # Decode the log once; the three replicas and the quarantine read the decoded table.
    decoded = sinks.materialize(spark, decoded, f"{out_dir}/changes")
    sinks.overwrite_parquet(cdc.quarantine_rows(decoded, unparsable), f"{out_dir}/quarantine")
    # The last change per key, delete markers included, is written once; each replica is a
    # filter and projection of it.
    latest = sinks.materialize(spark, cdc.latest_changes(decoded), f"{out_dir}/latest_changes")
    written = {}
    for name, spec in cdc.REPLICAS.items():
        written[name] = sinks.materialize(spark, cdc.replica_from_latest(latest, spec), f"{out_dir}/{name}")
    return written


def cdc_replica_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "cdc_replica_job")
    written = run_cdc_replication(spark, read_table(spark, base_dir, "crm_log"), out)
    return cdc.table_counts(written)
