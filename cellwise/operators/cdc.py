"""CRM replication from a change-data-capture log.

Change events arrive as JSON envelopes (``op``, ``before``, ``after``, ``source``, ``ts_ms``),
either bare or under a ``payload`` field beside a ``schema``. A replica is the last change
per primary key in log order: inserts, updates and snapshot reads replace the row, a delete
removes it. Log order is the offset within the key's partition; ``modified_ts`` is never
compared, since an update may keep it.

The latest change per key is a ``max_by`` aggregate, which Spark combines map-side, so a key
with many changes costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.functions.json import is_object_text, json_type, with_json
from cellwise.functions.once import evaluate_once


@dataclass(frozen=True)
class ReplicaSpec:
    """A replicated table: its name in ``source.table``, primary key and row columns."""
    table: str
    key: str
    columns: tuple[tuple[str, T.DataType], ...]


# The replicated CRM tables and their source columns.
ACCOUNTS = ReplicaSpec("accounts", "account_id", (
    ("account_id", T.LongType()), ("owner_name", T.StringType()), ("email", T.StringType()),
    ("phone_number", T.StringType()), ("modified_ts", T.TimestampType())))
ADDRESSES = ReplicaSpec("addresses", "account_id", (
    ("account_id", T.LongType()), ("street_address", T.StringType()), ("city", T.StringType()),
    ("state", T.StringType()), ("postal_code", T.StringType()), ("country", T.StringType()),
    ("modified_ts", T.TimestampType())))
DEVICES = ReplicaSpec("devices", "device_id", (
    ("device_id", T.LongType()), ("account_id", T.LongType()), ("device_name", T.StringType()),
    ("device_type", T.StringType()), ("device_os", T.StringType()), ("modified_ts", T.TimestampType())))

REPLICAS = {spec.table: spec for spec in (ACCOUNTS, ADDRESSES, DEVICES)}
UPSERT_OPS = ("c", "u", "r")
DELETE_OP = "d"


def _envelope_has(path_prefix: str) -> Column:
    return (F.try_variant_get(F.col("_j"), f"{path_prefix}.op", "variant").isNotNull()
            & F.try_variant_get(F.col("_j"), f"{path_prefix}.source", "variant").isNotNull())


def parse_cdc(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Every distinct (topic, partition, offset) of the log with its envelope parsed.

    ``env`` is the envelope as a VARIANT (NULL when the value is a tombstone, not UTF-8
    JSON, or holds no envelope); ``shape`` is 'bare' or 'wrapped'. Redelivered copies of a
    message are identical, so one copy per offset is kept (``dedup=False`` keeps them all,
    for consumers that are indifferent to copies).
    """
    distinct = log.dropDuplicates(["topic", "partition", "offset"]) if dedup else log
    parsed = with_json(distinct)
    is_obj = is_object_text(F.col("_text"), F.col("_j"))
    bare = is_obj & _envelope_has("$")
    wrapped = is_obj & _envelope_has("$.payload")
    shape = F.when(bare, F.lit("bare")).when(wrapped, F.lit("wrapped"))
    env = F.when(bare, F.col("_j")).when(wrapped, F.try_variant_get(F.col("_j"), "$.payload", "variant"))
    return evaluate_once(parsed.select("topic", "partition", "offset", "timestamp", "value",
                                       shape.alias("shape"), env.alias("env")), ["shape", "env"])


def _row_field(side: str, name: str, dtype: T.DataType) -> Column:
    path = f"$.{side}.{name}"
    if name == "modified_ts":
        return F.timestamp_micros(F.try_variant_get(F.col("env"), path, "bigint"))
    return F.try_variant_get(F.col("env"), path, dtype.simpleString())


def decode_cdc(log: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """(changes, quarantine): one typed change per parsable message, and the rest.

    A change carries op, table_name, shape, the primary key (from 'after', or 'before' for
    deletes), modified_ts and the envelope's ts_ms, plus the envelope itself for applying.
    Tombstones are neither changes nor quarantined; unparsable values are quarantined.
    """
    parsed = parse_cdc(log, dedup)
    table = F.try_variant_get(F.col("env"), "$.source.table", "string")
    has_after = ~F.coalesce(F.is_variant_null(F.try_variant_get(F.col("env"), "$.after", "variant")), F.lit(True))
    side = F.when(has_after, F.lit("after")).otherwise(F.lit("before"))

    def from_side(name: str, dtype: T.DataType) -> Column:
        return F.when(has_after, _row_field("after", name, dtype)).otherwise(_row_field("before", name, dtype))

    key_id = (F.when(table.isin("accounts", "addresses"), from_side("account_id", T.LongType()))
              .when(table == "devices", from_side("device_id", T.LongType())))
    changes = evaluate_once(parsed.filter(F.col("env").isNotNull()).select(
        "topic", "partition", "offset", "timestamp",
        F.try_variant_get(F.col("env"), "$.op", "string").alias("op"),
        table.alias("table_name"),
        "shape",
        key_id.alias("key_id"),
        from_side("modified_ts", T.TimestampType()).alias("modified_ts"),
        F.try_variant_get(F.col("env"), "$.ts_ms", "bigint").alias("event_ms"),
        side.alias("row_side"),
        "env",
    ), ["op", "table_name", "key_id", "modified_ts", "event_ms", "row_side"])
    quarantine = parsed.filter(F.col("value").isNotNull() & F.col("env").isNull()).select(
        "topic", "partition", "offset", "timestamp",
        F.col("value").cast("string").alias("value_text"),
        F.lit("unparsable").alias("reason"),
    )
    return changes, quarantine


def quarantine_rows(changes: DataFrame, unparsable: DataFrame) -> DataFrame:
    """Messages that can never be applied to a replica, with the first reason: 'unparsable' values,
    an 'unknown_table', an 'unknown_op', or a change whose row is missing or has no integer key
    ('missing_key'). The row is 'before' for deletes, else 'after'."""
    table, op = F.col("table_name"), F.col("op")
    side = F.when(op == DELETE_OP, F.lit("before")).otherwise(F.lit("after"))

    def key_type(name: str) -> Column:
        return json_type(F.when(side == "before", F.try_variant_get("env", f"$.before.{name}", "variant"))
                         .otherwise(F.try_variant_get("env", f"$.after.{name}", "variant")))

    keyed = F.when(table == "devices", key_type("device_id")).otherwise(key_type("account_id")) == "BIGINT"
    reason = (F.when(~F.coalesce(table.isin(*REPLICAS), F.lit(False)), "unknown_table")
              .when(~F.coalesce(op.isin(*UPSERT_OPS, DELETE_OP), F.lit(False)), "unknown_op")
              .when(~F.coalesce(keyed, F.lit(False)), "missing_key"))
    rejected = changes.select("topic", "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"),
                              F.lit(None).cast("string").alias("value_text"), reason.alias("reason"))
    return unparsable.unionByName(rejected.where("reason is not null"))


def changes_for(changes: DataFrame, spec: ReplicaSpec, *extra: str) -> DataFrame:
    """Changes of one table in replica shape: key, op, log position, the row's and ``extra`` columns.

    Deletes carry the key from 'before' and NULL columns.
    """
    is_upsert = F.col("op").isin(*UPSERT_OPS)
    cols = [F.when(is_upsert, _row_field("after", name, dtype)).alias(name) for name, dtype in spec.columns]
    return changes.filter((F.col("table_name") == spec.table) & F.col("op").isin(*UPSERT_OPS, DELETE_OP)).select(
        F.col("key_id").alias("_key"), "op", "partition", "offset", *cols, *extra)


def apply_changes(table_changes: DataFrame, spec: ReplicaSpec, deletes: str = "apply") -> DataFrame:
    """Current rows: per key, the last change in (offset, partition) order.

    ``deletes='apply'`` removes a key whose last change is a delete; ``deletes='ignore'``
    skips deletes entirely, so a deleted key keeps the row of its last upsert.
    """
    source = table_changes if deletes == "apply" else table_changes.filter(F.col("op") != DELETE_OP)
    names = [name for name, _ in spec.columns]
    last = source.groupBy("_key").agg(
        F.max_by(F.struct("op", *names), F.struct("offset", "partition")).alias("_last"))
    current = last.filter(F.col("_last.op") != DELETE_OP)
    return current.select(
        *[F.col(f"_last.{n}").alias(n) for n in names],
        F.col("_last.op").alias("cdc_operation"),
        F.current_timestamp().alias("cdc_timestamp"),
    )


def replica(changes: DataFrame, spec: ReplicaSpec, deletes: str = "apply") -> DataFrame:
    """The current replica of one table from decoded changes."""
    return apply_changes(changes_for(changes, spec), spec, deletes)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per (table, key) of every replicated table, its last change in (offset, partition)
    order: op and the 'after' row as a VARIANT. One aggregation serves all replicas; the
    result passes a generator, so per-table filters above cannot be pushed into (and so
    repeat) the parse and aggregation below."""
    relevant = changes.filter(F.col("table_name").isin(*REPLICAS) & F.col("op").isin(*UPSERT_OPS, DELETE_OP))
    last = relevant.groupBy("table_name", "key_id").agg(F.max_by(
        F.struct("op", F.try_variant_get(F.col("env"), "$.after", "variant").alias("after")),
        F.struct("offset", "partition")).alias("_last"))
    flat = last.select("table_name", "key_id", F.col("_last.op").alias("op"), F.col("_last.after").alias("after"))
    return evaluate_once(flat, ["table_name", "key_id", "op", "after"])


def replica_from_latest(latest: DataFrame, spec: ReplicaSpec) -> DataFrame:
    """One table's current rows from :func:`latest_changes`: keys whose last change is not a delete."""
    cols = []
    for name, dtype in spec.columns:
        if name == "modified_ts":
            cols.append(F.timestamp_micros(F.try_variant_get(F.col("after"), "$.modified_ts", "bigint")).alias(name))
        else:
            cols.append(F.try_variant_get(F.col("after"), f"$.{name}", dtype.simpleString()).alias(name))
    current = latest.filter((F.col("table_name") == spec.table) & (F.col("op") != DELETE_OP))
    return current.select(*cols, F.col("op").alias("cdc_operation"), F.current_timestamp().alias("cdc_timestamp"))


def replicas(changes: DataFrame) -> dict[str, DataFrame]:
    """All current replicas from one pass over the changes."""
    latest = latest_changes(changes)
    return {name: replica_from_latest(latest, spec) for name, spec in REPLICAS.items()}


def crm_dimensions(accounts: DataFrame, addresses: DataFrame, devices: DataFrame) -> DataFrame:
    """Subscriber dimension keyed by msisdn (the account's phone number as written).

    When several current accounts share a number the greatest modified_ts wins, ties to the
    greater account_id. Address fields come from the winner's current address; device_count
    counts current devices of the winning account (0 if none).
    """
    winners = accounts.filter(F.col("phone_number").isNotNull()).groupBy("phone_number").agg(
        F.max_by(F.struct("account_id", "owner_name", "email"),
                 F.struct("modified_ts", "account_id")).alias("_w"))
    winners = winners.select(F.col("phone_number").alias("msisdn"), "_w.*")
    device_counts = devices.groupBy("account_id").agg(F.count(F.lit(1)).alias("device_count"))
    addr = addresses.select("account_id", "city", "state", "postal_code")
    dim = winners.join(addr, "account_id", "left").join(device_counts, "account_id", "left")
    return dim.select("msisdn", "account_id", "owner_name", "email", "city", "state", "postal_code",
                      F.coalesce(F.col("device_count"), F.lit(0)).cast("bigint").alias("device_count"))


def table_counts(replicas: dict[str, DataFrame]) -> DataFrame:
    """Row count of each replicated table, in name order; an empty replica counts 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in sorted(replicas.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")
