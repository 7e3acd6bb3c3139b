"""Streaming CRM replication: the three replicas kept current across micro-batches and restarts.

The replica state is a streaming aggregate: per (table, primary key), the change with the
greatest (offset, partition), delete markers included, held in Spark's checkpointed state
store. Because the latest position always wins, a redelivered message or a replayed older
delete cannot undo a newer change. Each micro-batch's changed keys are upserted into the
published replicas (deletes remove the row). Only the changed rows are written, once per batch
id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwise.operators import cdc
from cellwise.streaming.cdr import Trigger
from cellwise.streaming.offsets import first_deliveries
from cellwise.streaming.upsert import VersionedTable, evaluated


def replica_table(spark: SparkSession, path: str, spec: cdc.ReplicaSpec) -> VersionedTable:
    return VersionedTable(spark, f"{path}/{spec.table}", [spec.key])


def latest_changes(stream: DataFrame) -> DataFrame:
    """Per (table, key), the latest change of a CRM change stream, as a streaming aggregate."""
    changes, _ = cdc.decode_cdc(stream, dedup=False)
    relevant = changes.filter(F.col("table_name").isin(*cdc.REPLICAS) & F.col("op").isin(*cdc.UPSERT_OPS, cdc.DELETE_OP)
                              & F.col("key_id").isNotNull())
    rows = relevant.select(
        "table_name", "key_id", "op", "partition", "offset",
        F.to_json(F.try_variant_get(F.col("env"), "$.after", "variant")).alias("after_json"),
    )
    return rows.groupBy("table_name", "key_id").agg(
        F.max_by(F.struct("op", "after_json", "offset", "partition"), F.struct("offset", "partition")).alias("last"))


def _replica_rows(batch: DataFrame, spec: cdc.ReplicaSpec) -> DataFrame:
    env = F.try_parse_json(F.col("last.after_json"))
    cols = []
    for name, dtype in spec.columns:
        if name == "modified_ts":
            cols.append(F.timestamp_micros(F.try_variant_get(env, f"$.{name}", "bigint")).alias(name))
        elif name == spec.key:
            cols.append(F.col("key_id").cast(dtype).alias(name))
        else:
            cols.append(F.try_variant_get(env, f"$.{name}", dtype.simpleString()).alias(name))
    return batch.filter(F.col("table_name") == spec.table).select(
        *cols,
        F.col("last.op").alias("cdc_operation"),
        F.current_timestamp().alias("cdc_timestamp"),
        (F.col("last.op") == cdc.DELETE_OP).alias("_deleted"),
    )


def start_cdc_replica(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    tables = {name: replica_table(spark, path, spec) for name, spec in cdc.REPLICAS.items()}

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = evaluated(batch)
        for name, spec in cdc.REPLICAS.items():
            tables[name].upsert(_replica_rows(batch, spec), batch_id, delete_flag="_deleted")
        batch.unpersist()

    writer = (latest_changes(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return trigger.apply(writer).start()


def start_cdc_quarantine(stream: DataFrame, path: str, checkpoint: str,
                         trigger: Trigger = Trigger()) -> StreamingQuery:
    """Append the change messages that are never applied (unparsable values, tables that are
    not replicated) with their reason, once per offset."""
    changes, unparsable = cdc.decode_cdc(stream, dedup=False)
    writer = (first_deliveries(cdc.quarantine_rows(changes, unparsable)).writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return trigger.apply(writer).start()


def read_replica(spark: SparkSession, path: str, spec: cdc.ReplicaSpec) -> DataFrame | None:
    df = replica_table(spark, path, spec).read()
    if df is None:
        return None
    return df.select(*[n for n, _ in spec.columns], "cdc_operation", "cdc_timestamp")
