"""Writers: replace a derived table, append, write message logs and CSV exports.

Derived tables are written to Parquet and read back, which cuts the lineage: later stages
scan compact columnar files instead of recomputing text parsing, and a lost executor only
costs the stage that was running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Headed CSV with doubled quotes, and white space kept as it is.
CSV_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` (all of it)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows as they are; no dedup."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame reading it back."""
    overwrite_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def write_by_window(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the tables ``<path>/window_seconds=<size>``, one for each window size, and read them back as one."""
    overwrite_parquet(df, path, ["window_seconds"])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def store_in_catalog(df: DataFrame, name: str, path: str) -> None:
    """Store ``df`` at ``path`` as the catalog table ``name`` (database.table), replacing an earlier one."""
    spark, database = df.sparkSession, name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{path}.db'")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)


def write_message_log(messages: DataFrame, path: str) -> None:
    """Append messages (topic, key, value, ...) to a file-backed message log, one folder per topic."""
    value = F.col("value")
    if dict(messages.dtypes).get("value") == "string":
        value = F.encode(value, "UTF-8")
    out = messages.withColumn("value", value)
    append_parquet(out, path, ["topic"])


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish messages (topic, key, value) to Kafka; needs the Kafka connector on the classpath."""
    (messages.select("topic", "key", F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def write_csv_by_file(df: DataFrame, path: str, file_column: str, columns: Sequence[str]) -> None:
    """Headed CSV files, one folder per value of ``file_column``.

    A rebalance on the file column lets adaptive execution keep one file per folder where the
    group is small and split a heavy group into several files instead of one huge task.
    """
    (df.select(file_column, *columns)
     .hint("rebalance", file_column)
     .write.mode("overwrite")
     .options(**CSV_FORMAT)
     .partitionBy(file_column)
     .csv(path))


def row_count_bounded(df: DataFrame, max_rows: int) -> int:
    """Number of rows, counting at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Use it on a materialized table so the count is a cheap scan. Above the bound the table is
    joined by the usual shuffle join (and adaptive execution may still broadcast it if its
    runtime size turns out small).
    """
    return F.broadcast(df) if row_count_bounded(df, max_rows) <= max_rows else df
