"""Streaming FX tick archive: every valid quote once, append-only, partitioned by tick date.

Each offset's first delivery is kept, however late it comes (``offsets.first_deliveries``). Valid and
rejected quotes go to one Parquet table through the exactly-once file sink, partitioned by
outcome and tick date; the archive is its valid part, the quarantine its rejected part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwise.functions.text import utc_date
from cellwise.operators.forex import classify_ticks
from cellwise.streaming.cdr import Trigger
from cellwise.streaming.offsets import first_deliveries

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "ts", "pair_name", "bid_price", "ask_price", "spread",
                   "loaded_at"]


def start_tick_archive(stream: DataFrame, table_path: str, checkpoint: str,
                       trigger: Trigger = Trigger()) -> StreamingQuery:
    classified = classify_ticks(first_deliveries(stream)).select(
        "topic", "partition", "offset", "ts", "pair_name", "bid_price", "ask_price", "spread", "reason",
        F.col("value").cast("string").alias("value_text"),
        F.current_timestamp().alias("loaded_at"),
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
        utc_date(F.col("ts")).alias("tick_date"),
    )
    writer = (classified.writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).partitionBy("outcome", "tick_date").outputMode("append"))
    return trigger.apply(writer).start()


def read_tick_archive(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).filter(F.col("outcome") == "valid").select(*ARCHIVE_COLUMNS)


def read_tick_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).filter(F.col("outcome") == "rejected").select(
        "topic", "partition", "offset", "value_text", "reason")
