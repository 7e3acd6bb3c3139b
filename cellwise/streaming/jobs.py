"""Whole streaming jobs: a message log in, current tables out.

``source`` is a folder in which Parquet files with a broker log's columns land, or
``kafka://host:port[,host:port]/topic[,topic]``. Tables and checkpoints lie under ``out``. A job
takes what is there and ends or, with ``every`` (such as '1 minute'), goes on until it is stopped.
Started again, it goes on where it was.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellwise.operators import cdc
from cellwise.sources.tables import CDR_LOG, MESSAGE_LOG
from cellwise.streaming import cdc as cdc_stream
from cellwise.streaming import cdr as cdr_stream
from cellwise.streaming import ticks as tick_stream
from cellwise.streaming.cdr import Trigger
from cellwise.streaming.sources import file_log_stream, kafka_log_stream

#: What one micro-batch takes at most, so that a backlog is worked off in parts.
FILES_PER_BATCH, OFFSETS_PER_BATCH = 1000, 50_000_000


def log_stream(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    kafka = re.fullmatch(r"kafka://([^/]+)/([^/]+)", source)
    if kafka:
        return kafka_log_stream(spark, kafka[1], kafka[2].split(","), OFFSETS_PER_BATCH)
    return file_log_stream(spark, source, schema, FILES_PER_BATCH)


def _finish(*queries: StreamingQuery) -> None:
    """Wait for all queries; if one fails, stop the others and raise its error."""
    try:
        for query in queries:
            while not query.awaitTermination(5):
                for other in queries:
                    if other.exception():
                        raise other.exception()
    finally:
        for query in queries:
            query.stop()


def run_cdr_streams(spark: SparkSession, source: str, out: str, every: str | None = None) -> DataFrame:
    """Receipts of all CDR messages and, from them, daily usage, the 15-minute summary and ingest counters.

    Returns the daily usage."""
    receipts = f"{out}/receipts"

    def intake(trigger: Trigger) -> StreamingQuery:
        return cdr_stream.start_intake(log_stream(spark, source, CDR_LOG), receipts, f"{out}/checkpoints/intake", trigger)

    # The other queries read the table of receipts, which the first run of the intake makes.
    _finish(intake(Trigger()))
    trigger = Trigger(processing_time=every)
    _finish(*([intake(trigger)] if every else []),
            cdr_stream.start_daily_usage(spark, receipts, f"{out}/daily_usage", f"{out}/checkpoints/daily_usage",
                                         trigger, max_files=FILES_PER_BATCH),
            cdr_stream.start_cdr_summary(spark, receipts, f"{out}/cdr_summary", f"{out}/checkpoints/cdr_summary", trigger=trigger),
            cdr_stream.start_ingest_counters(spark, receipts, f"{out}/ingest_stats", f"{out}/checkpoints/ingest_stats",
                                             trigger, FILES_PER_BATCH))
    return cdr_stream.read_daily_usage(spark, f"{out}/daily_usage")


def run_tick_stream(spark: SparkSession, source: str, out: str, every: str | None = None) -> DataFrame:
    """The archive of valid FX quotes, beside the rejected ones."""
    _finish(tick_stream.start_tick_archive(log_stream(spark, source, MESSAGE_LOG), f"{out}/ticks", f"{out}/checkpoints/ticks",
                                           Trigger(processing_time=every)))
    return tick_stream.read_tick_archive(spark, f"{out}/ticks")


def run_crm_streams(spark: SparkSession, source: str, out: str, every: str | None = None) -> DataFrame:
    """Current accounts, addresses and devices, and the changes that can't be applied. Returns the accounts."""
    trigger = Trigger(processing_time=every)
    _finish(cdc_stream.start_cdc_replica(spark, log_stream(spark, source, MESSAGE_LOG), f"{out}/replicas",
                                         f"{out}/checkpoints/replicas", trigger),
            cdc_stream.start_cdc_quarantine(log_stream(spark, source, MESSAGE_LOG), f"{out}/quarantine",
                                            f"{out}/checkpoints/quarantine", trigger))
    return cdc_stream.read_replica(spark, f"{out}/replicas", cdc.REPLICAS["accounts"])


STREAMS: dict[str, Callable[..., DataFrame]] = {
    "stream-cdr": run_cdr_streams,
    "stream-ticks": run_tick_stream,
    "stream-crm": run_crm_streams,
}
