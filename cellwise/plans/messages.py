"""CDR message log and usage lookups: table-level entry points taking ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.json import utf8_text
from cellwise.operators import daily as daily_ops
from cellwise.operators import lookup, messages
from cellwise.session import run_folder
from cellwise.sources import sinks
from cellwise.sources.tables import read_table

LOG_COLUMNS = ["topic", "partition", "offset", "value", "received_at"]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cdr_log", LOG_COLUMNS)


def classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.classify_cdr_messages(_log(spark, base_dir))


def scan_topics(spark: SparkSession, base_dir: str, topics=messages.CDR_TOPICS) -> DataFrame:
    """Each message of the named topics once, from the earliest offset, key and value as text."""
    log = read_table(spark, base_dir, "cdr_log", ["topic", "partition", "offset", "key", "value", "timestamp"])
    return (log.filter(F.col("topic").isin(*topics))
            .dropDuplicates(["topic", "partition", "offset"])
            .select("topic", "partition", "offset", utf8_text(F.col("key")).alias("key"),
                    utf8_text(F.col("value")).alias("value"), "timestamp"))


def route_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.route_messages(read_table(spark, base_dir, "cdr_log", ["topic", "partition", "offset", "received_at"]))


def dedup_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.dedup_offsets(read_table(spark, base_dir, "cdr_log", ["topic", "partition", "offset", "received_at"]))


def decode_cdr_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.decode_cdr_data(classified(spark, base_dir))


def decode_cdr_voice(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.decode_cdr_voice(classified(spark, base_dir))


def reject_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the quarantine table of message receipts."""
    out = run_folder(spark, "reject_invalid")
    return sinks.materialize(spark, messages.reject_invalid(classified(spark, base_dir)), f"{out}/quarantine")


def ingest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.ingest_stats(classified(spark, base_dir))


def rate_usage_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.rate_usage_binary(classified(spark, base_dir))


def daily_usage_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.daily_usage(messages.usage_events(classified(spark, base_dir)))


def daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_usage_table(spark, base_dir)


def usage_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily usage from dropped files against that of the network feed, leaving out re-published file lines."""
    files = daily_ops.daily_usage(daily_ops.file_usage_events(
        read_table(spark, base_dir, "data_drops"), read_table(spark, base_dir, "voice_drops")))
    feed = _log(spark, base_dir).where(F.col("topic").isin("cdr_data", "cdr_voice"))
    return daily_ops.reconcile(files, daily_ops.daily_usage(messages.usage_events(messages.classify_cdr_messages(feed))))


def daily_usage_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    events = messages.usage_events(classified(spark, base_dir), rename_video_calls=False)
    return daily_ops.daily_usage_latest(events)


def categorize_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.categorize_usage(daily_usage_table(spark, base_dir))


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    v = lookup.validate_requests(read_table(spark, base_dir, "usage_requests"))
    return v.select("request_id", "status", "start_date", "end_date")


def usage_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    v = lookup.validate_requests(read_table(spark, base_dir, "usage_requests"))
    return lookup.usage_lookup(v, daily_usage_table(spark, base_dir))


def request_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage requests that fail validation, with their status, reported apart from the answers."""
    return lookup.rejected_requests(lookup.validate_requests(read_table(spark, base_dir, "usage_requests")))


def usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    v = lookup.validate_requests(read_table(spark, base_dir, "usage_requests"))
    return lookup.usage_report(v, daily_usage_table(spark, base_dir))
