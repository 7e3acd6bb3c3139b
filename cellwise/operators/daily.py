"""The daily usage table: per subscriber, day and usage type, with priced totals.

``daily_usage`` sums every accepted event of a key. ``daily_usage_latest`` keeps the literal
behaviour of a table where each insert replaces the row, so a key holds only its last event.
Both group by (msisdn, date, usage_type) with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.functions.once import evaluate_once
from cellwise.functions.tariff import BINARY_TARIFF, Tariff
from cellwise.functions.text import (
    integer_text_to_long,
    is_complete_csv,
    kind_of_file,
    time_text_to_timestamp,
    utc_date,
)

DAILY_COLUMNS = ["msisdn", "date", "usage_type", "total_up_bytes", "total_down_bytes",
                 "total_call_seconds", "data_cost", "voice_cost", "last_updated"]


def price_daily(totals: DataFrame, tariff: Tariff = BINARY_TARIFF) -> DataFrame:
    """Add costs (priced once from the integer totals) and the load time."""
    return totals.select(
        "msisdn", "date", "usage_type", "total_up_bytes", "total_down_bytes", "total_call_seconds",
        tariff.data_cost(F.try_add("total_up_bytes", "total_down_bytes")).alias("data_cost"),
        tariff.voice_cost(F.col("total_call_seconds")).alias("voice_cost"),
        F.current_timestamp().alias("last_updated"),
    )


def sum_daily(events: DataFrame) -> DataFrame:
    """Integer totals per (msisdn, date, usage_type) from events with up, down, secs; NULL
    where a total needs more than 64 bits."""
    return events.groupBy("msisdn", "date", "usage_type").agg(
        F.try_sum("up").cast("bigint").alias("total_up_bytes"),
        F.try_sum("down").cast("bigint").alias("total_down_bytes"),
        F.try_sum("secs").cast("bigint").alias("total_call_seconds"),
    )


def daily_usage(events: DataFrame, tariff: Tariff = BINARY_TARIFF) -> DataFrame:
    """Summed usage and cost per subscriber, day and usage type; every event counts."""
    return price_daily(sum_daily(events), tariff)


def daily_usage_latest(events: DataFrame, tariff: Tariff = BINARY_TARIFF) -> DataFrame:
    """Per key, only the last accepted event (greatest received_at, then topic, partition,
    offset) fills the row, as when each write replaces the previous one."""
    order = F.struct("received_at", "topic", "partition", "offset")
    last = events.groupBy("msisdn", "date", "usage_type").agg(
        F.max_by(F.struct("up", "down", "secs"), order).alias("_last"))
    totals = last.select(
        "msisdn", "date", "usage_type",
        F.col("_last.up").alias("total_up_bytes"),
        F.col("_last.down").alias("total_down_bytes"),
        F.col("_last.secs").alias("total_call_seconds"),
    )
    return price_daily(totals, tariff)


def file_usage_events(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """Lines of complete '.csv' files decoded as if each were re-published as a message of
    strings: NULL fields are '', so amounts must be integer text, msisdn non-empty, and the
    time valid time text; a call typed exactly 'video' is keyed 'video_call'."""
    def text(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    data_ts = time_text_to_timestamp(text("event_datetime"))
    data = data_drops.select(
        "file_path", text("msisdn").alias("msisdn"), data_ts.alias("ts"),
        text("data_type").alias("usage_type"),
        integer_text_to_long(text("up_bytes")).alias("up"),
        integer_text_to_long(text("down_bytes")).alias("down"),
        F.lit(0).cast("bigint").alias("secs"),
    ).withColumn("_ok", F.col("up").isNotNull() & F.col("down").isNotNull()
                 & (kind_of_file(F.col("file_path")) == "data"))
    voice_ts = time_text_to_timestamp(text("start_time"))
    call_type = text("call_type")
    voice = voice_drops.select(
        "file_path", text("msisdn").alias("msisdn"), voice_ts.alias("ts"),
        F.when(call_type == "video", F.lit("video_call")).otherwise(call_type).alias("usage_type"),
        F.lit(0).cast("bigint").alias("up"),
        F.lit(0).cast("bigint").alias("down"),
        integer_text_to_long(text("call_duration_sec")).alias("secs"),
    ).withColumn("_ok", F.col("secs").isNotNull() & (kind_of_file(F.col("file_path")) == "voice"))
    # The ingest routes a file by its name; a line whose layout does not match the route it
    # is published on lacks the route's time field and is rejected by the decoder.
    lines = evaluate_once(data.unionByName(voice), ["ts", "up", "down", "secs", "_ok"])
    keep = (is_complete_csv(F.col("file_path")) & (F.col("msisdn") != "")
            & F.col("ts").isNotNull() & F.col("_ok"))
    return lines.filter(keep).select("msisdn", utc_date(F.col("ts")).alias("date"), "usage_type",
                                     "up", "down", "secs")


def reconcile(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Usage of two daily tables side by side, with a status per subscriber, day and type:
    'files_only', 'feed_only', 'equal' or 'differs'. A side without the key has 0."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("msisdn", "date", "usage_type", F.lit(name).alias("side"), F.col("total_call_seconds").alias("seconds"),
                            F.try_add("total_up_bytes", "total_down_bytes").alias("bytes"))

    def of(name: str, column: str):
        return F.coalesce(F.max(F.when(F.col("side") == name, F.col(column))), F.lit(0))

    both = side(files, "file").unionByName(side(feed, "feed")).groupBy("msisdn", "date", "usage_type").agg(
        F.min("side").alias("least"), F.max("side").alias("most"),
        *(of(name, column).alias(f"{name}_{column}") for column in ("bytes", "seconds") for name in ("file", "feed")))
    same = (F.col("file_bytes") == F.col("feed_bytes")) & (F.col("file_seconds") == F.col("feed_seconds"))
    status = F.when(F.col("most") == "feed", "feed_only").when(F.col("least") == "file", "files_only").when(same, "equal").otherwise("differs")
    return both.select("msisdn", "date", "usage_type", status.alias("status"), "file_bytes", "feed_bytes", "file_seconds", "feed_seconds")
