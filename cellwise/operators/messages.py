"""CDR messages from a broker log: routing, offset dedup, decoding, rejection and pricing.

One pass classifies every receipt of the log: whether it repeats an already received offset,
which route its topic takes, and whether its JSON decodes into a data or call record. The
public operators are projections of that classification, so decoded rows, rejected rows
and counters always add up to the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.json import (
    integer_text,
    field_of,
    is_object_text,
    json_type,
    scalar_text,
    with_json,
)
from cellwise.functions.once import evaluate_once
from cellwise.functions.tariff import BINARY_TARIFF, Tariff
from cellwise.functions.text import floor_to_seconds, integer_text_to_long, time_text_to_timestamp, utc_date

# Topics of the data route: the network feed and the re-published file lines.
DATA_TOPICS = ("cdr_data", "cdr-data")
# Topics of the call route.
VOICE_TOPICS = ("cdr_voice", "cdr-voice")
CDR_TOPICS = DATA_TOPICS + VOICE_TOPICS

# Receive-time slice of the two-level offset dedup: the most one task holds of a partition.
DEDUP_SLICE_SECONDS = 900


def route_of(topic: Column, data_topics: Sequence[str] = DATA_TOPICS,
             voice_topics: Sequence[str] = VOICE_TOPICS) -> Column:
    """'data', 'voice' or NULL (rejected) by exact topic name."""
    return (F.when(topic.isin(*data_topics), F.lit("data"))
            .when(topic.isin(*voice_topics), F.lit("voice")))


def route_messages(log: DataFrame) -> DataFrame:
    """Every receipt with its route; other topics get a NULL route."""
    return log.select("topic", "partition", "offset", "received_at",
                      route_of(F.col("topic")).alias("route"))


def with_offset_dedup(log: DataFrame, order_col: str = "received_at",
                      slice_seconds: int = DEDUP_SLICE_SECONDS,
                      receipts: DataFrame | None = None) -> DataFrame:
    """Add ``is_duplicate``: the offset is at or below an offset received earlier on its
    (topic, partition).

    The running maximum is computed in two levels so that no task holds a whole partition's
    history: within each (topic, partition, slice of receive time) a window gives the maximum
    of the earlier receipts of that slice, and a window over one row per (topic, partition,
    slice) gives the maximum of all earlier slices.

    ``receipts`` (topic, partition, offset and the order column of the same receipts) feeds
    the per-slice maxima from a narrow scan when ``log`` carries wide decoded rows; without
    it they are taken from the windowed rows themselves, so both sides share one shuffle.
    """
    keys = ["topic", "partition"]
    sliced = log.withColumn("_slice", floor_to_seconds(F.col(order_col), slice_seconds))
    in_slice = (Window.partitionBy(*keys, "_slice").orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    sliced = sliced.withColumn("_prev_in_slice", F.max("offset").over(in_slice))
    if receipts is None:
        per_slice = sliced.groupBy(*keys, "_slice").agg(
            F.max(F.greatest("offset", "_prev_in_slice")).alias("_slice_max"))
    else:
        per_slice = (receipts.withColumn("_slice", floor_to_seconds(F.col(order_col), slice_seconds))
                     .groupBy(*keys, "_slice").agg(F.max("offset").alias("_slice_max")))
    across = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(*[F.col(k).alias(f"_p_{k}") for k in [*keys, "_slice"]],
                                 F.max("_slice_max").over(across).alias("_prev_slices"))
    # Null-safe keys add no inferred filters, so a side derived from the other keeps the
    # same subtree and its shuffle is reused.
    cond = F.lit(True)
    for k in [*keys, "_slice"]:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_p_{k}"))
    joined = sliced.join(per_slice, cond, "inner").drop(*[f"_p_{k}" for k in [*keys, "_slice"]])
    prev_max = F.greatest(F.col("_prev_in_slice"), F.col("_prev_slices"))
    return joined.withColumn("is_duplicate", F.coalesce(F.col("offset") <= prev_max, F.lit(False))).drop(
        "_slice", "_prev_in_slice", "_prev_slices")


def dedup_offsets(log: DataFrame) -> DataFrame:
    """Receipts kept by offset dedup: each offset above every offset received before it."""
    return (with_offset_dedup(log).filter(~F.col("is_duplicate"))
            .select("topic", "partition", "offset", "received_at"))


def classify_cdr_messages(log: DataFrame, data_topics: Sequence[str] = DATA_TOPICS,
                          voice_topics: Sequence[str] = VOICE_TOPICS,
                          dedup: bool = True) -> DataFrame:
    """Every receipt with its route, decoded fields and the first reason it is rejected.

    Reasons in order: 'duplicate', 'unknown_topic', 'bad_json', 'bad_number',
    'missing_field', 'bad_time', 'bad_type'. ``reason`` is NULL for accepted messages.
    Defaults apply only to absent keys: data_type 'unknown', call_type 'voice', amounts 0.

    Decoding is row-local, so it runs before the offset dedup: the dedup then shuffles the
    narrow decoded rows rather than the raw message bytes, and its per-slice maxima come
    from a narrow scan of the log's keys.
    """
    if dedup:
        decoded = _decode_cdr_messages(log.withColumn("is_duplicate", F.lit(False)), data_topics, voice_topics)
        receipts = log.select("topic", "partition", "offset", "received_at")
        flagged = with_offset_dedup(decoded.drop("is_duplicate"), receipts=receipts)
        flagged = flagged.withColumn(
            "reason", F.when(F.col("is_duplicate"), F.lit("duplicate")).otherwise(F.col("reason")))
        return flagged.select(*decoded.columns)
    if "is_duplicate" in log.columns:
        return _decode_cdr_messages(log, data_topics, voice_topics)  # flagged upstream, e.g. by stream state
    return _decode_cdr_messages(log.withColumn("is_duplicate", F.lit(False)), data_topics, voice_topics)


def _decode_cdr_messages(df: DataFrame, data_topics: Sequence[str], voice_topics: Sequence[str]) -> DataFrame:
    is_data = F.col("route") == "data"

    def pick(data_path: str, voice_path: str) -> Column:
        return F.when(is_data, field_of("_j", data_path)).otherwise(field_of("_j", voice_path))

    # Each JSON value is parsed once, and each field is looked up once into its own column;
    # the rules below only read those columns.
    keys = ["topic", "partition", "offset", "received_at", "route", "is_duplicate"]
    parsed = with_json(df.withColumn("route", route_of(F.col("topic"), data_topics, voice_topics)))
    fields = parsed.select(
        *keys,
        is_object_text(F.col("_text"), F.col("_j")).alias("_obj"),
        field_of("_j", "$.msisdn").alias("_msisdn"),
        pick("$.event_datetime", "$.start_time").alias("_time"),
        pick("$.data_type", "$.call_type").alias("_type"),
        pick("$.up_bytes", "$.call_duration_sec").alias("_amount1"),
        F.when(is_data, field_of("_j", "$.down_bytes")).alias("_amount2"),
        field_of("_j", "$.tower_id").alias("_tower"),
    )
    typed = fields.select(
        *keys, "_obj",
        json_type(F.col("_msisdn")).alias("_msisdn_type"), scalar_text(F.col("_msisdn")).alias("msisdn"),
        F.col("_time").isNotNull().alias("_time_present"),
        json_type(F.col("_time")).alias("_time_type"), scalar_text(F.col("_time")).alias("_time_text"),
        F.col("_type").isNotNull().alias("_type_present"),
        json_type(F.col("_type")).alias("_type_type"), scalar_text(F.col("_type")).alias("_type_text"),
        F.col("_amount1").isNotNull().alias("_a1_present"), integer_text(F.col("_amount1")).alias("_a1_text"),
        F.col("_amount2").isNotNull().alias("_a2_present"), integer_text(F.col("_amount2")).alias("_a2_text"),
        scalar_text(F.col("_tower")).alias("tower_id"),
    )
    a1 = integer_text_to_long(F.col("_a1_text"))
    a2 = integer_text_to_long(F.col("_a2_text"))
    checked = typed.select(
        *keys, "_obj", "msisdn", "tower_id", "_time_present", "_time_text", "_type_present", "_type_type",
        "_type_text", "_a1_present", "_a2_present",
        (F.col("_msisdn_type") == "STRING").alias("_msisdn_is_text"),
        F.when(F.col("_time_type") == "STRING", time_text_to_timestamp(F.col("_time_text"))).alias("event_ts"),
        F.when(F.col("_a1_present"), a1).otherwise(F.lit(0).cast("bigint")).alias("_a1"),
        F.when(F.col("_a2_present"), a2).otherwise(F.lit(0).cast("bigint")).alias("_a2"),
    )
    bad_number = (F.col("_a1_present") & F.col("_a1").isNull()) | (
        is_data & F.col("_a2_present") & F.col("_a2").isNull())
    missing = (~F.coalesce(F.col("_msisdn_is_text"), F.lit(False))
               | (F.coalesce(F.col("msisdn"), F.lit("")) == "")
               | ~F.col("_time_present") | (F.coalesce(F.col("_time_text"), F.lit("")) == ""))
    reason = (
        F.when(F.col("is_duplicate"), F.lit("duplicate"))
        .when(F.col("route").isNull(), F.lit("unknown_topic"))
        .when(~F.col("_obj"), F.lit("bad_json"))
        .when(bad_number, F.lit("bad_number"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("event_ts").isNull(), F.lit("bad_time"))
        .when(F.col("_type_present") & ~F.coalesce(F.col("_type_type") == "STRING", F.lit(False)), F.lit("bad_type"))
    )
    type_text = F.when(F.col("_type_present"), F.col("_type_text")).otherwise(
        F.when(is_data, F.lit("unknown")).otherwise(F.lit("voice")))
    return evaluate_once(checked.select(
        *keys,
        reason.alias("reason"),
        "msisdn",
        "event_ts",
        type_text.alias("type_text"),
        F.when(is_data, F.col("_a1")).alias("up_bytes"),
        F.when(is_data, F.col("_a2")).alias("down_bytes"),
        F.when(~is_data, F.col("_a1")).alias("call_duration_sec"),
        "tower_id",
    ), ["reason", "msisdn", "event_ts", "type_text", "up_bytes", "down_bytes", "call_duration_sec", "tower_id"])


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def decode_cdr_data(classified: DataFrame) -> DataFrame:
    """Accepted data-session messages as typed rows; the date is the one written."""
    return accepted(classified).filter(F.col("route") == "data").select(
        "topic", "partition", "offset", "msisdn", "event_ts",
        utc_date(F.col("event_ts")).alias("event_date"),
        F.col("type_text").alias("data_type"), "up_bytes", "down_bytes", "tower_id",
    )


def decode_cdr_voice(classified: DataFrame) -> DataFrame:
    """Accepted call messages as typed rows; the whole call belongs to its start date."""
    return accepted(classified).filter(F.col("route") == "voice").select(
        "topic", "partition", "offset", "msisdn",
        F.col("event_ts").alias("start_ts"),
        utc_date(F.col("event_ts")).alias("start_date"),
        F.col("type_text").alias("call_type"), "call_duration_sec", "tower_id",
    )


def reject_invalid(classified: DataFrame) -> DataFrame:
    """Every receipt that does not reach the usage tables, with its first failing reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "received_at", "reason")


def ingest_stats(classified: DataFrame) -> DataFrame:
    """One row of counters for a pass over the log; the counts add up to ``messages``."""
    r = F.col("reason")
    return classified.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(r == "duplicate").alias("duplicates"),
        F.count_if(r.isNull() & (F.col("route") == "data")).alias("data_records"),
        F.count_if(r.isNull() & (F.col("route") == "voice")).alias("voice_records"),
    ).select(
        "messages", "duplicates", "data_records", "voice_records",
        (F.col("data_records") + F.col("voice_records")).alias("writes"),
        (F.col("messages") - F.col("duplicates") - F.col("data_records") - F.col("voice_records")).alias("failures"),
    )


def rate_usage_binary(classified: DataFrame, tariff: Tariff = BINARY_TARIFF) -> DataFrame:
    """Cost of each accepted message, unrounded: data per 2^30 bytes, calls per minute."""
    is_data = F.col("route") == "data"
    cost = F.when(is_data, tariff.data_cost(F.try_add("up_bytes", "down_bytes"))).otherwise(
        tariff.voice_cost(F.col("call_duration_sec")))
    return accepted(classified).select("topic", "partition", "offset",
                                       F.col("route").alias("kind"), cost.alias("cost_zar"))


def usage_events(classified: DataFrame, rename_video_calls: bool = True) -> DataFrame:
    """Accepted messages as daily-usage events: (msisdn, date, usage_type) and amounts.

    With ``rename_video_calls`` a call typed exactly 'video' is keyed 'video_call', apart
    from video data sessions.
    """
    is_data = F.col("route") == "data"
    usage_type = F.col("type_text")
    if rename_video_calls:
        usage_type = F.when(~is_data & (usage_type == "video"), F.lit("video_call")).otherwise(usage_type)
    return accepted(classified).select(
        "topic", "partition", "offset", "received_at", "msisdn",
        utc_date(F.col("event_ts")).alias("date"),
        usage_type.alias("usage_type"),
        F.when(is_data, F.col("up_bytes")).otherwise(F.lit(0)).cast("bigint").alias("up"),
        F.when(is_data, F.col("down_bytes")).otherwise(F.lit(0)).cast("bigint").alias("down"),
        F.when(~is_data, F.col("call_duration_sec")).otherwise(F.lit(0)).cast("bigint").alias("secs"),
    )
