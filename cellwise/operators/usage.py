"""Windowed CDR summaries, hourly priced usage and the running balance.

All aggregations group by subscriber and a time bucket, so Spark combines partial aggregates
map-side before the shuffle: a subscriber holding a large share of the events costs one
partial row per task and bucket, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.tariff import DECIMAL_TARIFF, Tariff
from cellwise.functions.text import floor_to_seconds

SUMMARY_MEASURES = ["voice_count", "voice_seconds", "data_bytes", "total_records"]

# Window sizes of the CDR summary tables, in seconds.
SUMMARY_WINDOWS = (900, 1800, 3600)


def cdr_summary(cdr: DataFrame, window_seconds: int = 900) -> DataFrame:
    """Per subscriber and epoch-aligned tumbling window: voice count, voice seconds, data
    bytes and record count. Type matching is exact; NULL amounts count as 0; rows of other
    types count only in ``total_records``. Empty windows are not emitted."""
    is_voice = F.col("cdr_type") == "voice"
    is_data = F.col("cdr_type") == "data"
    return (
        cdr.select(
            floor_to_seconds(F.col("event_ts"), window_seconds).alias("window_start"),
            "msisdn",
            F.when(is_voice, 1).otherwise(0).alias("v"),
            F.when(is_voice, F.coalesce(F.col("duration_sec").cast("bigint"), F.lit(0))).otherwise(0).alias("s"),
            F.when(is_data, F.coalesce(F.col("bytes").cast("bigint"), F.lit(0))).otherwise(0).alias("b"),
        )
        .groupBy("window_start", "msisdn")
        .agg(
            F.sum("v").cast("bigint").alias("voice_count"),
            F.try_sum("s").cast("bigint").alias("voice_seconds"),
            F.try_sum("b").cast("bigint").alias("data_bytes"),
            F.count(F.lit(1)).alias("total_records"),
        )
    )


def rollup_summary(summary: DataFrame, window_seconds: int) -> DataFrame:
    """Re-sum a finer summary into coarser windows (the finer size must divide the coarser)."""
    return (
        summary.withColumn("window_start", floor_to_seconds(F.col("window_start"), window_seconds))
        .groupBy("window_start", "msisdn")
        .agg(*[F.try_sum(m).cast("bigint").alias(m) for m in SUMMARY_MEASURES])
    )


def cdr_summary_multi(cdr: DataFrame, window_sizes: Sequence[int] = SUMMARY_WINDOWS) -> DataFrame:
    """cdr_summary at several window sizes in one table tagged with ``window_seconds``.

    The finest grain is aggregated from the events once; every coarser size whose width it
    divides is re-summed from that small result instead of re-reading the events.
    """
    sizes = sorted(set(int(w) for w in window_sizes))
    finest = cdr_summary(cdr, sizes[0])
    parts = []
    for w in sizes:
        if w == sizes[0]:
            part = finest
        elif w % sizes[0] == 0:
            part = rollup_summary(finest, w)
        else:
            part = cdr_summary(cdr, w)
        parts.append(part.select(F.lit(w).alias("window_seconds"), "window_start", "msisdn", *SUMMARY_MEASURES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rate_usage_decimal(cdr: DataFrame, tariff: Tariff = DECIMAL_TARIFF) -> DataFrame:
    """Price each unified CDR row with the billing tariff; NULL amounts and other types cost 0."""
    cost = (F.when(F.col("cdr_type") == "voice", tariff.voice_cost(F.coalesce(F.col("duration_sec"), F.lit(0))))
            .when(F.col("cdr_type") == "data", tariff.data_cost(F.coalesce(F.col("bytes"), F.lit(0))))
            .otherwise(F.lit(0.0)))
    return cdr.select("event_ts", "msisdn", "cdr_type", cost.alias("cost_zar"))


def hourly_usage(cdr: DataFrame, tariff: Tariff = DECIMAL_TARIFF) -> DataFrame:
    """Cost, voice seconds and data bytes per subscriber and clock hour.

    Seconds and bytes are sums of the kind's amounts with NULLs skipped, so an hour of only
    calls with unknown durations has NULL seconds; the cost treats NULL totals as 0 and is
    priced once from the integer totals.
    """
    is_voice = F.col("cdr_type") == "voice"
    is_data = F.col("cdr_type") == "data"
    hourly = (
        cdr.select(
            "msisdn",
            floor_to_seconds(F.col("event_ts"), 3600).alias("hour_start"),
            F.when(is_voice, F.col("duration_sec")).otherwise(F.lit(0)).cast("bigint").alias("s"),
            F.when(is_data, F.col("bytes")).otherwise(F.lit(0)).cast("bigint").alias("b"),
        )
        .groupBy("msisdn", "hour_start")
        .agg(F.try_sum("s").alias("hour_voice_seconds"), F.try_sum("b").alias("hour_data_bytes"))
    )
    cost = (tariff.voice_cost(F.coalesce(F.col("hour_voice_seconds"), F.lit(0)))
            + tariff.data_cost(F.coalesce(F.col("hour_data_bytes"), F.lit(0))))
    return hourly.select("msisdn", "hour_start", cost.alias("hour_cost_zar"),
                         "hour_voice_seconds", "hour_data_bytes")


def running_balance(hourly: DataFrame) -> DataFrame:
    """Cumulative spend per subscriber over their hours; no opening balance, no reset.

    Computed in two levels so no task holds a subscriber's whole history: a running sum
    inside each (subscriber, day), plus the spend of all earlier days from a window over one
    row per subscriber-day, joined back on the same keys.
    """
    day = floor_to_seconds(F.col("hour_start"), 86400)
    in_day = (Window.partitionBy("msisdn", "_day").orderBy("hour_start")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = hourly.withColumn("_day", day).withColumn("_in_day", F.sum("hour_cost_zar").over(in_day))
    days = hours.groupBy("msisdn", "_day").agg(F.sum("hour_cost_zar").alias("_day_total"))
    earlier = Window.partitionBy("msisdn").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("msisdn").alias("_d_msisdn"), F.col("_day").alias("_d_day"),
                       F.coalesce(F.sum("_day_total").over(earlier), F.lit(0.0)).alias("_before"))
    # Null-safe keys add no inferred filters, so both sides share one shuffle of the hours.
    joined = hours.join(days, F.col("msisdn").eqNullSafe(F.col("_d_msisdn"))
                        & F.col("_day").eqNullSafe(F.col("_d_day")), "inner")
    balance = F.col("_before") + F.col("_in_day")
    return joined.select(*hourly.columns, balance.alias("running_balance_zar"))
