"""What towers carry: hourly load with the most calls at once, and subscribers' moves between towers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.text import floor_to_seconds, utc_date
from cellwise.operators.ordered import in_pieces, with_previous

HOUR = 3600
#: Calls longer than this (some 300 years) end here, so that no end is beyond what a timestamp holds.
LONGEST_CALL = 10**10


def peak_calls(cdr: DataFrame, hours: DataFrame, slice_seconds: int = 300) -> DataFrame:
    """(tower_id, hour_start, peak_calls) for each row of ``hours`` (tower_id, hour_start).

    Each call adds one at its start and takes one off at its end. These steps are summed within slices
    of time first. One row per tower and slice then carries the calls in progress on to later slices,
    so a busy tower isn't one task's work. ``slice_seconds`` divides an hour.
    """
    calls = cdr.where("cdr_type = 'voice' and tower_id is not null and duration_sec > 0")
    start = F.unix_micros("event_ts")
    end = start + F.least("duration_sec", F.lit(LONGEST_CALL)) * 1_000_000
    steps = calls.select("tower_id", F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))).alias("s"))
    steps = steps.select("tower_id", "s.*").unionByName(
        hours.select("tower_id", F.unix_micros("hour_start").alias("at"), F.lit(0).alias("step")))
    # A call that ends as a slice starts is not in progress there: its end belongs to the slice before.
    inside = F.when(F.col("step") < 0, F.col("at") - 1).otherwise(F.col("at"))
    width = F.lit(slice_seconds * 1_000_000)
    steps = (steps.withColumn("slice", inside - F.pmod(inside, width))
             .groupBy("tower_id", "slice", "at", F.signum("step").alias("kind")).agg(F.sum("step").alias("step")))
    so_far = Window.partitionBy("tower_id", "slice").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    slices = (steps.withColumn("running", F.sum("step").over(so_far)).groupBy("tower_id", "slice")
              .agg(F.greatest(F.max("running"), F.lit(0)).alias("most"), F.sum("step").alias("net")))
    carried = F.coalesce(F.sum("net").over(Window.partitionBy("tower_id").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    return (slices.withColumn("most", F.col("most") + carried)
            .groupBy("tower_id", floor_to_seconds(F.timestamp_micros("slice"), HOUR).alias("hour_start"))
            .agg(F.max("most").cast("bigint").alias("peak_calls")))


def tower_load(cdr: DataFrame) -> DataFrame:
    """Per tower and hour with a CDR: subscribers, calls, data volume and the most calls in progress
    at any moment of the hour, however long ago they began. CDRs without a tower are left out."""
    is_data = F.col("cdr_type") == "data"
    load = (cdr.where("tower_id is not null")
            .groupBy("tower_id", floor_to_seconds(F.col("event_ts"), HOUR).alias("hour_start"), "msisdn")
            .agg(F.count_if(F.col("cdr_type") == "voice").alias("calls"),
                 F.try_sum(F.when(is_data, F.coalesce("bytes", F.lit(0))).otherwise(0)).alias("data_bytes"))
            .groupBy("tower_id", "hour_start")
            .agg(F.count("msisdn").alias("subscribers"), F.sum("calls").cast("bigint").alias("calls"),
                 F.try_sum("data_bytes").cast("bigint").alias("data_bytes")))
    hours = load.select("tower_id", "hour_start")
    return load.join(peak_calls(cdr, hours), ["tower_id", "hour_start"]).select(
        "tower_id", "hour_start", "subscribers", "calls", "data_bytes", "peak_calls")


def tower_moves(cdr: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Moves and moving subscribers per day and pair of towers.

    A subscriber's CDRs with a tower are taken by time, then tower. One whose tower differs from that of
    the CDR before is a move, unless more than ``max_gap_seconds`` lie between (in whole seconds).
    """
    seen = cdr.where("tower_id is not null").select("msisdn", "event_ts", "tower_id").distinct()
    rows = with_previous(in_pieces(seen, ["msisdn"], ["event_ts", "tower_id"]), ["msisdn"],
                         F.struct("tower_id", "event_ts"), "before")
    gap = F.unix_seconds("event_ts") - F.unix_seconds("before.event_ts")
    moved = rows.where((F.col("before.tower_id") != F.col("tower_id")) & (gap <= max_gap_seconds))
    return (moved.groupBy(utc_date(F.col("event_ts")).alias("date"), F.col("before.tower_id").alias("from_tower"),
                          F.col("tower_id").alias("to_tower"), "msisdn").agg(F.count(F.lit(1)).alias("moves"))
            .groupBy("date", "from_tower", "to_tower")
            .agg(F.sum("moves").cast("bigint").alias("moves"), F.count(F.lit(1)).alias("subscribers")))
