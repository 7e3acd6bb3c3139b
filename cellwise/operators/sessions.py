"""Tower runs and sessions per subscriber.

A run starts at a subscriber's first event, after an event with no tower, when the tower
changes, or after a gap above a limit. Sessions are runs with at least three events.

One subscriber (a fleet number, say) can hold a large share of all events, at any time scale.
Events are therefore scanned in the pieces of :mod:`cellwise.operators.ordered`:

1. Within a subscriber's piece a window finds the previous event, the run starts among all but
   the piece's first event, and their running count.
2. A small table of one row per subscriber and piece holds the piece's first and last event and
   its number of inner starts. A window over it decides whether each piece's first event starts
   a run and how many runs began before.
3. Joining that back gives every event its global run number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.ordered import AT, PIECE, across, in_pieces, with_piece_values, within

DEFAULT_MAX_GAP_SECONDS = 1800


def _starts_run(prev_tower: Column, prev_secs: Column, tower: Column, secs: Column,
                max_gap_seconds: int | None) -> Column:
    """Whether an event starts a run given the previous event (which must exist)."""
    changed = prev_tower.isNull() | (tower.isNotNull() & (tower != prev_tower))
    if max_gap_seconds is not None:
        changed = changed | ((secs - prev_secs) > F.lit(int(max_gap_seconds)))
    return changed


def tower_runs(cdr: DataFrame, max_gap_seconds: int | None = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Number each subscriber's runs of consecutive events on one tower (run_id from 1).

    Events are ordered by event_ts, then tower_id as text with NULL last. The gap test uses
    event times cut to whole seconds and is strict: a gap of exactly the limit continues.
    ``max_gap_seconds=None`` means no limit. One row per input row.
    """
    keys = ["msisdn"]
    events = in_pieces(cdr.select("msisdn", "event_ts", F.col("tower_id").cast("string").alias("tower_id")),
                       keys, ["event_ts", F.col("tower_id").asc_nulls_last()])
    tower, secs = F.col("tower_id"), F.unix_seconds("event_ts")
    in_order = within(keys)
    starts = _starts_run(F.lag(tower).over(in_order), F.lag(secs).over(in_order), tower, secs, max_gap_seconds)
    events = (events.withColumn("_inner_start", F.when(F.row_number().over(in_order) == 1, 0).otherwise(starts.cast("int")))
              .withColumn("_inner_starts", F.sum("_inner_start").over(
                  in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    event = F.struct(tower.alias("tower"), secs.alias("secs"))
    pieces = events.groupBy(*keys, PIECE).agg(F.min_by(event, AT).alias("_first"), F.max_by(event, AT).alias("_last"),
                                              F.sum("_inner_start").alias("_inner"))
    by_piece = across(keys)
    pieces = pieces.withColumn("_before", F.lag("_last").over(by_piece)).withColumn(
        "_starts", F.when(F.col("_before").isNull(), 1).otherwise(
            _starts_run(F.col("_before.tower"), F.col("_before.secs"), F.col("_first.tower"), F.col("_first.secs"),
                        max_gap_seconds).cast("int")))
    # Runs that began up to the piece's first event.
    begun = F.sum(F.col("_starts") + F.col("_inner")).over(
        by_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_inner")
    pieces = pieces.select(*keys, PIECE, begun.alias("_begun"))
    return with_piece_values(events, keys, pieces).select(
        "msisdn", "event_ts", "tower_id", (F.col("_begun") + F.col("_inner_starts")).cast("bigint").alias("run_id"))


def tower_sessions(runs: DataFrame, min_events: int = 3) -> DataFrame:
    """Groups of (msisdn, run_id, tower_id) with at least ``min_events`` rows.

    A NULL tower is grouped apart inside its run. run_id keeps its number, so surviving ids
    have holes.
    """
    return (
        runs.groupBy("msisdn", "run_id", "tower_id")
        .agg(
            F.count(F.lit(1)).alias("interactions"),
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
        )
        .filter(F.col("interactions") >= min_events)
    )
