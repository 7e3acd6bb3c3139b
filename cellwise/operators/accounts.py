"""Who held an account or a number when: versions of accounts, holders of numbers, bills by holder."""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.tariff import DECIMAL_TARIFF, Tariff
from cellwise.functions.text import utc_date
from cellwise.operators import cdc
from cellwise.operators.ordered import AT, PIECE, across, in_pieces, with_last_known, with_piece_values, within

HISTORY_COLUMNS = ["account_id", "version", "owner_name", "email", "phone_number", "modified_ts", "valid_from", "valid_to"]


def account_history(changes: DataFrame) -> DataFrame:
    """Every version of each account, with the period in which it held.

    A period starts with its change and ends with the account's next one, a delete included; the last
    is open. Times never run backwards: a change counts from the latest time among those before it.
    ``changes`` are decoded CRM changes; redelivered ones count once.
    """
    time = F.coalesce(F.timestamp_millis(F.try_variant_get("env", "$.source.ts_ms", "bigint")), F.col("timestamp"))
    names = [name for name, _ in cdc.ACCOUNTS.columns]
    rows = (cdc.changes_for(changes.withColumn("_time", time), cdc.ACCOUNTS, "_time")
            .dropDuplicates(["_key", "partition", "offset"]))
    rows = in_pieces(rows, ["_key"], ["offset", "partition"])
    so_far = within(["_key"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upsert = (F.col("op") != cdc.DELETE_OP).cast("bigint")
    pieces = rows.groupBy("_key", PIECE).agg(F.max("_time").alias("_latest"), F.sum(upsert).alias("_versions"),
                                             F.min_by("_time", AT).alias("_first_time"))
    earlier = across(["_key"]).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_key", PIECE, F.max("_latest").over(earlier).alias("_latest_before"),
                           F.coalesce(F.sum("_versions").over(earlier), F.lit(0)).alias("_versions_before"),
                           F.lead("_first_time").over(across(["_key"])).alias("_time_after"))
    rows = (rows.withColumn("_latest", F.max("_time").over(so_far)).withColumn("_version", F.sum(upsert).over(so_far))
            .withColumn("_next", F.lead("_time").over(within(["_key"]))))
    found = with_piece_values(rows, ["_key"], pieces).withColumn("valid_from", F.greatest("_latest", "_latest_before"))
    following = F.coalesce("_next", "_time_after")
    return found.where(F.col("op") != cdc.DELETE_OP).select(
        *names, (F.col("_version") + F.col("_versions_before")).alias("version"), "valid_from",
        F.when(following.isNotNull(), F.greatest("valid_from", following)).alias("valid_to")).select(*HISTORY_COLUMNS)


def device_registry(changes: DataFrame) -> DataFrame:
    """Current devices whose account stays the one they were first registered to.

    The change that inserts a device sets account_id and registered_ts; later ones replace the other
    columns only. A delete removes the device, and the next change inserts it anew.
    """
    rows = cdc.changes_for(changes, cdc.DEVICES).withColumn("_place", F.struct("offset", "partition"))
    deleted = rows.where(F.col("op") == cdc.DELETE_OP).groupBy(F.col("_key").alias("_deleted")).agg(F.max("_place").alias("_last"))
    live = rows.join(deleted, F.col("_key").eqNullSafe(F.col("_deleted")), "left").where("_last is null or _place > _last")
    inserted, latest = F.struct("account_id", "modified_ts"), F.struct("device_id", "device_name", "device_type", "device_os", "modified_ts")
    found = live.groupBy("_key").agg(F.min_by(inserted, "_place").alias("first"), F.max_by(latest, "_place").alias("latest"))
    return found.select("latest.device_id", "first.account_id", "latest.device_name", "latest.device_type",
                        "latest.device_os", "latest.modified_ts", F.col("first.modified_ts").alias("registered_ts"))


def number_holders(history: DataFrame) -> DataFrame:
    """(msisdn, since, account_id): from when on which account holds a number, null for none.

    Where several hold it, the version with the greatest modified_ts counts (null is the least), then the
    greater account_id. A number's versions stream by in order of time; only those in force are held.
    """
    ends = F.array(F.col("valid_from"), F.col("valid_to"))
    edges = history.where("phone_number is not null and (valid_to is null or valid_from < valid_to)").select(
        F.col("phone_number").alias("msisdn"), F.posexplode(ends).alias("edge", "at"), "account_id",
        F.unix_micros("modified_ts").alias("modified"), F.unix_micros("valid_to").alias("end"))
    edges = edges.where("at is not null").withColumn("at", F.unix_micros("at"))

    def holders(rows: Iterator[tuple]) -> Iterator[tuple]:
        number, time, holder, held = None, None, None, []
        for msisdn, edge, at, account, modified, end in chain(rows, [(None,) * 6]):
            if (msisdn, at) != (number, time):  # all versions that start at the time before are known
                while held and held[0][2] <= time:
                    heappop(held)
                now = -held[0][1] if held else None
                if now != holder:
                    yield number, time, now
                    holder = now
                if msisdn != number:
                    holder, held = None, []
                number, time = msisdn, at
            if edge == 0:
                heappush(held, (math.inf if modified is None else -modified, -account, math.inf if end is None else end))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = holders(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while rows := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)], ["msisdn", "since", "account_id"])

    ordered = edges.select("msisdn", "edge", "at", "account_id", "modified", "end").where("account_id is not null")
    return (ordered.repartition("msisdn").sortWithinPartitions("msisdn", "at")
            .mapInArrow(sweep, "msisdn string, since long, account_id long")
            .select("msisdn", F.timestamp_micros("since").alias("since"), "account_id"))


def account_bills(cdr: DataFrame, history: DataFrame, tariff: Tariff = DECIMAL_TARIFF) -> DataFrame:
    """Usage and cost per account and day, each CDR charged to who held its number at the time.

    CDRs of numbers that nobody held stay under a null account. Holders and CDRs are sorted together by
    number and time, so that each CDR takes the last holder before it and none is paired with all of them.
    """
    amount = lambda kind, column: F.when(F.col("cdr_type") == kind, F.coalesce(column, F.lit(0))).otherwise(0).cast("bigint")
    used = cdr.select("msisdn", F.col("event_ts").alias("at"), F.lit(1).alias("kind"),
                      amount("voice", "duration_sec").alias("seconds"), amount("data", "bytes").alias("bytes"))
    used = used.groupBy("msisdn", "at", "kind").agg(F.try_sum("seconds").alias("seconds"), F.try_sum("bytes").alias("bytes"))
    holders = number_holders(history).select("msisdn", F.col("since").alias("at"), F.lit(0).alias("kind"), F.struct("account_id").alias("holder"))
    rows = in_pieces(used.unionByName(holders, allowMissingColumns=True), ["msisdn"], ["at", "kind"])
    charged = with_last_known(rows, ["msisdn"], F.col("holder"), "held").where("kind = 1")
    totals = charged.groupBy(F.col("held.account_id").alias("account_id"), utc_date(F.col("at")).alias("date")).agg(
        F.try_sum("seconds").alias("voice_seconds"), F.try_sum("bytes").alias("data_bytes"))
    return totals.withColumn("cost_zar", tariff.voice_cost(F.col("voice_seconds")) + tariff.data_cost(F.col("data_bytes")))
