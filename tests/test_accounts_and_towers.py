"""Account periods, number holders, tower load and strict decoding on small tables. All rows are made up for
the tests, including the deliberately malformed messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cellwise.functions.json import with_json
from cellwise.functions.tariff import Tariff
from cellwise.operators import accounts, cdc, forex, towers
from cellwise.operators.ordered import AT, PIECE, in_pieces, with_last_known, with_previous
from cellwise.plans import billing, cdr, crm

CDR = "event_ts timestamp, msisdn string, cdr_type string, duration_sec bigint, bytes bigint, tower_id string"
LOG = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


@pytest.fixture(scope="module", autouse=True)
def many_pieces(spark):
    """Small tables are cut into pieces too, as adaptive execution doesn't merge their partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-05-06 {text}")


def crm_log(spark, table: str, key: str, changes):
    """changes: (op, row without its key, time in ms); the key is 7."""
    rows = []
    for offset, (op, row, ms) in enumerate(changes):
        own = {key: 7, **(row or {})}
        value = {"op": op, "before": own if op == "d" else None, "after": None if op == "d" else own,
                 "source": {"table": table, **({} if ms is None else {"ts_ms": ms})}}
        rows.append((f"crm.{table}", 0, offset, None, json.dumps(value).encode(), dt.datetime.fromtimestamp(50)))
    return spark.createDataFrame([*rows, rows[0]], LOG)


def test_periods_never_run_backwards(spark):
    log = crm_log(spark, "accounts", "account_id", [
        ("c", {"phone_number": "1"}, 10_000), ("u", {"phone_number": "2"}, 5_000), ("d", None, 20_000), ("c", {"phone_number": "3"}, None)])
    rows = accounts.account_history(cdc.decode_cdc(log, dedup=False)[0]).orderBy("version").collect()
    second = lambda t: t and int(t.timestamp())
    assert [(r.version, r.phone_number, second(r.valid_from), second(r.valid_to)) for r in rows] == [
        (1, "1", 10, 10), (2, "2", 10, 20), (3, "3", 50, None)]


def test_devices_keep_their_first_account_until_deleted(spark):
    log = crm_log(spark, "devices", "device_id", [
        ("c", {"account_id": 1, "modified_ts": 1}, 1), ("d", None, 2), ("c", {"account_id": None, "modified_ts": 2_000_000}, 3),
        ("u", {"account_id": 5, "device_name": "New", "modified_ts": 3_000_000}, 4)])
    row = accounts.device_registry(cdc.decode_cdc(log, dedup=False)[0]).first()
    assert (row.device_id, row.account_id, row.device_name, row.modified_ts.second, row.registered_ts.second) == (7, None, "New", 3, 2)


def test_the_latest_modified_version_holds_a_shared_number(spark):
    rows = [(1, "9", at("01:00"), at("01:00"), at("05:00")), (2, "9", at("02:00"), at("02:00"), at("03:00")),
            (3, "9", None, at("04:00"), None), (4, "9", at("09:00"), at("06:00"), at("06:00"))]
    history = spark.createDataFrame(rows, "account_id long, phone_number string, modified_ts timestamp, valid_from timestamp, valid_to timestamp")
    found = accounts.number_holders(history).orderBy("since").collect()
    assert [(r.since.hour, r.account_id) for r in found] == [(1, 1), (2, 2), (3, 1), (5, 3)]


def test_account_bills_add_up_to_hourly_usage(spark, odd_dir):
    sums = lambda df, *names: df.agg(*[F.sum(n) for n in names]).first()
    bill = sums(billing.account_billing_job(spark, odd_dir), "voice_seconds", "data_bytes", "cost_zar")
    hourly = sums(cdr.hourly_usage(spark, odd_dir), "hour_voice_seconds", "hour_data_bytes", "hour_cost_zar")
    assert bill[:2] == hourly[:2] and bill[2] == pytest.approx(hourly[2])


def test_open_periods_are_the_current_accounts(spark, small_dir):
    names = ["account_id", "owner_name", "email", "phone_number", "modified_ts"]
    open_, current = crm.account_history(spark, small_dir).where("valid_to is null").select(names), crm.cdc_accounts(spark, small_dir).select(names)
    assert open_.exceptAll(current).count() == current.exceptAll(open_).count() == 0


@pytest.mark.parametrize("slice_seconds", [60, 3600])
def test_most_calls_at_once_are_carried_across_hours(spark, slice_seconds):
    calls = [("09:50", 1200), ("10:05", 900), ("10:20", 600), ("10:40", None), ("10:41", -5)]
    rows = [(at(t), "m", "voice", s, None, "T") for t, s in calls] + [(at("08:00"), "m", "voice", 4 * 3600, None, "U"), (at("11:30"), "m", "data", None, 1, "U")]
    table = spark.createDataFrame(rows, CDR)
    hours = table.select("tower_id", F.date_trunc("hour", "event_ts").alias("hour_start")).distinct()
    found = {(r.tower_id, r.hour_start.hour): r.peak_calls for r in towers.peak_calls(table, hours, slice_seconds).collect()}
    assert (found["T", 9], found["T", 10], found["U", 8], found["U", 11]) == (1, 2, 1, 1)


def test_moves_skip_rows_without_a_tower_and_long_gaps(spark):
    path = [("08:00", "A"), ("08:10", None), ("08:20", "B"), ("08:20", "B"), ("08:30", "A"), ("09:00:01", "B")]
    rows = [(at(t), "m", "data", None, 1, tower) for t, tower in path]
    found = towers.tower_moves(spark.createDataFrame(rows, CDR)).collect()
    assert sorted((r.from_tower, r.to_tower, r.moves, r.subscribers) for r in found) == [("A", "B", 1, 1), ("B", "A", 1, 1)]


def test_one_busy_key_is_spread_over_several_pieces(spark):
    rows = in_pieces(spark.range(20_000).select(F.lit("busy").alias("k"), "id"), ["k"], ["id"])
    assert rows.select(PIECE).distinct().count() > 1
    before = with_previous(rows, ["k"], F.col("id"), "before")
    assert before.where("before is distinct from if(id = 0, null, id - 1)").count() == 0
    known = with_last_known(before, ["k"], F.when(F.col("id") % 15_000 == 0, F.col("id")), "known")
    assert known.where("known != if(id < 15000, 0, 15000)").count() == 0 and known.where(F.col(AT).isNull()).count() == 0


@pytest.mark.parametrize(("text", "whole"), [
    ('{"a": 1}', True), (' {"a": 1}\n', True), ('{"a": 1} {"x": 1}', False), ('{"a": 1} }', False), ('{"a": 1}, {"x": 1}', False),
    ('{"a": 1}] }', False), ('{"a": 1', False), ("", False), ('{"é": "中"}', True)])
def test_only_a_single_json_value_is_taken(spark, text, whole):
    row = with_json(spark.createDataFrame([(text.encode(),)], "value binary")).select(F.col("_j").isNotNull()).first()
    assert row[0] == whole


def test_quote_times_have_six_fraction_digits_at_most(spark):
    times = ["2024-05-06T10:00:00.123456Z", "2024-05-06T10:00:00.1234567Z", "2024-05-06 10:00:00"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(forex.tick_time(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in found] == [True, False, True]


def test_causes_of_changes_that_never_apply(spark):
    row = {"account_id": 1}
    values = [{"op": "c", "after": row, "source": {"table": "accounts"}}, {"op": "x", "after": row, "source": {"table": "accounts"}},
              {"op": "d", "after": row, "source": {"table": "accounts"}}, {"op": "c", "after": {"account_id": "1"}, "source": {"table": "accounts"}},
              {"op": "c", "after": row, "source": {"table": "Accounts"}}, {"op": "c"}]
    log = spark.createDataFrame([("t", 0, i, None, json.dumps(v).encode(), None) for i, v in enumerate(values)] + [("t", 0, 9, None, None, None)], LOG)
    found = {r.offset: r.reason for r in cdc.quarantine_rows(*cdc.decode_cdc(log)).collect()}
    assert found == {1: "unknown_op", 2: "missing_key", 3: "missing_key", 4: "unknown_table", 5: "unparsable"}


def test_catalog_billing_at_the_usual_tariff_equals_the_billing_job(spark, small_dir, tmp_path):
    names = billing.CatalogTables(*(f"test_dims.{n}" for n in ("users", "devices", "rates")))
    billing.store_dimensions(spark, small_dir, str(tmp_path), names)
    drops = [spark.read.parquet(f"{small_dir}/{n}_drops.parquet") for n in ("data", "voice")]
    as_text = lambda df: df.select(*[F.round(c, 6) if t == "double" else F.col(c).cast("string") for c, t in df.dtypes])
    found = as_text(billing.run_catalog_billing(spark, *drops, f"{tmp_path}/out", names, Tariff(1, 49, 1e9)))
    usual = as_text(billing.billing_job(spark, small_dir))
    assert found.exceptAll(usual).count() == usual.exceptAll(found).count() == 0
