"""Hand-computed cases for the rules each operator must keep. All rows are made up for the
tests, including the deliberately malformed ones."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellwise.functions.tariff import BINARY_TARIFF, DECIMAL_TARIFF
from cellwise.operators import cdc, daily, drops, enrich, forex, lookup, messages, sessions, usage

CDR_DDL = ("event_ts timestamp, msisdn string, cdr_type string, call_type string, duration_sec bigint, "
           "bytes bigint, tower_id string")
LOG_DDL = ("topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, "
           "received_at timestamp")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def cdr_rows(spark, rows):
    return spark.createDataFrame(rows, CDR_DDL)


def log_rows(spark, rows):
    """rows: (topic, partition, offset, value dict or raw text, received_at text)."""
    out = []
    for topic, part, off, value, received in rows:
        raw = value if isinstance(value, (str, type(None))) else json.dumps(value)
        out.append((topic, part, off, None, raw.encode() if raw is not None else None, ts(received), ts(received)))
    return spark.createDataFrame(out, LOG_DDL)


# ---- CDR summaries and sessions -------------------------------------------------------

def test_summary_one_window_for_a_call_and_a_session(spark):
    df = cdr_rows(spark, [
        (ts("2023-07-09 13:46:10"), "call-me", "voice", "voice", 95, None, "north"),
        (ts("2023-07-09 13:58:59"), "call-me", "data", None, None, 7_321, "south"),
    ])
    rows = usage.cdr_summary(df, 900).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.window_start, r.voice_count, r.voice_seconds, r.data_bytes, r.total_records) == (
        ts("2023-07-09 13:45:00"), 1, 95, 7_321, 2)


def test_summary_windows_are_half_open_and_nulls_count_zero(spark):
    df = cdr_rows(spark, [
        (ts("2024-01-01 00:14:59.999999"), "a", "voice", "voice", None, None, "T1"),
        (ts("2024-01-01 00:15:00"), "a", "data", None, None, None, "T1"),
        (ts("2024-01-01 00:15:01"), "a", "sms", None, 5, 5, "T1"),
        (ts("2024-01-01 00:15:02"), "a", "VOICE", None, 7, None, "T1"),
    ])
    rows = sorted(usage.cdr_summary(df, 900).collect(), key=lambda r: r.window_start)
    assert [r.window_start for r in rows] == [ts("2024-01-01 00:00:00"), ts("2024-01-01 00:15:00")]
    assert (rows[0].voice_count, rows[0].voice_seconds, rows[0].total_records) == (1, 0, 1)
    assert (rows[1].voice_count, rows[1].data_bytes, rows[1].total_records) == (0, 0, 3)


def test_multi_window_sums_agree_across_sizes(spark, small_dir):
    from cellwise.plans import cdr as plans

    multi = plans.cdr_summary_multi(spark, small_dir)
    hour = F.timestamp_micros(F.unix_micros("window_start") - F.pmod(F.unix_micros("window_start"), F.lit(3600 * 10**6)))
    sums = multi.groupBy("window_seconds", "msisdn", hour.alias("h")).agg(
        *[F.sum(m).alias(m) for m in usage.SUMMARY_MEASURES])
    distinct = sums.groupBy("msisdn", "h").agg(*[F.countDistinct(m).alias(m) for m in usage.SUMMARY_MEASURES],
                                               F.count(F.lit(1)).alias("sizes"))
    assert distinct.filter((F.col("sizes") != 3) | (F.greatest(*usage.SUMMARY_MEASURES) > 1)).count() == 0


def _runs(spark, rows, gap=1800):
    df = cdr_rows(spark, [(ts(t), "m", "data", None, None, 1, tower) for t, tower in rows])
    out = sessions.tower_runs(df, gap).orderBy("event_ts", F.col("tower_id").asc_nulls_last())
    return [r.run_id for r in out.collect()]


def test_gap_of_exactly_the_limit_continues_the_run(spark):
    rows = [("2024-01-01 00:00:00", "A"), ("2024-01-01 00:30:00", "A"), ("2024-01-01 01:00:01", "A")]
    assert _runs(spark, rows) == [1, 1, 2]


def test_towers_a_b_a_make_three_runs(spark):
    rows = [("2024-01-01 00:00:00", "A"), ("2024-01-01 00:01:00", "B"), ("2024-01-01 00:02:00", "A")]
    assert _runs(spark, rows) == [1, 2, 3]


def test_a_run_ends_at_an_event_without_a_tower(spark):
    towers = ["A", "A", "A", None, "A", "A", "A"]
    rows = [(f"2024-01-01 00:{9 * i:02d}:00", t) for i, t in enumerate(towers)]
    assert _runs(spark, rows) == [1, 1, 1, 1, 2, 2, 2]
    df = cdr_rows(spark, [(ts(t), "m", "data", None, None, 1, tw) for t, tw in rows])
    got = sessions.tower_sessions(sessions.tower_runs(df, 1800)).orderBy("run_id").collect()
    assert [(r.run_id, r.tower_id, r.interactions) for r in got] == [(1, "A", 3), (2, "A", 3)]


def test_one_session_from_a_a_b_b_b_a(spark):
    towers = ["A", "A", "B", "B", "B", "A"]
    df = cdr_rows(spark, [(ts(f"2024-01-01 00:0{i}:00"), "m", "data", None, None, 1, t) for i, t in enumerate(towers)])
    got = sessions.tower_sessions(sessions.tower_runs(df, 1800)).collect()
    assert [(r.run_id, r.tower_id, r.interactions) for r in got] == [(2, "B", 3)]


@pytest.fixture
def small_pieces(spark):
    """Keep small range partitions apart, as large ones would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_runs_of_one_busy_subscriber_spread_over_tasks(spark, small_pieces):
    """Made-up events of one subscriber, in several pieces, against a plain loop over them."""
    import random

    from cellwise.operators.ordered import PIECE, in_pieces

    rnd = random.Random(3)
    at, rows = ts("2024-01-01 00:00:00"), []
    for _ in range(3_000):
        at += dt.timedelta(seconds=rnd.choice([0, 1, 60, 1800, 1801]))
        rows.append((at, "busy", "data", None, None, 1, rnd.choice(["A", "A", "A", "B", None])))
    df = cdr_rows(spark, rows)
    assert in_pieces(df, ["msisdn"], ["event_ts"]).select(PIECE).distinct().count() > 1

    expect, run, before = Counter(), 0, None
    for row in sorted(rows, key=lambda r: (r[0], r[6] is None, r[6] or "")):
        when, tower = row[0], row[6]
        if (before is None or before[1] is None or (tower is not None and tower != before[1])
                or (when - before[0]).total_seconds() > 1800):
            run += 1
        before = (when, tower)
        expect[(when, tower, run)] += 1
    found = sessions.tower_runs(df, 1800).collect()
    assert Counter((r.event_ts, r.tower_id, r.run_id) for r in found) == expect


# ---- pricing ------------------------------------------------------------------------

def test_tariffs(spark):
    row = spark.range(1).select(
        BINARY_TARIFF.data_cost(F.lit(2**30)).alias("b"),
        DECIMAL_TARIFF.data_cost(F.lit(2**30)).alias("d"),
        BINARY_TARIFF.voice_cost(F.lit(90)).alias("v"),
        DECIMAL_TARIFF.voice_cost(F.lit(1)).alias("per_second"),
    ).first()
    assert row.b == 49.0
    assert math.isclose(row.d, 52.613349376, rel_tol=1e-12)
    assert row.v == 1.5
    assert math.isclose(row.per_second, 1 / 60, rel_tol=1e-12)


def test_last_balance_equals_total_spend(spark, odd_dir):
    from cellwise.plans import cdr as plans

    balances = plans.running_balance(spark, odd_dir)
    last = balances.groupBy("msisdn").agg(F.max_by("running_balance_zar", "hour_start").alias("last"),
                                          F.sum("hour_cost_zar").alias("total"))
    bad = last.filter(F.abs(F.col("last") - F.col("total")) > 1e-9 * F.greatest(F.abs("total"), F.lit(1.0)))
    assert bad.count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("msisdn").orderBy("hour_start")
    drops_in_balance = balances.withColumn("prev", F.lag("running_balance_zar").over(w)).filter(
        F.col("prev") > F.col("running_balance_zar") + 1e-9)
    assert drops_in_balance.count() == 0


def test_hour_with_only_unknown_call_durations(spark):
    df = cdr_rows(spark, [(ts("2024-01-01 10:05:00"), "a", "voice", "voice", None, None, "T1")])
    r = usage.hourly_usage(df).first()
    assert r.hour_voice_seconds is None and r.hour_cost_zar == 0.0 and r.hour_data_bytes == 0


# ---- message decoding -------------------------------------------------------------------

def _data_msg(**fields):
    base = {"msisdn": "27600000001", "tower_id": 5, "data_type": "video",
            "event_datetime": "2024-01-01 10:00:00.123456"}
    base.update(fields)
    return {k: v for k, v in base.items() if v is not ...}


def test_data_amount_defaults_and_rejections(spark):
    log = log_rows(spark, [
        ("cdr_data", 0, 0, _data_msg(down_bytes=1), "2024-01-01 10:00:01"),
        ("cdr_data", 0, 1, _data_msg(up_bytes="12", down_bytes=1), "2024-01-01 10:00:02"),
        ("cdr_data", 0, 2, _data_msg(up_bytes=None, down_bytes=1), "2024-01-01 10:00:03"),
        ("cdr_data", 0, 3, _data_msg(up_bytes="", down_bytes=1), "2024-01-01 10:00:04"),
        ("cdr_data", 0, 4, _data_msg(up_bytes=1.5, down_bytes=1), "2024-01-01 10:00:05"),
        ("cdr_data", 0, 5, _data_msg(up_bytes=1, down_bytes=1, event_datetime="2024-01-01T23:30:00-02:00"),
         "2024-01-01 10:00:06"),
        ("cdr_data", 0, 6, '{"msisdn": "2760', "2024-01-01 10:00:07"),
        ("cdr_data", 0, 7, _data_msg(up_bytes=1, down_bytes=1, msisdn=""), "2024-01-01 10:00:08"),
        ("cdr_data", 0, 8, _data_msg(up_bytes=1, down_bytes=1, event_datetime="2024-13-01 00:00:00"),
         "2024-01-01 10:00:09"),
        ("cdr_data", 0, 9, _data_msg(up_bytes=1, down_bytes=1, data_type=7), "2024-01-01 10:00:10"),
        ("cdr-sms", 0, 0, {"msisdn": "1"}, "2024-01-01 10:00:11"),
        ("cdr_data", 0, 3, _data_msg(up_bytes=1, down_bytes=1), "2024-01-01 10:00:12"),
    ])
    classified = messages.classify_cdr_messages(log)
    reasons = {(r.topic, r.offset, str(r.received_at)): r.reason for r in classified.collect()}
    by_offset = {k[1]: v for k, v in reasons.items() if k[0] == "cdr_data" and k[2] != "2024-01-01 10:00:12"}
    assert by_offset == {0: None, 1: None, 2: "bad_number", 3: "bad_number", 4: "bad_number", 5: None,
                         6: "bad_json", 7: "missing_field", 8: "bad_time", 9: "bad_type"}
    assert reasons[("cdr_data", 3, "2024-01-01 10:00:12")] == "duplicate"
    assert reasons[("cdr-sms", 0, "2024-01-01 10:00:11")] == "unknown_topic"
    decoded = {r.offset: r for r in messages.decode_cdr_data(classified).collect()}
    assert decoded[0].up_bytes == 0 and decoded[1].up_bytes == 12
    assert decoded[5].event_date == dt.date(2024, 1, 1) and decoded[5].event_ts == ts("2024-01-01 23:30:00")
    stats = messages.ingest_stats(classified).first()
    assert stats.messages == stats.duplicates + stats.data_records + stats.voice_records + stats.failures


def test_offsets_arriving_0_1_1_3_2_keep_0_1_3(spark):
    log = log_rows(spark, [("cdr_voice", 0, o, {"msisdn": "1"}, f"2024-01-01 10:00:0{i}")
                           for i, o in enumerate([0, 1, 1, 3, 2])])
    kept = sorted(r.offset for r in messages.dedup_offsets(log).collect())
    assert kept == [0, 1, 3]


def test_dedup_across_receive_hours_equals_single_pass(spark):
    rows = [("cdr_voice", 0, o, {"msisdn": "1"}, f"2024-01-01 {h:02d}:00:00")
            for h, o in enumerate([5, 1, 6, 6, 2, 9, 7, 10])]
    log = log_rows(spark, rows)
    kept = sorted(r.offset for r in messages.dedup_offsets(log).collect())
    assert kept == [5, 6, 9, 10]


# ---- daily usage ----------------------------------------------------------------------

def _voice(offset, secs, call_type="voice", when="2024-01-01 10:00:00", received="2024-01-01 10:00:01"):
    return ("cdr_voice", 0, offset, {"msisdn": "27600000001", "call_type": call_type, "call_duration_sec": secs,
                                     "start_time": when}, received)


def test_daily_sum_versus_last_write(spark):
    log = log_rows(spark, [_voice(0, 10, received="2024-01-01 10:00:01"),
                           _voice(1, 20, received="2024-01-01 10:00:02")])
    classified = messages.classify_cdr_messages(log)
    summed = daily.daily_usage(messages.usage_events(classified)).first()
    latest = daily.daily_usage_latest(messages.usage_events(classified, rename_video_calls=False)).first()
    assert summed.total_call_seconds == 30 and latest.total_call_seconds == 20
    assert summed.voice_cost == 0.5 and summed.total_up_bytes == 0 and summed.data_cost == 0.0


def test_video_call_and_video_data_are_apart(spark):
    log = log_rows(spark, [
        _voice(0, 60, call_type="video"),
        ("cdr_data", 0, 0, _data_msg(up_bytes=1, down_bytes=2), "2024-01-01 10:00:03"),
    ])
    classified = messages.classify_cdr_messages(log)
    types = sorted(r.usage_type for r in daily.daily_usage(messages.usage_events(classified)).collect())
    assert types == ["video", "video_call"]
    literal = daily.daily_usage_latest(messages.usage_events(classified, rename_video_calls=False)).collect()
    assert len(literal) == 1


# ---- lookups --------------------------------------------------------------------------

def _requests(spark, rows):
    return spark.createDataFrame([(i, m, s, e, ts("2024-01-02 00:00:00")) for i, m, s, e in rows],
                                 "request_id bigint, msisdn string, start_time string, end_time string, "
                                 "requested_at timestamp")


def test_request_validation_order(spark):
    reqs = _requests(spark, [
        (1, "27", "20240101000000", "20240101235959"),
        (2, None, None, None),
        (3, "27", "2024-01-01", "20240101235959"),
        (4, "27", "20240102000000", "20240101000000"),
        (5, "27", "20240101120000", "20240101120000"),
        (6, "", "20240230000000", "20240101000000"),
        (7, "27", "20240230000000", "20240301000000"),
    ])
    got = {r.request_id: r.status for r in lookup.validate_requests(reqs).collect()}
    assert got == {1: "ok", 2: "missing_parameter", 3: "bad_format", 4: "start_after_end", 5: "ok",
                   6: "missing_parameter", 7: "bad_format"}


def test_lookup_covers_whole_days_and_report_nests_entries(spark):
    daily_rows = spark.createDataFrame([
        ("27", dt.date(2024, 1, 1), "voice", 0, 0, 50),
        ("27", dt.date(2024, 1, 1), "video", 10, 5, 0),
        ("27", dt.date(2024, 1, 2), "audio", 1, 1, 0),
        ("28", dt.date(2024, 1, 1), "voice", 0, 0, 5),
    ], "msisdn string, date date, usage_type string, total_up_bytes bigint, total_down_bytes bigint, "
       "total_call_seconds bigint")
    reqs = lookup.validate_requests(_requests(spark, [(1, "27", "20240101120000", "20240101130000"),
                                                      (2, "99", "20240101000000", "20240105000000"),
                                                      (3, "27", "bad", "20240105000000")]))
    found = lookup.usage_lookup(reqs, daily_rows).collect()
    assert sorted((r.request_id, r.usage_type) for r in found) == [(1, "video"), (1, "voice")]
    report = {r.request_id: r for r in lookup.usage_report(reqs, daily_rows).collect()}
    assert set(report) == {1, 2}
    assert report[2]["count"] == 0 and report[2].usage == []
    entries = [(e.category, e.usage_type, e.total, e.measure, e.start_time) for e in report[1].usage]
    assert entries == [("data", "video", 15, "bytes", "2024-01-01 00:00:00"),
                       ("call", "voice", 50, "seconds", "2024-01-01 00:00:00")]
    assert report[1]["count"] == 2 and report[1].start_time == "20240101120000"


def test_usage_report_agrees_with_lookup(spark, odd_dir):
    from cellwise.plans import messages as plans

    report = plans.usage_report(spark, odd_dir)
    exploded = report.select("request_id", F.explode("usage").alias("e")).groupBy("request_id").count()
    lookup_counts = plans.usage_lookup(spark, odd_dir).groupBy("request_id").count()
    assert exploded.exceptAll(lookup_counts).count() == 0 and lookup_counts.exceptAll(exploded).count() == 0
    assert report.filter(F.col("count") != F.size("usage")).count() == 0
    ok = plans.validate_requests(spark, odd_dir).filter(F.col("status") == "ok").count()
    assert report.count() == ok


# ---- CRM replication ------------------------------------------------------------------

def _account_event(op, account_id, name, offset, modified=1704067201408000, wrapped=False):
    row = {"account_id": account_id, "owner_name": name, "email": "a@example.test", "phone_number": "27",
           "modified_ts": modified}
    env = {"op": op, "before": row if op in ("u", "d") else None, "after": None if op == "d" else row,
           "source": {"db": "crm", "schema": "crm_system", "table": "accounts"}, "ts_ms": 1}
    if wrapped:
        env = {"schema": {"type": "struct"}, "payload": env}
    return ("crmsrc.crm_system.accounts", 0, offset, env, "2024-01-01 00:00:00")


def test_create_delete_create_then_replayed_delete(spark):
    log = log_rows(spark, [
        _account_event("c", 43, "First", 0),
        _account_event("d", 43, "First", 1, wrapped=True),
        _account_event("c", 43, "Again", 2),
        _account_event("d", 43, "First", 1, wrapped=True),
        ("crmsrc.crm_system.accounts", 0, 3, None, "2024-01-01 00:00:00"),
        ("crmsrc.crm_system.accounts", 0, 4, '{"op": "c", "af', "2024-01-01 00:00:00"),
    ]).drop("received_at")
    changes, quarantine = cdc.decode_cdc(log)
    rows = cdc.replica(changes, cdc.ACCOUNTS).collect()
    assert [(r.account_id, r.owner_name, r.cdc_operation) for r in rows] == [(43, "Again", "c")]
    assert rows[0].modified_ts == ts("2024-01-01 00:00:01.408000")
    assert quarantine.count() == 1
    shapes = sorted(r.shape for r in changes.collect())
    assert shapes == ["bare", "bare", "wrapped"]


def test_update_keeping_modified_ts_applies_and_literal_keeps_deleted(spark):
    log = log_rows(spark, [
        _account_event("c", 41, "Nomsa V.", 0),
        _account_event("u", 41, "Nomsa Venter", 1),
        _account_event("c", 42, "Gone", 2),
        _account_event("d", 42, "Gone", 3),
    ]).drop("received_at")
    changes, _ = cdc.decode_cdc(log)
    current = {r.account_id: r.owner_name for r in cdc.replica(changes, cdc.ACCOUNTS).collect()}
    literal = {r.account_id: r.owner_name for r in cdc.replica(changes, cdc.ACCOUNTS, deletes="ignore").collect()}
    assert current == {41: "Nomsa Venter"}
    assert literal == {41: "Nomsa Venter", 42: "Gone"}


def test_dimension_winner_and_device_count(spark):
    accounts = spark.createDataFrame([
        (1, "Old", "o@x", "27", ts("2024-01-01 00:00:00")),
        (2, "New", "n@x", "27", ts("2024-01-02 00:00:00")),
        (3, "Tie", "t@x", "28", ts("2024-01-01 00:00:00")),
        (4, "Tie2", "t2@x", "28", ts("2024-01-01 00:00:00")),
        (5, "NoPhone", "p@x", None, ts("2024-01-03 00:00:00")),
    ], "account_id bigint, owner_name string, email string, phone_number string, modified_ts timestamp")
    addresses = spark.createDataFrame([(2, "Cape Town", "WC", "8001")],
                                      "account_id bigint, city string, state string, postal_code string")
    devices = spark.createDataFrame([(10, 2), (11, 2), (12, 1)], "device_id bigint, account_id bigint")
    dims = {r.msisdn: r for r in cdc.crm_dimensions(accounts, addresses, devices).collect()}
    assert set(dims) == {"27", "28"}
    assert (dims["27"].account_id, dims["27"].city, dims["27"].device_count) == (2, "Cape Town", 2)
    assert (dims["28"].account_id, dims["28"].city, dims["28"].device_count) == (4, None, 0)


def test_second_device_leaves_balance_and_missing_rate_is_null(spark):
    cdr_df = cdr_rows(spark, [
        (ts("2024-01-01 10:00:00"), "27", "voice", "voice", 60, None, "T"),
        (ts("2024-01-01 11:00:00"), "27", "voice", "voice", 120, None, "T"),
    ])
    hourly = usage.running_balance(usage.hourly_usage(cdr_df))
    dims = spark.createDataFrame([("27", 1)], "msisdn string, account_id bigint")
    devices = spark.createDataFrame([(10, 1, "a", "phone", "os"), (11, 1, "b", "tablet", "os")],
                                    "device_id bigint, account_id bigint, device_name string, device_type string, "
                                    "device_os string")
    fanned = enrich.enrich_devices(hourly, dims, devices)
    assert fanned.count() == 4
    assert sorted({r.running_balance_zar for r in fanned.collect()}) == [1.0, 3.0]
    rates = spark.createDataFrame([(ts("2024-01-01 10:00:00"), {"QLXZAR": 1.5})],
                                  "hour_start timestamp, rates map<string,double>")
    got = {r.hour_start.hour: r.rates for r in enrich.enrich_fx(hourly, rates).collect()}
    assert got == {10: {"QLXZAR": 1.5}, 11: None}


# ---- FX ------------------------------------------------------------------------------

def _candles(spark, bars, start="2024-01-01 00:00:00", step=60):
    t0 = ts(start)
    rows = [("P", t0 + dt.timedelta(seconds=step * i), float(o), float(h), float(low), float(c), 1.0)
            for i, (o, h, low, c) in enumerate(bars)]
    return spark.createDataFrame(rows, "pair string, window_start timestamp, open double, high double, low double, "
                                       "close double, volume double")


def test_indicator_table(spark):
    bars = [(10, 12, 9, 11), (19, 20, 18, 19), (12, 13, 8, 9)]
    got = forex.fx_indicators(_candles(spark, bars)).orderBy("window_start").collect()
    expect = [(3, 10, 10, 3), (9, 12, 10.818182, 6), (11, 12, 10.925620, 7.666667)]
    for r, (tr, e8, e21, a) in zip(got, expect):
        assert math.isclose(r.ema8, e8, abs_tol=1e-6) and math.isclose(r.ema21, e21, abs_tol=1e-6)
        assert math.isclose(r.atr8, a, abs_tol=1e-6) and math.isclose(r.atr21, a, abs_tol=1e-6)
    ranges = [r.true_range for r in forex.true_range(_candles(spark, bars)).orderBy("window_start").collect()]
    assert ranges == [3, 9, 11]


def test_chunked_ema_equals_recursion_over_long_gappy_series(spark):
    import random

    rnd = random.Random(7)
    opens = [1 + rnd.random() for _ in range(500)]
    bars = [(o, o + 0.1, o - 0.1, o) for o in opens]
    t0 = ts("2024-01-01 00:00:00")
    rows = []
    minute = 0
    for o, h, low, c in bars:
        minute += rnd.choice([1, 1, 2, 30])
        rows.append(("P", t0 + dt.timedelta(minutes=minute), o, h, low, c, 1.0))
    candles = spark.createDataFrame(rows, "pair string, window_start timestamp, open double, high double, "
                                          "low double, close double, volume double")
    got = [r.ema8 for r in forex.ema(candles, block_bars=17).orderBy("window_start").collect()]
    expect, e = [], None
    for o in opens:
        e = o if e is None else (2 / 9) * o + (7 / 9) * e
        expect.append(e)
    assert all(math.isclose(a, b, rel_tol=1e-11) for a, b in zip(got, expect))


@pytest.mark.parametrize("block_bars", [7, 256])
def test_indicators_of_a_long_series_equal_plain_loops(spark, block_bars):
    """600 made-up bars, so that blocks pass their last bars on; spans as short as one bar."""
    import random

    rnd = random.Random(11)
    bars = [(o, o + rnd.random(), o - rnd.random(), o + rnd.random() / 2) for o in (5 + rnd.random() for _ in range(600))]
    spans, periods = (1, 2, 3, 8, 40), (1, 8, 21)
    candles = _candles(spark, bars)
    averages = forex.ema(candles, spans, block_bars=block_bars).orderBy("window_start").collect()
    ranges = forex.atr(forex.true_range(candles, block_bars=block_bars), periods, block_bars=block_bars)
    ranges = ranges.orderBy("window_start").collect()
    assert len(averages) == len(ranges) == len(bars)
    ema, seen = {}, []
    for i, (o, high, low, _) in enumerate(bars):
        for n in spans:
            a = 2 / (n + 1)
            ema[n] = a * o + (1 - a) * ema.get(n, o)
            assert math.isclose(averages[i][f"ema{n}"], ema[n], rel_tol=1e-10)
        close = bars[i - 1][3] if i else low
        seen.append(max(high - low, abs(high - close), abs(low - close)))
        assert math.isclose(ranges[i].true_range, seen[-1], rel_tol=1e-10)
        for n in periods:
            assert math.isclose(ranges[i][f"atr{n}"], sum(seen[-n:]) / len(seen[-n:]), rel_tol=1e-10)


def test_ticks_out_of_order_give_time_ordered_candle(spark):
    prices = spark.createDataFrame([
        ("P", ts("2024-01-01 00:00:50"), 3, 1.3, 1.0),
        ("P", ts("2024-01-01 00:00:10"), 1, 1.1, 1.0),
        ("P", ts("2024-01-01 00:00:30"), 2, 1.5, 1.0),
        ("P", ts("2024-01-01 00:00:10"), 0, 1.0, 1.0),
    ], "pair string, ts timestamp, seq bigint, price double, volume double")
    c = forex.ohlcv(prices, 60).first()
    assert (c.open, c.high, c.low, c.close, c.volume) == (1.0, 1.5, 1.0, 1.3, 4.0)


def test_tick_decoding_rules(spark):
    def tick(off, **v):
        base = {"timestamp": "2024-05-06 10:00:00.5", "pair_name": "QLXZAR", "bid_price": 1.4, "ask_price": "1.5",
                "spread": 0.1}
        base.update(v)
        return ("fx-ticks", 0, off, base, "2024-05-06 10:00:01")

    log = log_rows(spark, [
        tick(0), tick(1, timestamp="2024-05-06T10:00:00Z"), tick(2, pair_name="ELEVENCHARS"),
        tick(3, bid_price=None), tick(4, timestamp="yesterday"), tick(0),
    ]).drop("received_at")
    ticks, rejected = forex.decode_ticks(log)
    got = {r.offset: r for r in ticks.collect()}
    assert sorted(got) == [0, 1]
    assert got[1].ts == ts("2024-05-06 10:00:00") and float(got[0].ask_price) == 1.5
    assert rejected.count() == 3


# ---- file ingest ----------------------------------------------------------------------

def test_file_ingest_takes_each_file_once_across_reruns(spark, small_dir):
    from cellwise.plans import cdr as plans
    from cellwise.session import run_folder
    from cellwise.sources import sinks
    from cellwise.sources.tables import read_table

    data, voice = read_table(spark, small_dir, "data_drops"), read_table(spark, small_dir, "voice_drops")
    manifest = read_table(spark, small_dir, "drop_manifest")
    expected = plans.ingest_new_files(spark, small_dir).agg(F.sum("lines")).first()[0]
    out = run_folder(spark, "ingest-test")
    # A run that stopped after publishing but before recording its files...
    interrupted = drops.file_messages(data, voice).filter(F.col("file_path").endswith(".csv"))
    sinks.overwrite_parquet(interrupted.select("file_path", "topic", "key", "value"), f"{out}/messages/batch=0")
    # ...is redone in place by the next run, then a rerun finds nothing new.
    first = plans.run_file_ingest(spark, data, voice, manifest, out)
    assert first.count() == expected
    assert plans.run_file_ingest(spark, data, voice, manifest, out).count() == 0
    assert plans.read_published(spark, out).count() == expected


@pytest.mark.parametrize("merge_every", [1, 2, 50])
def test_upsert_sink_replaces_deletes_and_skips_replays(spark, merge_every):
    from cellwise.session import run_folder
    from cellwise.streaming.upsert import VersionedTable

    table = VersionedTable(spark, run_folder(spark, "upsert-test"), ["k"], merge_every)
    assert table.read() is None

    def upsert(batch_id, *rows):
        table.upsert(spark.createDataFrame(rows, "k string, day string, v bigint, gone boolean"), batch_id, delete_flag="gone")
        return sorted(((r.k or "", r.day, r.v) for r in table.read().collect()))

    upsert(0, ("a", "d1", 1, False), ("b", "d1", 2, False), ("c", "d2", 3, False), (None, "d2", 4, False))
    expect = [("", "d2", 5), ("a", "d1", 10), ("b", "d1", 2)]
    assert upsert(1, ("a", "d1", 10, False), ("c", "d2", 0, True), (None, "d2", 5, False)) == expect
    # Replays with different rows must change nothing.
    assert upsert(1, ("a", "d1", 99, False)) == expect
    assert upsert(0, ("a", "d1", 99, False)) == expect
    # A deleted key comes back; a row may move to another day.
    assert upsert(2, ("c", "d3", 7, False), ("b", "d4", 8, False)) == [("", "d2", 5), ("a", "d1", 10), ("b", "d4", 8), ("c", "d3", 7)]


# ---- schema conformance and plans ------------------------------------------------------

def test_quarantines_account_for_every_distinct_message(spark, odd_dir):
    from cellwise.plans import crm as crm_plans
    from cellwise.plans import forex as fx_plans
    from cellwise.sources.tables import read_table

    ticks = read_table(spark, odd_dir, "tick_log")
    distinct_ticks = ticks.dropDuplicates(["topic", "partition", "offset"]).count()
    assert (fx_plans.decode_ticks(spark, odd_dir).count() + fx_plans.tick_quarantine(spark, odd_dir).count()
            == distinct_ticks)
    reasons = {r.reason for r in fx_plans.tick_quarantine(spark, odd_dir).select("reason").distinct().collect()}
    assert reasons <= {"bad_json", "missing_field", "bad_time", "bad_pair", "bad_price"}

    crm_log = read_table(spark, odd_dir, "crm_log").dropDuplicates(["topic", "partition", "offset"])
    tombstones = crm_log.filter(F.col("value").isNull()).count()
    changes = crm_plans.decode_cdc(spark, odd_dir)
    replicated = changes.filter(F.col("table_name").isin("accounts", "addresses", "devices")).count()
    quarantined = crm_plans.cdc_quarantine(spark, odd_dir)
    assert replicated + quarantined.count() + tombstones == crm_log.count()


def test_conform_schema_names_every_missing_column(spark):
    raw = spark.createDataFrame([("1",)], "msisdn string")
    with pytest.raises(ValueError) as err:
        drops.conform_schema(raw)
    for c in ("tower_id", "up_bytes", "event_datetime"):
        assert c in str(err.value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_product_and_prune_columns(spark, small_dir):
    from cellwise.plans import billing as billing_plans
    from cellwise.plans import cdr as plans

    assert "CartesianProduct" not in _plan(billing_plans.enrich_devices(spark, small_dir))
    summary_plan = _plan(plans.cdr_summary(spark, small_dir))
    assert "website_url" not in summary_plan and "ip_address" not in summary_plan


def test_single_lookup_filter_reaches_the_scan(spark, small_dir):
    from cellwise.plans import messages as plans
    from cellwise.session import run_folder

    path = f"{run_folder(spark, 'lookup-test')}/daily_usage"
    plans.daily_usage(spark, small_dir).write.parquet(path)
    daily_table = spark.read.parquet(path)
    some = daily_table.select("msisdn", "date").first()
    day = some.date.strftime("%Y%m%d")
    found = lookup.usage_for_subscriber(daily_table, some.msisdn, day + "120000", day + "130000")
    assert found.count() >= 1 and found.filter(F.col("msisdn") != some.msisdn).count() == 0
    scan = [line for line in _plan(found).splitlines() if "FileScan" in line][0]
    assert "EqualTo(msisdn," in scan and "GreaterThanOrEqual(date," in scan
    with pytest.raises(ValueError):
        lookup.usage_for_subscriber(daily_table, some.msisdn, "2024-01-01", day + "130000")


def test_rates_are_broadcast_only_under_their_bound(spark):
    from cellwise.sources import sinks

    rates = spark.createDataFrame([(ts("2024-01-01 10:00:00"), {"P": 1.0}), (ts("2024-01-01 11:00:00"), {"P": 2.0})],
                                  "hour_start timestamp, rates map<string,double>")
    hourly = spark.createDataFrame([("27", ts("2024-01-01 10:00:00"), 1.0, 60, 0)],
                                   "msisdn string, hour_start timestamp, hour_cost_zar double, "
                                   "hour_voice_seconds bigint, hour_data_bytes bigint")

    def hinted(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(enrich.enrich_fx(hourly, sinks.broadcast_if_small(rates, 2)))
    assert not hinted(enrich.enrich_fx(hourly, sinks.broadcast_if_small(rates, 1)))


def test_raw_filters_reach_the_scan(spark, small_dir):
    from cellwise.plans import messages as message_plans
    from cellwise.sources.tables import read_table

    topic_scan = [ln for ln in _plan(message_plans.scan_topics(spark, small_dir)).splitlines() if "FileScan" in ln][0]
    assert "PushedFilters: [" in topic_scan and "In(topic, [" in topic_scan
    tables = [read_table(spark, small_dir, name) for name in ("data_drops", "voice_drops", "drop_manifest")]
    file_scans = [ln for ln in _plan(drops.ingest_new_files(*tables)).splitlines() if "FileScan" in ln]
    assert any("StringEndsWith(file_path,.csv)" in ln for ln in file_scans)


QUICK_RESULTS = ["unify_cdr", "cdr_summary", "tower_runs", "hourly_usage", "running_balance",
                 "dedup_offsets", "decode_cdr_data", "daily_usage", "usage_lookup", "cdc_accounts", "crm_dimensions",
                 "ohlcv", "fx_indicators", "enrich_users", "enrich_devices"]


@pytest.mark.parametrize("name", QUICK_RESULTS)
def test_no_window_or_sort_runs_on_a_single_partition(spark, small_dir, name):
    from test_against_sql import CASES

    plan = _plan(CASES[name][0](spark, small_dir))
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan


def test_tables_of_several_window_sizes_use_no_single_partition(spark, small_dir):
    from cellwise.plans import cdr as plans
    from cellwise.plans import forex as fx_plans

    for table in (usage.cdr_summary_multi(plans.unified_cdr(spark, small_dir)), forex.ohlcv_multi(fx_plans.prices(spark, small_dir))):
        assert "SinglePartition" not in _plan(table) and "CartesianProduct" not in _plan(table)


def test_session_windows_never_partition_by_subscriber_alone(spark, small_dir):
    from cellwise.plans import cdr as plans

    plan = _plan(plans.tower_runs(spark, small_dir))
    assert "_piece" in plan
