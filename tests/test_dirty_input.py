"""Malformed messages and extreme amounts, made up for the tests."""

from __future__ import annotations

import json

import pytest
from test_cases import _data_msg, log_rows

from cellwise.operators import daily, drops, messages
from cellwise.sources.tables import DATA_DROPS, VOICE_DROPS

RECEIVED = "2024-01-01 10:00:01"


@pytest.mark.parametrize(("value", "reason"), [
    (json.dumps(_data_msg(up_bytes=12, down_bytes=1)), None),
    (json.dumps(_data_msg(up_bytes=12.0, down_bytes=1)), "bad_number"),
    (json.dumps(_data_msg(up_bytes="12\n", down_bytes=1)), "bad_number"),
    (json.dumps(_data_msg(up_bytes=1, down_bytes=1)) + " trailing text", "bad_json"),
    (json.dumps(_data_msg(up_bytes=1, down_bytes=1, event_datetime="2024-01-01 10:00:00\n")), "bad_time"),
])
def test_strict_decoding(spark, value, reason):
    log = log_rows(spark, [("cdr_data", 0, 0, value, RECEIVED)])
    assert messages.classify_cdr_messages(log).first().reason == reason


def test_largest_amount_gives_null_and_stops_nothing(spark):
    largest = str(2**63 - 1)
    line = ("a/cdr_data_20240101_100000.csv", "27", "1", largest, "1", "video", None, None, "2024-01-01 10:00:00")
    unified = drops.unify_cdr(spark.createDataFrame([line], DATA_DROPS), spark.createDataFrame([], VOICE_DROPS))
    assert [r.bytes for r in unified.collect()] == [None]
    events = spark.createDataFrame([("27", "d", "video", 2**63 - 1, 1, 0)] * 2,
                                   "msisdn string, date string, usage_type string, up long, down long, secs long")
    total = daily.price_daily(daily.sum_daily(events)).first()
    assert total.total_up_bytes is None and total.total_down_bytes == 2 and total.data_cost is None
