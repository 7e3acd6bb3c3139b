"""Files that survive odd text and stopped runs. All rows are made up for the tests."""

from __future__ import annotations

import shutil

import pytest

from cellwise.__main__ import main
from cellwise.plans import cdr, crm, forex, messages
from cellwise.sources.tables import DATA_DROPS, DROP_MANIFEST, VOICE_DROPS

CALL = ("in/cdr_voice_1.csv", "27", "5", "voice", "1", "60", "2024-05-06 10:00:00")


def test_ingest_goes_on_after_a_run_that_stopped_while_recording(spark, tmp_path):
    data, manifest = spark.createDataFrame([], DATA_DROPS), spark.createDataFrame([], DROP_MANIFEST)
    run = lambda *calls: cdr.run_file_ingest(spark, data, spark.createDataFrame(calls, VOICE_DROPS), manifest, str(tmp_path)).count()
    unfinished = tmp_path / "manifest" / "batch=0" / "_temporary"
    unfinished.mkdir(parents=True)
    later = ("in/cdr_voice_2.csv", *CALL[1:])
    assert [run(CALL), run(CALL), run(CALL, later)] == [1, 0, 1]
    assert cdr.read_published(spark, str(tmp_path)).count() == 2


@pytest.mark.parametrize(("job", "log", "batch_result"), [
    ("stream-cdr", "cdr_log", messages.daily_usage), ("stream-ticks", "tick_log", forex.decode_ticks),
    ("stream-crm", "crm_log", crm.cdc_accounts)])
def test_stream_commands_take_what_landed_once(spark, small_dir, tmp_path, capsys, job, log, batch_result):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{small_dir}/{log}.parquet", landing)
    rows = batch_result(spark, small_dir).count()
    for _ in range(2):
        assert main([job, str(landing), f"{tmp_path}/out"]) == 0
        assert f"{job}: {rows} rows" in capsys.readouterr().out
