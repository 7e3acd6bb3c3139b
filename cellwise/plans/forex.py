"""FX quotes: table-level entry points and the FX batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import forex
from cellwise.session import run_folder
from cellwise.sources import sinks
from cellwise.sources.tables import read_table


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return forex.decode_ticks(read_table(spark, base_dir, "tick_log"))[0]


def prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return forex.ticks_to_prices(ticks(spark, base_dir))


def candles(spark: SparkSession, base_dir: str, window_seconds: int = 60) -> DataFrame:
    return forex.ohlcv(prices(spark, base_dir), window_seconds)


def decode_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticks(spark, base_dir)


def tick_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote messages that decoding rejects, one per offset, with the first failing reason:
    bad_json, missing_field, bad_time, bad_pair or bad_price."""
    return forex.decode_ticks(read_table(spark, base_dir, "tick_log"))[1]


def ticks_to_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices(spark, base_dir)


def publish_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid quotes as clean messages, written to a message log and read back."""
    out = run_folder(spark, "publish_ticks")
    sinks.write_message_log(forex.tick_messages(ticks(spark, base_dir)), f"{out}/messages")
    return spark.read.parquet(f"{out}/messages").select("topic", "key", F.col("value").cast("string").alias("value"))


def ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    return candles(spark, base_dir, 60)


def ohlcv_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the candle tables, one for each window size, and return them as one."""
    out = run_folder(spark, "ohlcv_multi")
    return sinks.write_by_window(spark, forex.ohlcv_multi(prices(spark, base_dir), forex.CANDLE_WINDOWS), f"{out}/candles")


def fx_hourly_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return forex.fx_hourly_rates(candles(spark, base_dir, 3600))


def true_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return forex.true_range(candles(spark, base_dir, 60)).select("pair", "window_start", "true_range")


def atr(spark: SparkSession, base_dir: str) -> DataFrame:
    return forex.atr(forex.true_range(candles(spark, base_dir, 60))).select("pair", "window_start", "atr8", "atr21")


def ema(spark: SparkSession, base_dir: str) -> DataFrame:
    return forex.ema(candles(spark, base_dir, 60)).select("pair", "window_start", "open", "ema8", "ema21")


def fx_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return forex.fx_indicators(candles(spark, base_dir, 60))


def run_forex(spark: SparkSession, tick_log: DataFrame, out_dir: str) -> DataFrame:
    """Decode quotes (rejected ones to a quarantine table), replace the candle tables at 60,
    1800 and 3600 s, and the indicator table computed on the one-minute candles only.

    Coarser candles merge the written one-minute table. Returns the indicator table.
    """
    good, rejected = forex.decode_ticks(tick_log)
    sinks.overwrite_parquet(rejected, f"{out_dir}/tick_quarantine")
    one_minute = sinks.materialize(spark, forex.ohlcv(forex.ticks_to_prices(good), 60), f"{out_dir}/candles_60")
    for w in (1800, 3600):
        sinks.overwrite_parquet(forex.merge_candles(one_minute, w), f"{out_dir}/candles_{w}")
    return sinks.materialize(spark, forex.fx_indicators(one_minute), f"{out_dir}/fx_indicators")


def forex_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "forex_job")
    return run_forex(spark, read_table(spark, base_dir, "tick_log"), out)
