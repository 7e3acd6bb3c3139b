"""Enrichment joins of hourly usage with CRM and FX dimensions.

Hourly usage is already aggregated (one row per subscriber-hour), so a busy subscriber adds
at most one row per hour to the join, not one row per event. The subscriber dimension can be
as large as the subscriber base and is joined by key; only the hourly FX table, one row per
hour, is a broadcast candidate, and only behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def enrich_users(hourly: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Left join to the subscriber dimension on the exact msisdn; NULLs without an account."""
    users = dimensions.select("msisdn", "account_id", "owner_name", "city")
    return hourly.join(users, "msisdn", "left")


def subscriber_devices(dimensions: DataFrame, devices: DataFrame) -> DataFrame:
    """Current devices of the account each msisdn resolves to."""
    owners = dimensions.select("msisdn", "account_id")
    devs = devices.select("account_id", "device_id", "device_name", "device_type", "device_os")
    return owners.join(devs, "account_id", "inner").drop("account_id")


def enrich_devices(hourly: DataFrame, dimensions: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per (hourly row, device of its subscriber); hours without a device appear once."""
    return hourly.join(subscriber_devices(dimensions, devices), "msisdn", "left")


def enrich_fx(hourly: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join to the rates of exactly the same hour; no as-of fill, no conversion."""
    joined = hourly.join(rates.select("hour_start", "rates"), "hour_start", "left")
    return joined.select(*hourly.columns, "rates")


def quoted_currency(pair: Column, home: str = "ZAR") -> Column:
    """The other currency of a six-letter pair with ``home`` on one side; NULL for any other pair."""
    left, right = F.left(pair, F.lit(3)), F.right(pair, F.lit(3))
    return F.when(F.length(pair) == 6, F.when((right == home) & (left != home), left).when((left == home) & (right != home), right))


def known_rates(hourly_candles: DataFrame, hours: DataFrame) -> DataFrame:
    """(hour_start, rates) for each of ``hours``: each quoted pair's last close up to then, however old.

    ``rates`` is an array of (pair, currency, rate), with a NULL rate before the pair's first candle.
    Pairs and hours are few beside the usage, and stay one row per hour.
    """
    quoted = hourly_candles.where(quoted_currency(F.col("pair")).isNotNull())
    pairs = [r[0] for r in quoted.select("pair").distinct().collect()]
    wanted = hours.select(F.explode(F.array(*map(F.lit, pairs)) if pairs else F.array().cast("array<string>")).alias("pair"),
                          "hour_start", F.lit(True).alias("wanted"))
    candles = quoted.select("pair", F.col("window_start").alias("hour_start"), "close")
    rows = wanted.unionByName(candles, allowMissingColumns=True).groupBy("pair", "hour_start").agg(
        F.max("close").alias("close"), F.max("wanted").alias("wanted"))
    last = F.last("close", ignorenulls=True).over(Window.partitionBy("pair").orderBy("hour_start"))
    return rows.withColumn("rate", last).where("wanted").groupBy("hour_start").agg(
        F.collect_list(F.struct("pair", quoted_currency(F.col("pair")).alias("currency"), "rate")).alias("rates"))


def in_currencies(hourly: DataFrame, rates: DataFrame, home: str = "ZAR") -> DataFrame:
    """Hourly cost in each quoted currency. A pair that ends in ``home`` gives the currency's price, so the
    cost is divided by it; one that starts with it multiplies. NULL without a rate or for a rate of 0."""
    rows = hourly.join(rates, "hour_start").select("msisdn", "hour_start", "hour_cost_zar", F.inline("rates"))
    cost = F.when(F.col("pair").startswith(home), F.col("hour_cost_zar") * F.col("rate")).otherwise(
        F.try_divide("hour_cost_zar", "rate"))
    return rows.select("msisdn", "hour_start", "pair", "currency", "rate", cost.alias("cost"))
