"""FX quotes: decoding, candles, hourly rate table and technical indicators.

Candles are grouped aggregates, so a pair holding most of the quotes is combined map-side.
Indicators never put a pair's whole series in one task. Bars are numbered per pair and cut into
blocks of ``BLOCK_BARS``, and each block also gets the last few bars of the one before. All that
looks back a fixed number of bars (the previous close, the ATR) is then a window within a block.

The EMA looks back without end. Within a block the EMA from a zero seed is a closed-form running
sum. Each block maps its seed to the next one's by ``y -> (1-a)^m * y + b``, and such maps fade:
a seed folds the maps of only as many blocks as a double can still tell apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.json import field_of, is_object_text, json_type, scalar_text, with_json
from cellwise.functions.once import evaluate_once
from cellwise.functions.text import floor_to_seconds, format_micros

# Quote time text, first form: 'yyyy-MM-dd HH:mm:ss.f' with 1-6 fraction digits.
TICK_TIME_PRIMARY = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{1,6})\z"
# Quote time text, fallback after removing every 'Z': ISO date, space or 'T', time, optional fraction.
TICK_TIME_ISO = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?\z"

TICK_FIELDS = ("timestamp", "pair_name", "bid_price", "ask_price", "spread")
MAX_PAIR_NAME = 10
PRICE_TYPE = "decimal(10,6)"

CANDLE_WINDOWS = (60, 1800, 3600)
EMA_SPANS = (8, 21)
ATR_PERIODS = (8, 21)
# Bars per block. For any whole span, (1-a)^-BLOCK_BARS fits a double.
BLOCK_BARS = 256
# A seed's share below which it no longer counts.
FADED = 1e-40
CANDLE_COLUMNS = ["pair", "window_start", "open", "high", "low", "close", "volume"]


def _utc(date_part: Column, time_part: Column) -> Column:
    return F.concat(date_part, F.lit(" "), time_part, F.lit("Z")).try_cast("timestamp")


def tick_time(text: Column) -> Column:
    """Quote time as written: the fractional form first, else the ISO form without 'Z'."""
    primary = F.when(text.rlike(TICK_TIME_PRIMARY),
                     _utc(F.regexp_extract(text, TICK_TIME_PRIMARY, 1), F.regexp_extract(text, TICK_TIME_PRIMARY, 2)))
    stripped = F.regexp_replace(text, "Z", "")
    fraction = F.regexp_extract(stripped, TICK_TIME_ISO, 3)
    iso = F.when(stripped.rlike(TICK_TIME_ISO),
                 _utc(F.regexp_extract(stripped, TICK_TIME_ISO, 1),
                      F.concat(F.regexp_extract(stripped, TICK_TIME_ISO, 2), fraction)))
    return F.coalesce(primary, iso)


def decode_ticks(tick_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticks, rejected): typed quotes per distinct offset, and every other message with a reason.

    All five fields must be present and non-null; prices are JSON numbers or numeric strings
    that fit decimal(10,6); the pair name is a string of at most 10 characters. Redelivered
    copies of an offset are identical, so one copy per offset is decoded.
    """
    # Copies are identical, so they are dropped after decoding, on the narrow typed rows
    # rather than on the raw message bytes.
    classified = classify_ticks(tick_log)
    keys = ["topic", "partition", "offset"]
    ticks = classified.filter(F.col("reason").isNull()).select(
        *keys, "ts", "pair_name", "bid_price", "ask_price", "spread").dropDuplicates(keys)
    rejected = classified.filter(F.col("reason").isNotNull()).select(
        *keys, F.col("value").cast("string").alias("value_text"), "reason").dropDuplicates(keys)
    return ticks, rejected


def classify_ticks(messages: DataFrame) -> DataFrame:
    """Each quote message with its typed fields and the first reason it is rejected (or NULL)."""
    extra = [c for c in ("timestamp",) if c in messages.columns]
    keys = ["topic", "partition", "offset", *extra, "value"]
    parsed = with_json(messages)
    # Each field is looked up once; the rules below read these columns.
    fields = parsed.select(
        *keys, is_object_text(F.col("_text"), F.col("_j")).alias("_obj"),
        *[field_of("_j", f"$.{f}").alias(f"_{f}") for f in TICK_FIELDS])
    typed = fields.select(
        *keys, "_obj",
        *[scalar_text(F.col(f"_{f}")).alias(f"_{f}_text") for f in TICK_FIELDS],
        (json_type(F.col("_timestamp")) == "STRING").alias("_ts_is_text"),
        (json_type(F.col("_pair_name")) == "STRING").alias("_pair_is_text"),
    )
    prices = {p: F.col(f"_{p}_text").try_cast(PRICE_TYPE) for p in ("bid_price", "ask_price", "spread")}
    converted = typed.select(
        *keys, "_obj", "_pair_is_text",
        F.greatest(*[F.col(f"_{f}_text").isNull() for f in TICK_FIELDS]).alias("_missing"),
        F.when(F.col("_ts_is_text"), tick_time(F.col("_timestamp_text"))).alias("ts"),
        F.col("_pair_name_text").alias("pair_name"),
        *[c.alias(n) for n, c in prices.items()],
    )
    bad_price = F.greatest(*[F.col(n).isNull() for n in prices])
    reason = (F.when(~F.col("_obj"), F.lit("bad_json"))
              .when(F.col("_missing"), F.lit("missing_field"))
              .when(F.col("ts").isNull(), F.lit("bad_time"))
              .when(~F.coalesce(F.col("_pair_is_text"), F.lit(False)) | (F.length("pair_name") > MAX_PAIR_NAME),
                    F.lit("bad_pair"))
              .when(bad_price, F.lit("bad_price")))
    return evaluate_once(converted.select(*keys, reason.alias("reason"), "ts", "pair_name", *prices),
                         ["reason", "ts", "pair_name", *prices])


def tick_messages(ticks: DataFrame, topic: str = "tick-data") -> DataFrame:
    """Each quote as a clean message (topic, key, value), keyed by pair and minute.

    The value is a JSON object with the time to the microsecond and the prices as numbers.
    """
    minute = F.date_format("ts", "yyyy-MM-dd HH:mm")
    value = F.to_json(F.struct(format_micros(F.col("ts")).alias("timestamp"), "pair_name", "bid_price", "ask_price", "spread"))
    return ticks.select(F.lit(topic).alias("topic"), F.encode(F.concat("pair_name", F.lit("-"), minute), "UTF-8").alias("key"),
                        value.alias("value"))


def ticks_to_prices(ticks: DataFrame, price: str = "mid") -> DataFrame:
    """Candle input: price is the bid/ask mid (or 'bid' / 'ask'), volume 1 per quote, seq the offset."""
    if price == "mid":
        p = (F.col("bid_price") + F.col("ask_price")) / 2
    elif price in ("bid", "ask"):
        p = F.col(f"{price}_price")
    else:
        raise ValueError(f"price must be 'mid', 'bid' or 'ask', not {price!r}")
    return ticks.select(F.col("pair_name").alias("pair"), "ts", F.col("offset").alias("seq"),
                        p.cast("double").alias("price"), F.lit(1.0).alias("volume"))


def ohlcv(prices: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Open, high, low, close and volume per pair and epoch-aligned window; no gap filling.

    Open and close are the first and last price by (ts, seq), so input order never matters.
    """
    order = F.struct("ts", "seq")
    return (
        prices.filter(F.col("price").isNotNull())
        .withColumn("window_start", floor_to_seconds(F.col("ts"), window_seconds))
        .groupBy("pair", "window_start")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("volume").cast("double").alias("volume"),
        )
    )


def merge_candles(candles: DataFrame, window_seconds: int) -> DataFrame:
    """Coarser candles from finer ones: first open, last close, highest high, lowest low."""
    return (
        candles.withColumn("_fine_start", F.col("window_start"))
        .withColumn("window_start", floor_to_seconds(F.col("window_start"), window_seconds))
        .groupBy("pair", "window_start")
        .agg(
            F.min_by("open", "_fine_start").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "_fine_start").alias("close"),
            F.sum("volume").alias("volume"),
        )
    )


def ohlcv_multi(prices: DataFrame, window_sizes: Sequence[int] = CANDLE_WINDOWS) -> DataFrame:
    """Candles at several sizes tagged with ``window_seconds``; coarse sizes merge the finest."""
    sizes = sorted(set(int(w) for w in window_sizes))
    finest = ohlcv(prices, sizes[0])
    parts = []
    for w in sizes:
        if w == sizes[0]:
            part = finest
        elif w % sizes[0] == 0:
            part = merge_candles(finest, w)
        else:
            part = ohlcv(prices, w)
        parts.append(part.select(F.lit(w).alias("window_seconds"), *CANDLE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fx_hourly_rates(hourly_candles: DataFrame) -> DataFrame:
    """One row per hour with a candle: a map from each pair traded that hour to its close."""
    return hourly_candles.groupBy(F.col("window_start").alias("hour_start")).agg(
        F.map_from_entries(F.collect_list(F.struct("pair", "close"))).alias("rates"))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys written null-safe: no inferred filters, so a right side derived
    from the left keeps the same subtree and its shuffle is reused."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def number_bars(candles: DataFrame, bar_seconds: int = 60, block_bars: int = BLOCK_BARS) -> DataFrame:
    """Add ``_bar``, the candle's position in its pair's whole series (from 0).

    Counted in two levels: the position inside a span of time that holds ``block_bars`` bars at
    most, plus the bars of all earlier spans from a window over one row per pair and span.
    """
    span = F.floor(F.unix_seconds("window_start") / F.lit(int(bar_seconds) * int(block_bars)))
    numbered = candles.withColumn("_span", span).withColumn(
        "_at", F.row_number().over(Window.partitionBy("pair", "_span").orderBy("window_start")) - 1)
    counts = numbered.groupBy("pair", "_span").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("pair").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("pair", "_span", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return _join_on_keys(numbered, counts, ["pair", "_span"]).withColumn(
        "_bar", F.col("_before") + F.col("_at")).drop("_before", "_span", "_at")


def _block_of(bar: Column, block_bars: int) -> Column:
    return F.floor(bar / F.lit(block_bars))


def _with_ranges(numbered: DataFrame, periods: Sequence[int], block_bars: int) -> DataFrame:
    """Add ``_block``, the true range unless it is there, and its mean over each of ``periods``."""
    own = _block_of(F.col("_bar"), block_bars)
    reached = _block_of(F.col("_bar") + max([1, *periods]), block_bars)
    bars = numbered.withColumn("_own", own).withColumn("_block", F.explode(F.sequence(own, reached)))
    in_order = Window.partitionBy("pair", "_block").orderBy("_bar")
    if "true_range" not in numbered.columns:
        high, low, before = F.col("high"), F.col("low"), F.lag("close").over(in_order)
        # The greatest of these skips the distances of a pair's first bar, which are null. The first bar that a
        # block was passed lacks its previous close too, but no mean of the block's own bars reaches back to it.
        bars = bars.withColumn("true_range", F.greatest(high - low, F.abs(high - before), F.abs(low - before)))
    for n in periods:
        bars = bars.withColumn(f"atr{n}", F.avg("true_range").over(in_order.rowsBetween(1 - n, 0)))
    return bars.where("_block = _own").drop("_own")


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def true_range(candles: DataFrame, bar_seconds: int = 60, block_bars: int = BLOCK_BARS) -> DataFrame:
    """Largest of high - low and the distances of high and low from the previous close.

    The previous candle is the pair's preceding bar however far back; the first candle of a
    pair has high - low.
    """
    return _drop_helpers(_with_ranges(number_bars(candles, bar_seconds), (), block_bars))


def atr(ranges: DataFrame, periods: Sequence[int] = ATR_PERIODS, bar_seconds: int = 60,
        block_bars: int = BLOCK_BARS) -> DataFrame:
    """Simple mean of true range over the current and up to n-1 preceding candles (no NULLs)."""
    return _drop_helpers(_with_ranges(number_bars(ranges, bar_seconds), periods, block_bars))


def _next_seed(kept: float) -> Callable[[Column, Column], Column]:
    return lambda seed, end: seed * F.lit(kept) + end


def _with_ema(numbered: DataFrame, spans: Sequence[int], value: str, block_bars: int) -> DataFrame:
    x = F.col(value)
    if "_block" not in numbered.columns:
        numbered = numbered.withColumn("_block", _block_of(F.col("_bar"), block_bars))
    k = F.col("_bar") - F.col("_block") * block_bars
    so_far = (Window.partitionBy("pair", "_block").orderBy("_bar")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # What stays of an average per bar. A span of one bar keeps nothing: that average is the value itself.
    keeps = {span: 1.0 - 2.0 / (span + 1) for span in spans if span > 1}
    # EMA from a zero seed inside the block: L_k = q^k * sum_{j<=k} a * x_j * q^-j.
    bars = numbered.withColumns({f"_local{span}": F.pow(F.lit(q), k) * F.sum((1.0 - q) * x * F.pow(F.lit(q), -k)).over(so_far)
                                 for span, q in keeps.items()} | {f"ema{span}": x for span in spans if span <= 1})
    if not keeps:
        return bars
    # One row per block: its first value and its last local value per span. Only a pair's last block isn't full.
    blocks = bars.groupBy("pair", "_block").agg(
        F.min_by(x, "_bar").alias("_first"), *[F.max_by(f"_local{span}", "_bar").alias(f"_end{span}") for span in keeps])
    by_block = Window.partitionBy("pair").orderBy("_block")
    seeds = ["pair", "_block"]
    for span, q in keeps.items():
        earlier = by_block.rowsBetween(-math.ceil(math.log(FADED) / math.log(q) / block_bars), -1)
        # The seed before bar 0 is its own value, which makes ema[0] = x[0].
        seeds.append(F.aggregate(F.collect_list(f"_end{span}").over(earlier),
                                 F.coalesce(F.first("_first").over(earlier), "_first"),
                                 _next_seed(q**block_bars)).alias(f"_seed{span}"))
    joined = _join_on_keys(bars, blocks.select(*seeds), ["pair", "_block"])
    joined = joined.withColumns({f"ema{span}": F.pow(F.lit(q), k + 1) * F.col(f"_seed{span}") + F.col(f"_local{span}")
                                 for span, q in keeps.items()})
    return joined.drop(*[c for c in joined.columns if c.startswith(("_local", "_seed"))])


def ema(candles: DataFrame, spans: Sequence[int] = EMA_SPANS, value: str = "open",
        bar_seconds: int = 60, block_bars: int = BLOCK_BARS) -> DataFrame:
    """Exponential moving averages of ``value`` per pair, counting bars, not elapsed time.

    With a = 2 / (span + 1): ema[0] = x[0], ema[i] = a * x[i] + (1 - a) * ema[i-1].
    ``bar_seconds`` is the candle width.
    """
    return _drop_helpers(_with_ema(number_bars(candles, bar_seconds), spans, value, block_bars))


def fx_indicators(candles: DataFrame, bar_seconds: int = 60) -> DataFrame:
    """One-minute candles with ema8, ema21 (of the open), atr8 and atr21.

    The bars are numbered and cut into blocks once, for all of these.
    """
    bars = _with_ranges(number_bars(candles, bar_seconds), ATR_PERIODS, BLOCK_BARS)
    return _with_ema(bars, EMA_SPANS, "open", BLOCK_BARS).select(*CANDLE_COLUMNS, "ema8", "ema21", "atr8", "atr21")
