"""DuckDB statements of the FX results: decoded ticks, candles and indicators.

The EMA is stated directly as its recursion, folded over each candle's full history with
``list_reduce`` (whose first element seeds the fold, so ema[0] = open[0]).
"""

PRIMARY_RE = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}\.\d{1,6})$"
ISO_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?$"

TICKS_CTE = f"""
d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM tick_log
), j AS (
  SELECT topic, "partition", "offset",
         CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS js
  FROM d
), f AS (
  SELECT *, json_extract_string(js, '$.timestamp') AS tt,
         replace(json_extract_string(js, '$.timestamp'), 'Z', '') AS tz
  FROM j
), p AS (
  SELECT topic, "partition", "offset",
         coalesce(
           CASE WHEN regexp_matches(tt, '{PRIMARY_RE}') THEN try_cast(regexp_extract(tt, '{PRIMARY_RE}', 1) || ' '
                || regexp_extract(tt, '{PRIMARY_RE}', 2) AS TIMESTAMP) END,
           CASE WHEN regexp_matches(tz, '{ISO_RE}') THEN try_cast(regexp_extract(tz, '{ISO_RE}', 1) || ' '
                || regexp_extract(tz, '{ISO_RE}', 2) || substr(regexp_extract(tz, '{ISO_RE}', 3), 1, 7) AS TIMESTAMP) END
         ) AS ts,
         json_extract_string(js, '$.pair_name') AS pair_name,
         coalesce(json_type(js, '$.pair_name') = 'VARCHAR', false) AS pair_is_str,
         coalesce(json_type(js, '$.timestamp') = 'VARCHAR', false) AS ts_is_str,
         try_cast(json_extract_string(js, '$.bid_price') AS DECIMAL(10, 6)) AS bid_price,
         try_cast(json_extract_string(js, '$.ask_price') AS DECIMAL(10, 6)) AS ask_price,
         try_cast(json_extract_string(js, '$.spread') AS DECIMAL(10, 6)) AS spread,
         js
  FROM f
), ticks AS (
  SELECT topic, "partition", "offset", ts, pair_name, bid_price, ask_price, spread
  FROM p
  WHERE js IS NOT NULL AND ts_is_str AND ts IS NOT NULL AND pair_is_str AND length(pair_name) <= 10
    AND bid_price IS NOT NULL AND ask_price IS NOT NULL AND spread IS NOT NULL
), prices AS (
  SELECT pair_name AS pair, ts, "offset" AS seq, CAST(bid_price + ask_price AS DOUBLE) / 2 AS price, 1.0 AS volume
  FROM ticks
)"""

TICK_QUARANTINE_SQL = f"""
WITH {TICKS_CTE},
r AS (
  SELECT topic, "partition", "offset",
         CASE WHEN js IS NULL THEN 'bad_json'
              WHEN json_extract_string(js, '$.timestamp') IS NULL OR json_extract_string(js, '$.pair_name') IS NULL
                   OR json_extract_string(js, '$.bid_price') IS NULL OR json_extract_string(js, '$.ask_price') IS NULL
                   OR json_extract_string(js, '$.spread') IS NULL THEN 'missing_field'
              WHEN NOT ts_is_str OR ts IS NULL THEN 'bad_time'
              WHEN NOT pair_is_str OR length(pair_name) > 10 THEN 'bad_pair'
              WHEN bid_price IS NULL OR ask_price IS NULL OR spread IS NULL THEN 'bad_price' END AS reason
  FROM p
)
SELECT topic, "partition", "offset", reason FROM r WHERE reason IS NOT NULL
"""

DECODE_TICKS_SQL = f"""
WITH {TICKS_CTE}
SELECT * FROM ticks
"""

TICKS_TO_PRICES_SQL = f"""
WITH {TICKS_CTE}
SELECT * FROM prices
"""


def ohlcv_cte(window_seconds: int) -> str:
    w = int(window_seconds)
    return f"""{TICKS_CTE},
b AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / ({w} * 1000000.0)) AS BIGINT) * {w} * 1000000) AS window_start
  FROM prices
), candles AS (
  SELECT pair, window_start,
         arg_min(price, struct_pack(t := ts, s := seq)) AS open,
         max(price) AS high, min(price) AS low,
         arg_max(price, struct_pack(t := ts, s := seq)) AS close,
         sum(volume) AS volume
  FROM b GROUP BY pair, window_start
)"""


def ohlcv_sql(window_seconds: int = 60) -> str:
    return f"WITH {ohlcv_cte(window_seconds)} SELECT * FROM candles"


OHLCV_SQL = ohlcv_sql(60)

OHLCV_MULTI_SQL = " UNION ALL ".join(
    f"SELECT {w} AS window_seconds, * FROM ({ohlcv_sql(w)})" for w in (60, 1800, 3600))

FX_HOURLY_RATES_SQL = f"""
WITH {ohlcv_cte(3600)}
SELECT window_start AS hour_start, map(list(pair ORDER BY pair), list(close ORDER BY pair)) AS rates
FROM candles GROUP BY window_start
"""

INDICATORS_CTE = f"""{ohlcv_cte(60)},
tr AS (
  SELECT *, CASE WHEN lag(close) OVER w IS NULL THEN high - low
                 ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END
              AS true_range
  FROM candles WINDOW w AS (PARTITION BY pair ORDER BY window_start)
), ind AS (
  SELECT *,
         list_reduce(list(open) OVER (PARTITION BY pair ORDER BY window_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     lambda acc, x: (2.0 / 9) * x + (1 - 2.0 / 9) * acc) AS ema8,
         list_reduce(list(open) OVER (PARTITION BY pair ORDER BY window_start
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     lambda acc, x: (2.0 / 22) * x + (1 - 2.0 / 22) * acc) AS ema21,
         avg(true_range) OVER (PARTITION BY pair ORDER BY window_start ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS atr8,
         avg(true_range) OVER (PARTITION BY pair ORDER BY window_start ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS atr21
  FROM tr
)"""

TRUE_RANGE_SQL = f"WITH {INDICATORS_CTE} SELECT pair, window_start, true_range FROM ind"
ATR_SQL = f"WITH {INDICATORS_CTE} SELECT pair, window_start, atr8, atr21 FROM ind"
EMA_SQL = f"WITH {INDICATORS_CTE} SELECT pair, window_start, open, ema8, ema21 FROM ind"
FX_INDICATORS_SQL = f"""
WITH {INDICATORS_CTE}
SELECT pair, window_start, open, high, low, close, volume, ema8, ema21, atr8, atr21 FROM ind
"""

PUBLISH_TICKS_SQL = f"""
SELECT 'tick-data' AS topic, encode(pair_name || '-' || strftime(ts, '%Y-%m-%d %H:%M')) AS key,
       '{{"timestamp":"' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f') || '","pair_name":' || to_json(pair_name)
       || ',"bid_price":' || CAST(bid_price AS VARCHAR) || ',"ask_price":' || CAST(ask_price AS VARCHAR)
       || ',"spread":' || CAST(spread AS VARCHAR) || '}}' AS value
FROM ({DECODE_TICKS_SQL})
"""
