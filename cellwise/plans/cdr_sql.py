"""DuckDB statements of the CDR-drop results, over the raw tables as views.

Each constant states one result independently of the Spark code, for tests that compare the
two. The shared CTE ``UNIFIED_CDR_CTE`` builds the unified CDR table.
"""

# Valid time text and integer text, as RE2 patterns.
TIME_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)([+-]\d{2}:\d{2})?$"
INT_RE = r"^-?[0-9]+$"


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{TIME_RE}') THEN try_cast(regexp_extract({col}, '{TIME_RE}', 1) "
            f"|| ' ' || regexp_extract({col}, '{TIME_RE}', 2) AS TIMESTAMP) END")


def _int(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{INT_RE}') THEN try_cast({col} AS BIGINT) END"


def _name(col: str) -> str:
    return f"regexp_extract({col}, '([^/]*)$', 1)"


CONFORM_SCHEMA_SQL = f"""
SELECT msisdn,
       CASE WHEN regexp_matches(tower_id, '{INT_RE}') THEN try_cast(tower_id AS INTEGER) END AS tower_id,
       {_int('up_bytes')} AS up_bytes, {_int('down_bytes')} AS down_bytes,
       data_type, ip_address, website_url, {_ts('event_datetime')} AS event_datetime
FROM data_drops
"""

UNIFIED_CDR_CTE = f"""
data_lines AS (
  SELECT *, {_ts('event_datetime')} AS event_ts, {_int('up_bytes')} AS up_n, {_int('down_bytes')} AS down_n
  FROM data_drops
),
voice_lines AS (
  SELECT *, {_ts('start_time')} AS event_ts, {_int('call_duration_sec')} AS dur_n
  FROM voice_drops
),
cdr AS (
  SELECT event_ts, msisdn, 'data' AS cdr_type, CAST(NULL AS VARCHAR) AS call_type,
         CAST(NULL AS BIGINT) AS duration_sec, up_n + down_n AS bytes, tower_id
  FROM data_lines
  WHERE {_name('file_path')} LIKE '%.csv' AND msisdn IS NOT NULL AND msisdn <> '' AND event_ts IS NOT NULL
  UNION ALL
  SELECT event_ts, msisdn, 'voice', call_type, dur_n, CAST(NULL AS BIGINT), tower_id
  FROM voice_lines
  WHERE {_name('file_path')} LIKE '%.csv' AND msisdn IS NOT NULL AND msisdn <> '' AND event_ts IS NOT NULL
)"""

UNIFY_CDR_SQL = f"""
WITH {UNIFIED_CDR_CTE}
SELECT event_ts, msisdn, cdr_type, call_type, duration_sec, bytes, tower_id FROM cdr
"""


def cdr_summary_sql(window_seconds: int = 900) -> str:
    w = int(window_seconds)
    return f"""
WITH {UNIFIED_CDR_CTE}
SELECT make_timestamp(CAST(floor(epoch_us(event_ts) / ({w} * 1000000.0)) AS BIGINT) * {w} * 1000000) AS window_start,
       msisdn,
       CAST(count(*) FILTER (WHERE cdr_type = 'voice') AS BIGINT) AS voice_count,
       CAST(coalesce(sum(CASE WHEN cdr_type = 'voice' THEN coalesce(duration_sec, 0) END), 0) AS BIGINT) AS voice_seconds,
       CAST(coalesce(sum(CASE WHEN cdr_type = 'data' THEN coalesce(bytes, 0) END), 0) AS BIGINT) AS data_bytes,
       CAST(count(*) AS BIGINT) AS total_records
FROM cdr
GROUP BY 1, 2
"""


CDR_SUMMARY_SQL = cdr_summary_sql(900)

CDR_SUMMARY_MULTI_SQL = " UNION ALL ".join(
    f"SELECT {w} AS window_seconds, * FROM ({cdr_summary_sql(w)})" for w in (900, 1800, 3600))

HOURLY_USAGE_SQL = f"""
WITH {UNIFIED_CDR_CTE}
, h AS (
  SELECT msisdn, date_trunc('hour', event_ts) AS hour_start,
         CAST(sum(CASE WHEN cdr_type = 'voice' THEN duration_sec ELSE 0 END) AS BIGINT) AS hour_voice_seconds,
         CAST(sum(CASE WHEN cdr_type = 'data' THEN bytes ELSE 0 END) AS BIGINT) AS hour_data_bytes
  FROM cdr GROUP BY 1, 2
)
SELECT msisdn, hour_start,
       coalesce(hour_voice_seconds, 0) / 60.0 + coalesce(hour_data_bytes, 0) * 49.0 / 1e9 AS hour_cost_zar,
       hour_voice_seconds, hour_data_bytes
FROM h
"""

RUNNING_BALANCE_SQL = f"""
SELECT msisdn, hour_start, hour_cost_zar,
       sum(hour_cost_zar) OVER (PARTITION BY msisdn ORDER BY hour_start
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance_zar
FROM ({HOURLY_USAGE_SQL})
"""

RATE_USAGE_DECIMAL_SQL = f"""
WITH {UNIFIED_CDR_CTE}
SELECT event_ts, msisdn, cdr_type,
       CASE WHEN cdr_type = 'voice' THEN coalesce(duration_sec, 0) / 60.0
            WHEN cdr_type = 'data' THEN coalesce(bytes, 0) * 49.0 / 1e9 ELSE 0.0 END AS cost_zar
FROM cdr
"""


def tower_runs_sql(max_gap_seconds: int = 1800) -> str:
    return f"""
WITH {UNIFIED_CDR_CTE}
, ordered AS (
  SELECT msisdn, event_ts, tower_id,
         lag(tower_id) OVER w AS prev_tower,
         lag(event_ts) OVER w AS prev_ts,
         row_number() OVER w AS rn
  FROM cdr
  WINDOW w AS (PARTITION BY msisdn ORDER BY event_ts, tower_id NULLS LAST)
), flagged AS (
  SELECT *, CASE WHEN rn = 1 OR prev_tower IS NULL OR (tower_id IS NOT NULL AND tower_id <> prev_tower)
                   OR (floor(epoch(event_ts)) - floor(epoch(prev_ts))) > {int(max_gap_seconds)}
                 THEN 1 ELSE 0 END AS starts
  FROM ordered
)
SELECT msisdn, event_ts, tower_id,
       CAST(sum(starts) OVER (PARTITION BY msisdn ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS run_id
FROM flagged
"""


TOWER_RUNS_SQL = tower_runs_sql(1800)

TOWER_SESSIONS_SQL = f"""
SELECT msisdn, run_id, tower_id, CAST(count(*) AS BIGINT) AS interactions,
       min(event_ts) AS session_start, max(event_ts) AS session_end
FROM ({TOWER_RUNS_SQL})
GROUP BY msisdn, run_id, tower_id
HAVING count(*) >= 3
"""

REJECT_INVALID_DROPS_SQL = f"""
WITH lines AS (
  SELECT file_path, 'data' AS layout, msisdn, event_datetime AS time_text FROM data_drops
  UNION ALL
  SELECT file_path, 'voice', msisdn, start_time FROM voice_drops
), r AS (
  SELECT *, CASE WHEN NOT {_name('file_path')} LIKE '%.csv' THEN 'partial_file'
                 WHEN msisdn IS NULL OR msisdn = '' THEN 'missing_msisdn'
                 WHEN ({_ts('time_text')}) IS NULL THEN 'bad_time' END AS reason
  FROM lines
)
SELECT file_path, layout, msisdn, time_text, reason FROM r WHERE reason IS NOT NULL
"""

ROUTE_BY_FILENAME_SQL = f"""
WITH files AS (SELECT file_path FROM data_drops UNION SELECT file_path FROM voice_drops)
SELECT file_path, {_name('file_path')} AS file_name,
       CASE WHEN lower({_name('file_path')}) LIKE '%voice%' THEN 'voice' ELSE 'data' END AS kind,
       CASE WHEN lower({_name('file_path')}) LIKE '%voice%' THEN 'cdr-voice' ELSE 'cdr-data' END AS topic
FROM files
"""

INGEST_NEW_FILES_SQL = f"""
WITH lines AS (SELECT file_path FROM data_drops UNION ALL SELECT file_path FROM voice_drops)
SELECT file_path,
       CASE WHEN lower({_name('file_path')}) LIKE '%voice%' THEN 'voice' ELSE 'data' END AS kind,
       CAST(count(*) AS BIGINT) AS lines
FROM lines
WHERE {_name('file_path')} LIKE '%.csv' AND file_path NOT IN (SELECT file_path FROM drop_manifest)
GROUP BY file_path
"""

SCAN_CDR_FILES_SQL = f"""
SELECT file_path, {_name('file_path')} AS file_name, 'data' AS layout, msisdn, tower_id, up_bytes, down_bytes,
       data_type, ip_address, website_url, event_datetime, NULL AS call_type, NULL AS dest_nr,
       NULL AS call_duration_sec, NULL AS start_time
FROM data_drops
UNION ALL
SELECT file_path, {_name('file_path')}, 'voice', msisdn, tower_id, NULL, NULL, NULL, NULL, NULL, NULL,
       call_type, dest_nr, call_duration_sec, start_time
FROM voice_drops
"""

DAILY_USAGE_FROM_FILES_SQL = f"""
WITH d AS (
  SELECT coalesce(msisdn, '') AS msisdn, {_ts("coalesce(event_datetime, '')")} AS ts,
         coalesce(data_type, '') AS usage_type,
         {_int("coalesce(up_bytes, '')")} AS up, {_int("coalesce(down_bytes, '')")} AS down, 0 AS secs, file_path
  FROM data_drops
  WHERE NOT lower({_name('file_path')}) LIKE '%voice%'
), v AS (
  SELECT coalesce(msisdn, '') AS msisdn, {_ts("coalesce(start_time, '')")} AS ts,
         CASE WHEN call_type = 'video' THEN 'video_call' ELSE coalesce(call_type, '') END AS usage_type,
         0 AS up, 0 AS down, {_int("coalesce(call_duration_sec, '')")} AS secs, file_path
  FROM voice_drops
  WHERE lower({_name('file_path')}) LIKE '%voice%'
), e AS (
  SELECT * FROM d UNION ALL SELECT * FROM v
), t AS (
  SELECT msisdn, CAST(ts AS DATE) AS date, usage_type,
         CAST(sum(up) AS BIGINT) AS total_up_bytes, CAST(sum(down) AS BIGINT) AS total_down_bytes,
         CAST(sum(secs) AS BIGINT) AS total_call_seconds
  FROM e
  WHERE {_name('file_path')} LIKE '%.csv' AND msisdn <> '' AND ts IS NOT NULL
    AND up IS NOT NULL AND down IS NOT NULL AND secs IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, (total_up_bytes + total_down_bytes) * 49.0 / 1073741824.0 AS data_cost,
       total_call_seconds / 60.0 AS voice_cost
FROM t
"""

_DATA_FIELDS = ["msisdn", "tower_id", "up_bytes", "down_bytes", "data_type", "ip_address", "website_url",
                "event_datetime"]
_VOICE_FIELDS = ["msisdn", "tower_id", "call_type", "dest_nr", "call_duration_sec", "start_time"]


def _string_object(fields) -> str:
    return "json_object(" + ", ".join(f"'{f}', coalesce({f}, '')" for f in fields) + ")"


FILE_INGEST_SQL = f"""
WITH lines AS (
  SELECT file_path, {_string_object(_DATA_FIELDS)} AS value FROM data_drops
  UNION ALL
  SELECT file_path, {_string_object(_VOICE_FIELDS)} FROM voice_drops
)
SELECT file_path,
       CASE WHEN lower({_name('file_path')}) LIKE '%voice%' THEN 'cdr-voice' ELSE 'cdr-data' END AS topic,
       CAST(NULL AS BLOB) AS key, value
FROM lines
WHERE {_name('file_path')} LIKE '%.csv' AND file_path NOT IN (SELECT file_path FROM drop_manifest)
"""

# The streaming ingest publishes the same messages as the batch ingest.
STREAM_FILE_INGEST_SQL = FILE_INGEST_SQL

PUBLISH_MESSAGES_SQL = f"""
SELECT 'cdr_data' AS topic, encode(msisdn) AS key,
       json_object('msisdn', msisdn, 'tower_id', {_int('tower_id')}, 'up_bytes', {_int('up_bytes')},
                   'down_bytes', {_int('down_bytes')}, 'data_type', data_type, 'ip_address', ip_address,
                   'website_url', website_url,
                   'event_datetime', strftime({_ts('event_datetime')}, '%Y-%m-%d %H:%M:%S.%f')) AS value
FROM data_drops
WHERE {_name('file_path')} LIKE '%.csv' AND msisdn IS NOT NULL AND msisdn <> ''
  AND ({_ts('event_datetime')}) IS NOT NULL AND ({_int('tower_id')}) IS NOT NULL
  AND ({_int('up_bytes')}) IS NOT NULL AND ({_int('down_bytes')}) IS NOT NULL
UNION ALL
SELECT 'cdr_voice', encode(msisdn),
       json_object('msisdn', msisdn, 'tower_id', {_int('tower_id')}, 'call_type', call_type, 'dest_nr', dest_nr,
                   'call_duration_sec', {_int('call_duration_sec')},
                   'start_time', strftime({_ts('start_time')}, '%Y-%m-%d %H:%M:%S.%f'))
FROM voice_drops
WHERE {_name('file_path')} LIKE '%.csv' AND msisdn IS NOT NULL AND msisdn <> ''
  AND ({_ts('start_time')}) IS NOT NULL AND ({_int('tower_id')}) IS NOT NULL
  AND ({_int('call_duration_sec')}) IS NOT NULL
"""

EXPORT_CDR_CSV_SQL = f"""
WITH {UNIFIED_CDR_CTE}
SELECT cdr_type AS kind, date_trunc('hour', event_ts) AS hour,
       'cdr_' || cdr_type || '_' || strftime(date_trunc('hour', event_ts), '%Y%m%d_%H%M%S') || '.csv' AS file_name,
       CAST(count(*) AS BIGINT) AS lines
FROM cdr GROUP BY 1, 2
"""

TOWER_MOVES_SQL = f"""
WITH seen AS (
  SELECT msisdn, event_ts, tower_id,
         lag(tower_id) OVER w AS from_tower, lag(event_ts) OVER w AS from_ts
  FROM ({UNIFY_CDR_SQL}) WHERE tower_id IS NOT NULL WINDOW w AS (PARTITION BY msisdn ORDER BY event_ts, tower_id)
)
SELECT CAST(event_ts AS DATE) AS date, from_tower, tower_id AS to_tower, count(*) AS moves, count(DISTINCT msisdn) AS subscribers
FROM seen WHERE from_tower <> tower_id AND epoch(date_trunc('second', event_ts)) - epoch(date_trunc('second', from_ts)) <= 1800
GROUP BY ALL
"""

# Calls in progress are counted at each hour's start and at each call's start, where alone the number can peak.
TOWER_LOAD_SQL = f"""
WITH cdr AS (
  SELECT *, date_trunc('hour', event_ts) AS hour_start FROM ({UNIFY_CDR_SQL}) WHERE tower_id IS NOT NULL
), load AS (
  SELECT tower_id, hour_start, count(DISTINCT msisdn) AS subscribers, count(*) FILTER (cdr_type = 'voice') AS calls,
         CAST(coalesce(sum(bytes) FILTER (cdr_type = 'data'), 0) AS BIGINT) AS data_bytes
  FROM cdr GROUP BY ALL
), calls AS (
  SELECT tower_id, hour_start, epoch_us(event_ts) AS s, epoch_us(event_ts) + least(duration_sec, 10000000000) * 1000000 AS e
  FROM cdr WHERE cdr_type = 'voice' AND duration_sec > 0
), moments AS (
  SELECT tower_id, hour_start, epoch_us(hour_start) AS t FROM load UNION SELECT tower_id, hour_start, s FROM calls
), busy AS (
  SELECT m.tower_id, m.hour_start, m.t, count(c.s) AS n
  FROM moments m LEFT JOIN calls c ON c.tower_id = m.tower_id AND c.s <= m.t AND c.e > m.t GROUP BY ALL
)
SELECT l.*, b.peak_calls FROM load l
JOIN (SELECT tower_id, hour_start, max(n) AS peak_calls FROM busy GROUP BY ALL) b USING (tower_id, hour_start)
"""
