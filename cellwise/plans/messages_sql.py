"""DuckDB statements of the CDR message-log and usage-lookup results.

``CLASSIFIED_CTE`` states the per-receipt rules independently of the Spark code: offset dedup
by receive order, routing by topic, JSON decoding and the ordered reject reasons.
"""

from cellwise.plans.cdr_sql import DAILY_USAGE_FROM_FILES_SQL, INT_RE, TIME_RE


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{TIME_RE}') THEN try_cast(regexp_extract({col}, '{TIME_RE}', 1) "
            f"|| ' ' || regexp_extract({col}, '{TIME_RE}', 2) AS TIMESTAMP) END")


def _present(f: str) -> str:
    return f"(json_type(js, '$.{f}') IS NOT NULL)"


def _text(f: str) -> str:
    return f"json_extract_string(js, '$.{f}')"


def _is_str(f: str) -> str:
    return f"coalesce(json_type(js, '$.{f}') = 'VARCHAR', false)"


def _long(f: str) -> str:
    t = _text(f)
    return f"(CASE WHEN regexp_matches({t}, '{INT_RE}') THEN try_cast({t} AS BIGINT) END)"


def _bad_amount(f: str) -> str:
    return f"({_present(f)} AND {_long(f)} IS NULL)"


CLASSIFIED_CTE = f"""
base AS (
  SELECT topic, "partition", "offset", received_at, value,
         max("offset") OVER (PARTITION BY topic, "partition" ORDER BY received_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM cdr_log
), j AS (
  SELECT *,
         CASE WHEN topic IN ('cdr_data', 'cdr-data') THEN 'data'
              WHEN topic IN ('cdr_voice', 'cdr-voice') THEN 'voice' END AS route,
         coalesce("offset" <= prev_max, false) AS dup,
         CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS js
  FROM base
), f AS (
  SELECT *,
         CASE WHEN route = 'data' THEN {_present('event_datetime')} ELSE {_present('start_time')} END AS time_present,
         CASE WHEN route = 'data' THEN {_text('event_datetime')} ELSE {_text('start_time')} END AS time_text,
         CASE WHEN route = 'data' THEN {_is_str('event_datetime')} ELSE {_is_str('start_time')} END AS time_is_str,
         CASE WHEN route = 'data' THEN {_present('data_type')} ELSE {_present('call_type')} END AS type_present,
         CASE WHEN route = 'data' THEN {_is_str('data_type')} ELSE {_is_str('call_type')} END AS type_is_str,
         CASE WHEN route = 'data' THEN {_bad_amount('up_bytes')} OR {_bad_amount('down_bytes')}
              ELSE {_bad_amount('call_duration_sec')} END AS bad_amount,
         {_is_str('msisdn')} AND coalesce({_text('msisdn')}, '') <> '' AS msisdn_ok
  FROM j
), classified AS (
  SELECT topic, "partition", "offset", received_at, route,
         CASE WHEN dup THEN 'duplicate'
              WHEN route IS NULL THEN 'unknown_topic'
              WHEN js IS NULL THEN 'bad_json'
              WHEN bad_amount THEN 'bad_number'
              WHEN NOT msisdn_ok OR NOT time_present OR coalesce(time_text, '') = '' THEN 'missing_field'
              WHEN NOT time_is_str OR ({_ts('time_text')}) IS NULL THEN 'bad_time'
              WHEN type_present AND NOT type_is_str THEN 'bad_type' END AS reason,
         {_text('msisdn')} AS msisdn,
         {_ts('time_text')} AS event_ts,
         CASE WHEN route = 'data' THEN CASE WHEN type_present THEN {_text('data_type')} ELSE 'unknown' END
              ELSE CASE WHEN type_present THEN {_text('call_type')} ELSE 'voice' END END AS type_text,
         CASE WHEN route = 'data' THEN coalesce({_long('up_bytes')}, 0) END AS up_bytes,
         CASE WHEN route = 'data' THEN coalesce({_long('down_bytes')}, 0) END AS down_bytes,
         CASE WHEN route = 'voice' THEN coalesce({_long('call_duration_sec')}, 0) END AS call_duration_sec,
         {_text('tower_id')} AS tower_id
  FROM f
)"""

ROUTE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", received_at,
       CASE WHEN topic IN ('cdr_data', 'cdr-data') THEN 'data'
            WHEN topic IN ('cdr_voice', 'cdr-voice') THEN 'voice' END AS route
FROM cdr_log
"""

DEDUP_OFFSETS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT topic, "partition", "offset", received_at FROM j WHERE NOT dup
"""

DECODE_CDR_DATA_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT topic, "partition", "offset", msisdn, event_ts, CAST(event_ts AS DATE) AS event_date,
       type_text AS data_type, up_bytes, down_bytes, tower_id
FROM classified WHERE reason IS NULL AND route = 'data'
"""

DECODE_CDR_VOICE_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT topic, "partition", "offset", msisdn, event_ts AS start_ts, CAST(event_ts AS DATE) AS start_date,
       type_text AS call_type, call_duration_sec, tower_id
FROM classified WHERE reason IS NULL AND route = 'voice'
"""

REJECT_INVALID_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT topic, "partition", "offset", received_at, reason FROM classified WHERE reason IS NOT NULL
"""

INGEST_STATS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE reason = 'duplicate') AS BIGINT) AS duplicates,
       CAST(count(*) FILTER (WHERE reason IS NULL AND route = 'data') AS BIGINT) AS data_records,
       CAST(count(*) FILTER (WHERE reason IS NULL AND route = 'voice') AS BIGINT) AS voice_records,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS writes,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'duplicate') AS BIGINT) AS failures
FROM classified
"""

RATE_USAGE_BINARY_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT topic, "partition", "offset", route AS kind,
       CASE WHEN route = 'data' THEN (up_bytes + down_bytes) * 49.0 / 1073741824.0
            ELSE call_duration_sec / 60.0 END AS cost_zar
FROM classified WHERE reason IS NULL
"""

USAGE_EVENTS_CTE = f"""{CLASSIFIED_CTE},
events AS (
  SELECT topic, "partition", "offset", received_at, msisdn, CAST(event_ts AS DATE) AS date,
         CASE WHEN route = 'voice' AND type_text = 'video' THEN 'video_call' ELSE type_text END AS usage_type,
         type_text AS raw_type,
         CASE WHEN route = 'data' THEN up_bytes ELSE 0 END AS up,
         CASE WHEN route = 'data' THEN down_bytes ELSE 0 END AS down,
         CASE WHEN route = 'voice' THEN call_duration_sec ELSE 0 END AS secs
  FROM classified WHERE reason IS NULL
)"""

DAILY_TOTALS_CTE = f"""{USAGE_EVENTS_CTE},
daily AS (
  SELECT msisdn, date, usage_type,
         CAST(sum(up) AS BIGINT) AS total_up_bytes, CAST(sum(down) AS BIGINT) AS total_down_bytes,
         CAST(sum(secs) AS BIGINT) AS total_call_seconds
  FROM events GROUP BY 1, 2, 3
)"""

DAILY_USAGE_SQL = f"""
WITH {DAILY_TOTALS_CTE}
SELECT *, (total_up_bytes + total_down_bytes) * 49.0 / 1073741824.0 AS data_cost,
       total_call_seconds / 60.0 AS voice_cost
FROM daily
"""

DAILY_USAGE_LATEST_SQL = f"""
WITH {USAGE_EVENTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msisdn, date, raw_type
                               ORDER BY received_at DESC, topic DESC, "partition" DESC, "offset" DESC) AS rn
  FROM events
)
SELECT msisdn, date, raw_type AS usage_type, up AS total_up_bytes, down AS total_down_bytes,
       secs AS total_call_seconds, (up + down) * 49.0 / 1073741824.0 AS data_cost, secs / 60.0 AS voice_cost
FROM ranked WHERE rn = 1
"""

CATEGORIZE_USAGE_SQL = f"""
WITH {DAILY_TOTALS_CTE}
SELECT msisdn, date, usage_type,
       CASE WHEN lower(usage_type) IN ('voice', 'video_call') THEN 'call' ELSE 'data' END AS category,
       CASE WHEN lower(usage_type) IN ('voice', 'video_call') THEN 'seconds' ELSE 'bytes' END AS measure,
       CAST(CASE WHEN lower(usage_type) IN ('voice', 'video_call') THEN coalesce(total_call_seconds, 0)
                 ELSE coalesce(total_up_bytes, 0) + coalesce(total_down_bytes, 0) END AS BIGINT) AS total,
       strftime(date, '%Y-%m-%d') || ' 00:00:00' AS start_time
FROM daily
"""

VALIDATED_CTE = """
validated AS (
  SELECT request_id, msisdn, start_time, end_time,
         CASE WHEN regexp_matches(start_time, '^[0-9]{14}$') THEN try_strptime(start_time, '%Y%m%d%H%M%S') END AS s,
         CASE WHEN regexp_matches(end_time, '^[0-9]{14}$') THEN try_strptime(end_time, '%Y%m%d%H%M%S') END AS e
  FROM usage_requests
), labelled AS (
  SELECT *, CASE WHEN msisdn IS NULL OR msisdn = '' OR start_time IS NULL OR start_time = ''
                      OR end_time IS NULL OR end_time = '' THEN 'missing_parameter'
                 WHEN s IS NULL OR e IS NULL THEN 'bad_format'
                 WHEN s > e THEN 'start_after_end' ELSE 'ok' END AS status
  FROM validated
)"""

VALIDATE_REQUESTS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN CAST(s AS DATE) END AS start_date,
       CASE WHEN status = 'ok' THEN CAST(e AS DATE) END AS end_date
FROM labelled
"""

USAGE_REPORT_SQL = f"""
WITH {DAILY_TOTALS_CTE}, {VALIDATED_CTE},
entries AS (
  SELECT l.request_id,
         struct_pack(
           category := CASE WHEN lower(d.usage_type) IN ('voice', 'video_call') THEN 'call' ELSE 'data' END,
           usage_type := d.usage_type,
           total := CAST(CASE WHEN lower(d.usage_type) IN ('voice', 'video_call')
                              THEN coalesce(d.total_call_seconds, 0)
                              ELSE coalesce(d.total_up_bytes, 0) + coalesce(d.total_down_bytes, 0) END AS BIGINT),
           measure := CASE WHEN lower(d.usage_type) IN ('voice', 'video_call') THEN 'seconds' ELSE 'bytes' END,
           start_time := strftime(d.date, '%Y-%m-%d') || ' 00:00:00') AS e
  FROM labelled l JOIN daily d ON d.msisdn = l.msisdn AND d.date BETWEEN CAST(l.s AS DATE) AND CAST(l.e AS DATE)
  WHERE l.status = 'ok'
)
SELECT l.request_id, l.msisdn, l.start_time, l.end_time,
       coalesce(list(en.e ORDER BY en.e.start_time, en.e.usage_type) FILTER (WHERE en.e IS NOT NULL), []) AS usage,
       CAST(count(en.e) AS INTEGER) AS count
FROM labelled l LEFT JOIN entries en ON en.request_id = l.request_id
WHERE l.status = 'ok'
GROUP BY l.request_id, l.msisdn, l.start_time, l.end_time
"""

REQUEST_REJECTIONS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT request_id, msisdn, start_time, end_time, status FROM labelled WHERE status <> 'ok'
"""

USAGE_LOOKUP_SQL = f"""
WITH {DAILY_TOTALS_CTE}, {VALIDATED_CTE}
SELECT l.request_id, d.msisdn, d.date, d.usage_type, d.total_up_bytes, d.total_down_bytes, d.total_call_seconds
FROM labelled l JOIN daily d
  ON d.msisdn = l.msisdn AND d.date BETWEEN CAST(l.s AS DATE) AND CAST(l.e AS DATE)
WHERE l.status = 'ok'
"""

SCAN_TOPICS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       decode(key) AS key, decode(value) AS value, "timestamp"
FROM cdr_log
WHERE topic IN ('cdr_data', 'cdr_voice', 'cdr-data', 'cdr-voice')
"""

# The streaming archive holds every accepted message in the unified CDR shape.
CDR_ARCHIVE_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT topic, "partition", "offset", event_ts, msisdn, route AS cdr_type,
       CASE WHEN route = 'voice' THEN type_text END AS call_type,
       CASE WHEN route = 'voice' THEN call_duration_sec END AS duration_sec,
       CASE WHEN route = 'data' THEN up_bytes + down_bytes END AS bytes,
       tower_id
FROM classified WHERE reason IS NULL
"""

FEED_USAGE_SQL = DAILY_USAGE_SQL.replace("FROM cdr_log", "FROM (SELECT * FROM cdr_log WHERE topic IN ('cdr_data', 'cdr_voice'))")

USAGE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT *, total_up_bytes + total_down_bytes AS b FROM ({DAILY_USAGE_FROM_FILES_SQL})),
     m AS (SELECT *, total_up_bytes + total_down_bytes AS b FROM ({FEED_USAGE_SQL}))
SELECT msisdn, date, usage_type,
       CASE WHEN m.b IS NULL THEN 'files_only' WHEN f.b IS NULL THEN 'feed_only'
            WHEN f.b = m.b AND f.total_call_seconds = m.total_call_seconds THEN 'equal' ELSE 'differs' END AS status,
       CAST(coalesce(f.b, 0) AS BIGINT) AS file_bytes, CAST(coalesce(m.b, 0) AS BIGINT) AS feed_bytes,
       CAST(coalesce(f.total_call_seconds, 0) AS BIGINT) AS file_seconds, CAST(coalesce(m.total_call_seconds, 0) AS BIGINT) AS feed_seconds
FROM f FULL JOIN m USING (msisdn, date, usage_type)
"""
