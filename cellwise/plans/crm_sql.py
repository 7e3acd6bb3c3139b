"""DuckDB statements of the CRM replication results.

``CHANGES_CTE`` unwraps each distinct message of the change log (bare or under ``payload``);
replicas keep each key's last change by offset and drop keys whose last change is a delete.
"""

CHANGES_CTE = """
d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM crm_log
), j AS (
  SELECT *, CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(decode(value))
                      AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS js
  FROM d
), s AS (
  SELECT *, CASE WHEN json_type(js, '$.op') IS NOT NULL AND json_type(js, '$.source') IS NOT NULL THEN 'bare'
                 WHEN json_type(js, '$.payload.op') IS NOT NULL AND json_type(js, '$.payload.source') IS NOT NULL
                 THEN 'wrapped' END AS shape
  FROM j
), e AS (
  SELECT topic, "partition", "offset", shape,
         CASE WHEN shape = 'bare' THEN js ELSE json_extract(js, '$.payload') END AS env
  FROM s WHERE shape IS NOT NULL
), changes AS (
  SELECT topic, "partition", "offset", shape, env,
         json_extract_string(env, '$.op') AS op,
         json_extract_string(env, '$.source.table') AS table_name,
         coalesce(json_type(env, '$.after'), 'NULL') <> 'NULL' AS has_after,
         json_extract(env, '$.ts_ms') AS ts_ms_json
  FROM e
)"""

CDC_QUARANTINE_SQL = f"""
WITH {CHANGES_CTE}
SELECT topic, "partition", "offset", 'unparsable' AS reason FROM s WHERE value IS NOT NULL AND shape IS NULL
UNION ALL
SELECT topic, "partition", "offset", 'unknown_table' FROM changes
WHERE table_name IS NULL OR table_name NOT IN ('accounts', 'addresses', 'devices')
"""

DECODE_CDC_SQL = f"""
WITH {CHANGES_CTE}
SELECT topic, "partition", "offset", op, table_name, shape,
       CASE WHEN table_name IN ('accounts', 'addresses')
            THEN CAST(json_extract_string(env, CASE WHEN has_after THEN '$.after.account_id' ELSE '$.before.account_id' END) AS BIGINT)
            WHEN table_name = 'devices'
            THEN CAST(json_extract_string(env, CASE WHEN has_after THEN '$.after.device_id' ELSE '$.before.device_id' END) AS BIGINT)
       END AS key_id,
       make_timestamp(CAST(json_extract_string(env, CASE WHEN has_after THEN '$.after.modified_ts'
                                                    ELSE '$.before.modified_ts' END) AS BIGINT)) AS modified_ts,
       CAST(json_extract_string(env, '$.ts_ms') AS BIGINT) AS event_ms
FROM changes
"""


def replica_sql(table: str, key: str, columns: list[tuple[str, str]], deletes: str = "apply") -> str:
    """Current rows of one table: each key's last (c, u, r[, d]) change in offset order."""
    ops = "('c', 'u', 'r', 'd')" if deletes == "apply" else "('c', 'u', 'r')"
    key_expr = (f"CAST(json_extract_string(env, CASE WHEN has_after THEN '$.after.{key}' "
                f"ELSE '$.before.{key}' END) AS BIGINT)")
    cols = []
    for name, sql_type in columns:
        if name == "modified_ts":
            cols.append(f"make_timestamp(CAST(json_extract_string(env, '$.after.modified_ts') AS BIGINT)) AS modified_ts")
        else:
            cols.append(f"CAST(json_extract_string(env, '$.after.{name}') AS {sql_type}) AS {name}")
    return f"""
WITH {CHANGES_CTE},
t AS (
  SELECT *, {key_expr} AS k,
         row_number() OVER (PARTITION BY {key_expr} ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM changes WHERE table_name = '{table}' AND op IN {ops}
)
SELECT {', '.join(cols)}, op AS cdc_operation
FROM t WHERE rn = 1 AND op <> 'd'
"""


ACCOUNT_COLUMNS = [("account_id", "BIGINT"), ("owner_name", "VARCHAR"), ("email", "VARCHAR"),
                   ("phone_number", "VARCHAR"), ("modified_ts", "TIMESTAMP")]
ADDRESS_COLUMNS = [("account_id", "BIGINT"), ("street_address", "VARCHAR"), ("city", "VARCHAR"),
                   ("state", "VARCHAR"), ("postal_code", "VARCHAR"), ("country", "VARCHAR"),
                   ("modified_ts", "TIMESTAMP")]
DEVICE_COLUMNS = [("device_id", "BIGINT"), ("account_id", "BIGINT"), ("device_name", "VARCHAR"),
                  ("device_type", "VARCHAR"), ("device_os", "VARCHAR"), ("modified_ts", "TIMESTAMP")]

CDC_ACCOUNTS_SQL = replica_sql("accounts", "account_id", ACCOUNT_COLUMNS)
CDC_ACCOUNTS_LITERAL_SQL = replica_sql("accounts", "account_id", ACCOUNT_COLUMNS, deletes="ignore")
CDC_ADDRESSES_SQL = replica_sql("addresses", "account_id", ADDRESS_COLUMNS)
CDC_DEVICES_SQL = replica_sql("devices", "device_id", DEVICE_COLUMNS)

TABLE_COUNTS_SQL = f"""
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({CDC_ACCOUNTS_SQL})
UNION ALL SELECT 'addresses', CAST(count(*) AS BIGINT) FROM ({CDC_ADDRESSES_SQL})
UNION ALL SELECT 'devices', CAST(count(*) AS BIGINT) FROM ({CDC_DEVICES_SQL})
"""

CRM_DIMENSIONS_SQL = f"""
WITH a AS ({CDC_ACCOUNTS_SQL}),
ad AS ({CDC_ADDRESSES_SQL}),
dv AS ({CDC_DEVICES_SQL}),
w AS (
  SELECT *, row_number() OVER (PARTITION BY phone_number
                               ORDER BY modified_ts DESC NULLS LAST, account_id DESC) AS rn
  FROM a WHERE phone_number IS NOT NULL
),
dc AS (SELECT account_id, count(*) AS n FROM dv GROUP BY account_id)
SELECT w.phone_number AS msisdn, w.account_id, w.owner_name, w.email, ad.city, ad.state, ad.postal_code,
       CAST(coalesce(dc.n, 0) AS BIGINT) AS device_count
FROM w LEFT JOIN ad ON ad.account_id = w.account_id LEFT JOIN dc ON dc.account_id = w.account_id
WHERE w.rn = 1
"""

ACCOUNT_CHANGES_CTE = f"""{CHANGES_CTE}, timed AS (
  SELECT c."partition", c."offset", c.op, c.env,
         CAST(json_extract_string(c.env, CASE WHEN c.has_after THEN '$.after.account_id' ELSE '$.before.account_id' END) AS BIGINT) AS key,
         coalesce(make_timestamp(CAST(json_extract_string(c.env, '$.source.ts_ms') AS BIGINT) * 1000), CAST(d.timestamp AS TIMESTAMP)) AS changed
  FROM changes c JOIN d ON d.topic = c.topic AND d."partition" = c."partition" AND d."offset" = c."offset"
  WHERE c.table_name = 'accounts' AND c.op IN ('c', 'u', 'r', 'd')
), monotone AS (
  SELECT *, max(changed) OVER (PARTITION BY key ORDER BY "offset", "partition") AS valid_from FROM timed
), periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY key ORDER BY "offset", "partition") AS valid_to FROM monotone
)"""

ACCOUNT_HISTORY_SQL = f"""
WITH {ACCOUNT_CHANGES_CTE}
SELECT CAST(json_extract_string(env, '$.after.account_id') AS BIGINT) AS account_id,
       row_number() OVER (PARTITION BY key ORDER BY "offset", "partition") AS version,
       json_extract_string(env, '$.after.owner_name') AS owner_name, json_extract_string(env, '$.after.email') AS email,
       json_extract_string(env, '$.after.phone_number') AS phone_number,
       make_timestamp(CAST(json_extract_string(env, '$.after.modified_ts') AS BIGINT)) AS modified_ts, valid_from, valid_to
FROM periods WHERE op <> 'd'
"""

DEVICE_REGISTRY_SQL = f"""
WITH {CHANGES_CTE}, own AS (
  SELECT "offset" AS o, op, json_extract(env, '$.after') AS a,
         CAST(json_extract_string(env, CASE WHEN has_after THEN '$.after.device_id' ELSE '$.before.device_id' END) AS BIGINT) AS device_id
  FROM changes WHERE table_name = 'devices' AND op IN ('c', 'u', 'r', 'd')
), live AS (
  SELECT * FROM own w WHERE NOT EXISTS (
    SELECT 1 FROM own x WHERE x.op = 'd' AND x.device_id = w.device_id AND x.o >= w.o)
)
SELECT device_id, CAST(json_extract_string(arg_min(a, o), '$.account_id') AS BIGINT) AS account_id,
       json_extract_string(arg_max(a, o), '$.device_name') AS device_name,
       json_extract_string(arg_max(a, o), '$.device_type') AS device_type,
       json_extract_string(arg_max(a, o), '$.device_os') AS device_os,
       make_timestamp(CAST(json_extract_string(arg_max(a, o), '$.modified_ts') AS BIGINT)) AS modified_ts,
       make_timestamp(CAST(json_extract_string(arg_min(a, o), '$.modified_ts') AS BIGINT)) AS registered_ts
FROM live GROUP BY device_id
"""
