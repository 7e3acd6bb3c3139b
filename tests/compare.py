"""Compare a Spark result with the result of a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

PROJECT_TABLES = ("data_drops", "voice_drops", "drop_manifest", "cdr_log", "crm_log", "tick_log",
                  "usage_requests")


def duckdb_with_tables(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Row):
        # Structs compare as name -> value objects, as DuckDB returns them.
        return _norm(v.asDict(recursive=False), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).decode("utf-8", "replace")
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x, digits) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x, digits) for x in v], default=str)
    return v


def spark_rows(df, columns):
    rows = df.select(*columns).collect()
    return [tuple(r) for r in rows]


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
            return False
    return True


def compare(spark_df, con, sql: str, columns=None, rel: float = 1e-9, abs_tol: float = 1e-9,
            ignore=("last_updated", "cdc_timestamp", "loaded_at")):
    """Return (ok, message). Rows match on their non-float values exactly and on floats within
    a tolerance. Columns default to the statement's columns minus load times."""
    ref_cols = con.sql(sql).columns
    cols = [c for c in (columns or ref_cols) if c not in ignore]
    a = [tuple(_norm(v, 12) for v in r) for r in spark_rows(spark_df, cols)]
    b = [tuple(_norm(v, 12) for v in r) for r in duck_rows(con, sql, cols)]
    if len(a) != len(b):
        ca, cb = Counter(_split(r)[0] for r in a), Counter(_split(r)[0] for r in b)
        return False, (f"spark={len(a)} ref={len(b)} cols={cols}\nonly spark: {list((ca - cb).items())[:5]}"
                       f"\nonly ref: {list((cb - ca).items())[:5]}")
    ga, gb = {}, {}
    for rows, g in ((a, ga), (b, gb)):
        for r in rows:
            k, n = _split(r)
            g.setdefault(k, []).append(n)
    bad = []
    for k in set(ga) | set(gb):
        xa = sorted(ga.get(k, []), key=lambda t: tuple((v is None, v or 0) for v in t))
        xb = sorted(gb.get(k, []), key=lambda t: tuple((v is None, v or 0) for v in t))
        if len(xa) != len(xb) or not all(_close(p, q, rel, abs_tol) for p, q in zip(xa, xb)):
            bad.append((k, xa[:3], xb[:3]))
    if not bad:
        return True, f"{len(a)} rows match"
    return False, f"{len(bad)} keys differ, cols={cols}; e.g. {bad[:4]}"
