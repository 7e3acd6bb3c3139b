"""Declared schemas of the raw tables and a reader that applies them.

Reading with an explicit schema avoids inference, keeps types stable across files, and lets
the Parquet scan prune to the projected columns and push filters down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellwise.session import table_path

S = T.StringType()

# Data-session CDR lines as a CSV reader returns them: every value is text.
DATA_DROP_FIELDS = ["msisdn", "tower_id", "up_bytes", "down_bytes", "data_type",
                    "ip_address", "website_url", "event_datetime"]
# Call CDR lines as a CSV reader returns them.
VOICE_DROP_FIELDS = ["msisdn", "tower_id", "call_type", "dest_nr", "call_duration_sec", "start_time"]

DATA_DROPS = T.StructType([T.StructField("file_path", S)] + [T.StructField(c, S) for c in DATA_DROP_FIELDS])
VOICE_DROPS = T.StructType([T.StructField("file_path", S)] + [T.StructField(c, S) for c in VOICE_DROP_FIELDS])

DROP_MANIFEST = T.StructType([
    T.StructField("file_path", S),
    T.StructField("ingested_at", T.TimestampType()),
])

# A message log in a broker's columns.
MESSAGE_LOG = T.StructType([
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

# CDR messages also carry the consumer's receive time.
CDR_LOG = T.StructType(MESSAGE_LOG.fields + [T.StructField("received_at", T.TimestampType())])

USAGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("msisdn", S),
    T.StructField("start_time", S),
    T.StructField("end_time", S),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "data_drops": DATA_DROPS,
    "voice_drops": VOICE_DROPS,
    "drop_manifest": DROP_MANIFEST,
    "cdr_log": CDR_LOG,
    "crm_log": MESSAGE_LOG,
    "tick_log": MESSAGE_LOG,
    "usage_requests": USAGE_REQUESTS,
}


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema, optionally a column subset."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
