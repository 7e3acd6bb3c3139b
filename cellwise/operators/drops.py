"""Operators over dropped CDR files: the data-session and call layouts as text lines.

A drop table holds one row per CSV line, every value as text, with the path of its file.
These operators route files by name, conform lines to typed schemas, build the unified CDR
table every CDR analytic starts from, and quarantine what that table leaves out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.functions.once import evaluate_once
from cellwise.functions.text import (
    file_name_of,
    format_micros,
    integer_text_to_int,
    integer_text_to_long,
    is_complete_csv,
    kind_of_file,
    time_text_to_timestamp,
)
from cellwise.sources.tables import DATA_DROP_FIELDS, VOICE_DROP_FIELDS

# Declared typed schema of a data-session CDR.
DATA_CDR_SCHEMA = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("tower_id", T.IntegerType()),
    T.StructField("up_bytes", T.LongType()),
    T.StructField("down_bytes", T.LongType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("website_url", T.StringType()),
    T.StructField("event_datetime", T.TimestampType()),
])

# Declared typed schema of a call CDR.
VOICE_CDR_SCHEMA = T.StructType([
    T.StructField("msisdn", T.StringType()),
    T.StructField("tower_id", T.IntegerType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("dest_nr", T.StringType()),
    T.StructField("call_duration_sec", T.IntegerType()),
    T.StructField("start_time", T.TimestampType()),
])

# Unified CDR schema: the input of every CDR analytic.
CDR_SCHEMA = T.StructType([
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("cdr_type", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("tower_id", T.StringType()),
    T.StructField("other_meta", T.MapType(T.StringType(), T.StringType())),
])

DATA_TOPIC_FILES = "cdr-data"
VOICE_TOPIC_FILES = "cdr-voice"


def scan_cdr_files(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """Both layouts as raw text rows in one table, with the layout and the file name.

    Nothing is trimmed, recased or dropped; a field the layout lacks is NULL.
    """
    data = data_drops.select("file_path", *DATA_DROP_FIELDS).withColumn("layout", F.lit("data"))
    voice = voice_drops.select("file_path", *VOICE_DROP_FIELDS).withColumn("layout", F.lit("voice"))
    both = data.unionByName(voice, allowMissingColumns=True)
    columns = ["file_path", "file_name", "layout", "msisdn", "tower_id", "up_bytes", "down_bytes",
               "data_type", "ip_address", "website_url", "event_datetime", "call_type", "dest_nr",
               "call_duration_sec", "start_time"]
    return both.withColumn("file_name", file_name_of(F.col("file_path"))).select(*columns)


def route_by_filename(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """One row per distinct file: its name, kind and the topic its lines are published on."""
    files = data_drops.select("file_path").unionByName(voice_drops.select("file_path")).distinct()
    kind = kind_of_file(F.col("file_path"))
    return files.select(
        "file_path",
        file_name_of(F.col("file_path")).alias("file_name"),
        kind.alias("kind"),
        F.when(kind == "voice", F.lit(VOICE_TOPIC_FILES)).otherwise(F.lit(DATA_TOPIC_FILES)).alias("topic"),
    )


def conform_schema(raw: DataFrame, schema: T.StructType = DATA_CDR_SCHEMA) -> DataFrame:
    """Check that every declared column exists, then project and cast to the declared schema.

    Raises ValueError naming every missing column. Strings keep their text; integers must be
    integer text within range, else NULL; timestamps must be valid time text, else NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")
    casts = []
    for f in schema.fields:
        c = F.col(f.name).cast("string")
        if isinstance(f.dataType, T.IntegerType):
            c = integer_text_to_int(c)
        elif isinstance(f.dataType, T.LongType):
            c = integer_text_to_long(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = time_text_to_timestamp(c)
        casts.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*casts)


def _meta_map(pairs: Sequence[tuple[str, Column]]) -> Column:
    flat = []
    for key, value in pairs:
        flat.extend([F.lit(key), value])
    return F.map_filter(F.create_map(*flat), lambda k, v: v.isNotNull())


def _data_lines_typed(data_drops: DataFrame) -> DataFrame:
    event_ts = time_text_to_timestamp(F.col("event_datetime"))
    up = integer_text_to_long(F.col("up_bytes"))
    down = integer_text_to_long(F.col("down_bytes"))
    return data_drops.select(
        "file_path", "msisdn", "tower_id", "data_type", "ip_address", "website_url",
        F.col("event_datetime").alias("time_text"),
        event_ts.alias("event_ts"), up.alias("up_bytes"), down.alias("down_bytes"),
    )


def _keep_line(path: Column, msisdn: Column, event_ts: Column) -> Column:
    return is_complete_csv(path) & msisdn.isNotNull() & (msisdn != "") & event_ts.isNotNull()


def data_cdr_lines(data_drops: DataFrame) -> DataFrame:
    """Data lines unify_cdr keeps, with typed amounts (NULL when not integer text)."""
    typed = evaluate_once(_data_lines_typed(data_drops), ["event_ts", "up_bytes", "down_bytes"])
    return typed.filter(_keep_line(F.col("file_path"), F.col("msisdn"), F.col("event_ts")))


def voice_cdr_lines(voice_drops: DataFrame) -> DataFrame:
    """Call lines unify_cdr keeps, with a typed duration (NULL when not integer text)."""
    start_ts = time_text_to_timestamp(F.col("start_time"))
    typed = voice_drops.select(
        "file_path", "msisdn", "tower_id", "call_type", "dest_nr",
        F.col("start_time").alias("time_text"),
        start_ts.alias("event_ts"),
        integer_text_to_long(F.col("call_duration_sec")).alias("duration_sec"),
    )
    return evaluate_once(typed, ["event_ts", "duration_sec"]).filter(
        _keep_line(F.col("file_path"), F.col("msisdn"), F.col("event_ts")))


def unify_cdr(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """Bag union of valid data and call lines in the unified CDR shape.

    Kept: lines of complete '.csv' files with a non-empty msisdn and valid time text. Data
    lines carry bytes = up + down (NULL unless both are integer text and the sum fits 64 bits), call lines
    their duration; the remaining fields go to ``other_meta``, NULL ones omitted. Repeats stay.
    """
    data = data_cdr_lines(data_drops).select(
        "event_ts", "msisdn",
        F.lit("data").alias("cdr_type"),
        F.lit(None).cast("string").alias("call_type"),
        F.lit(None).cast("bigint").alias("duration_sec"),
        F.try_add("up_bytes", "down_bytes").alias("bytes"),
        "tower_id",
        _meta_map([("data_type", F.col("data_type")), ("ip_address", F.col("ip_address")),
                   ("website_url", F.col("website_url"))]).alias("other_meta"),
    )
    voice = voice_cdr_lines(voice_drops).select(
        "event_ts", "msisdn",
        F.lit("voice").alias("cdr_type"),
        "call_type",
        "duration_sec",
        F.lit(None).cast("bigint").alias("bytes"),
        "tower_id",
        _meta_map([("dest_nr", F.col("dest_nr"))]).alias("other_meta"),
    )
    return data.unionByName(voice)


def reject_invalid_drops(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """Lines unify_cdr leaves out, each with the first reason it fails.

    Reasons in order: 'partial_file' (name does not end in '.csv'), 'missing_msisdn' (NULL or
    empty), 'bad_time' (NULL or not valid time text).
    """
    def rejected(df: DataFrame, layout: str, time_col: str) -> DataFrame:
        path, msisdn, text = F.col("file_path"), F.col("msisdn"), F.col(time_col)
        reason = (F.when(~is_complete_csv(path), F.lit("partial_file"))
                  .when(msisdn.isNull() | (msisdn == ""), F.lit("missing_msisdn"))
                  .when(time_text_to_timestamp(text).isNull(), F.lit("bad_time")))
        return df.select(
            "file_path", F.lit(layout).alias("layout"), "msisdn",
            text.alias("time_text"), reason.alias("reason"),
        ).filter(F.col("reason").isNotNull())

    return rejected(data_drops, "data", "event_datetime").unionByName(
        rejected(voice_drops, "voice", "start_time"))


def file_lines(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """Line count per distinct file path of both drop tables."""
    paths = data_drops.select("file_path").unionByName(voice_drops.select("file_path"))
    return paths.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))


def ingest_new_files(data_drops: DataFrame, voice_drops: DataFrame, manifest: DataFrame) -> DataFrame:
    """Complete '.csv' files not yet taken by an earlier run, with kind and line count."""
    files = file_lines(data_drops, voice_drops).filter(is_complete_csv(F.col("file_path")))
    taken = manifest.select("file_path").distinct()
    new = files.join(taken, "file_path", "left_anti")
    return new.select("file_path", kind_of_file(F.col("file_path")).alias("kind"), "lines")


def _string_object(fields: Sequence[str]) -> Column:
    """JSON object of the named text fields, each as a JSON string, NULL written as ''."""
    return F.to_json(F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in fields]))


def file_messages(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """Each line as the message a file ingest publishes: topic by file name, no key,
    the value a JSON object of the layout's fields as strings."""
    data = data_drops.select(
        "file_path",
        F.lit(DATA_TOPIC_FILES).alias("layout_topic"),
        _string_object(DATA_DROP_FIELDS).alias("value"),
    )
    voice = voice_drops.select(
        "file_path",
        F.lit(VOICE_TOPIC_FILES).alias("layout_topic"),
        _string_object(VOICE_DROP_FIELDS).alias("value"),
    )
    topic = F.when(kind_of_file(F.col("file_path")) == "voice", F.lit(VOICE_TOPIC_FILES)).otherwise(
        F.lit(DATA_TOPIC_FILES))
    return data.unionByName(voice).select(
        "file_path", topic.alias("topic"), F.lit(None).cast("binary").alias("key"), "value")


def publish_messages(data_drops: DataFrame, voice_drops: DataFrame) -> DataFrame:
    """Valid lines as keyed network-feed messages with typed JSON values.

    A line is published if its file is a complete '.csv', msisdn is non-empty, its time is
    valid time text and its amounts and tower are integer text. Key is the msisdn; the value
    has tower and amounts as JSON integers and the time as 'yyyy-MM-dd HH:mm:ss.ffffff'.
    Lines are parsed once, by the same typed-line operators the unified CDR table uses.
    """
    keep_nulls = {"ignoreNullFields": "false"}

    def with_tower(lines: DataFrame) -> DataFrame:
        return evaluate_once(lines.withColumn("_tower", integer_text_to_long(F.col("tower_id"))), ["_tower"])

    data = with_tower(data_cdr_lines(data_drops)).filter(
        F.col("_tower").isNotNull() & F.col("up_bytes").isNotNull() & F.col("down_bytes").isNotNull()
    ).select(
        F.lit("cdr_data").alias("topic"),
        F.encode(F.col("msisdn"), "UTF-8").alias("key"),
        F.to_json(F.struct(
            "msisdn", F.col("_tower").alias("tower_id"), "up_bytes", "down_bytes",
            "data_type", "ip_address", "website_url",
            format_micros(F.col("event_ts")).alias("event_datetime"),
        ), keep_nulls).alias("value"),
    )
    voice = with_tower(voice_cdr_lines(voice_drops)).filter(
        F.col("_tower").isNotNull() & F.col("duration_sec").isNotNull()
    ).select(
        F.lit("cdr_voice").alias("topic"),
        F.encode(F.col("msisdn"), "UTF-8").alias("key"),
        F.to_json(F.struct(
            "msisdn", F.col("_tower").alias("tower_id"), "call_type", "dest_nr",
            F.col("duration_sec").alias("call_duration_sec"),
            format_micros(F.col("event_ts")).alias("start_time"),
        ), keep_nulls).alias("value"),
    )
    return data.unionByName(voice)
