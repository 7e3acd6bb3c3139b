"""CDR file drops: table-level entry points and the CDR batch jobs.

Every function named after a result takes ``(spark, base_dir)``, where ``base_dir`` is a
folder holding the raw tables as ``<name>.parquet``, and returns a lazy DataFrame. Jobs that
write tables put them under a fresh run folder inside the session's shared folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.text import floor_to_seconds, format_micros, is_complete_csv
from cellwise.operators import daily as daily_ops
from cellwise.operators import drops, sessions, towers, usage
from cellwise.session import run_folder
from cellwise.sources import sinks
from cellwise.sources.fs import list_batches
from cellwise.sources.tables import DATA_DROP_FIELDS, VOICE_DROP_FIELDS, read_table


def _drops(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "data_drops"), read_table(spark, base_dir, "voice_drops")


def unified_cdr(spark: SparkSession, base_dir: str) -> DataFrame:
    return drops.unify_cdr(*_drops(spark, base_dir))


# ---- table-level results -------------------------------------------------------------

def scan_cdr_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return drops.scan_cdr_files(*_drops(spark, base_dir))


def route_by_filename(spark: SparkSession, base_dir: str) -> DataFrame:
    return drops.route_by_filename(*_drops(spark, base_dir))


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return drops.conform_schema(read_table(spark, base_dir, "data_drops"), drops.DATA_CDR_SCHEMA)


def unify_cdr(spark: SparkSession, base_dir: str) -> DataFrame:
    return unified_cdr(spark, base_dir)


def reject_invalid_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the quarantine table of dropped lines."""
    out = run_folder(spark, "reject_invalid_drops")
    return sinks.materialize(spark, drops.reject_invalid_drops(*_drops(spark, base_dir)), f"{out}/quarantine")


def cdr_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.cdr_summary(unified_cdr(spark, base_dir), 900)


def cdr_summary_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the summary tables, one for each window size, and return them as one."""
    out = run_folder(spark, "cdr_summary_multi")
    return sinks.write_by_window(spark, usage.cdr_summary_multi(unified_cdr(spark, base_dir), usage.SUMMARY_WINDOWS), f"{out}/cdr_summary")


def tower_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.tower_runs(unified_cdr(spark, base_dir), 1800)


def tower_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sessions.tower_sessions(sessions.tower_runs(unified_cdr(spark, base_dir), 1800))


def rate_usage_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.rate_usage_decimal(unified_cdr(spark, base_dir))


def hourly_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.hourly_usage(unified_cdr(spark, base_dir))


def running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.running_balance(usage.hourly_usage(unified_cdr(spark, base_dir))).select(
        "msisdn", "hour_start", "hour_cost_zar", "running_balance_zar")


def ingest_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """New files, recorded as taken by this run in a batch of the manifest."""
    out = run_folder(spark, "ingest_new_files")
    new = drops.ingest_new_files(*_drops(spark, base_dir), read_table(spark, base_dir, "drop_manifest"))
    taken = sinks.materialize(spark, new.withColumn("ingested_at", F.current_timestamp()), f"{out}/manifest/batch=0")
    return taken.drop("ingested_at")


def publish_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines as network-feed messages, written to a message log and read back."""
    out = run_folder(spark, "publish_messages")
    messages = drops.publish_messages(*_drops(spark, base_dir))
    sinks.write_message_log(messages, f"{out}/messages")
    written = spark.read.parquet(f"{out}/messages")
    return written.select("topic", "key", F.col("value").cast("string").alias("value"))


def daily_usage_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill of the daily usage table from every complete drop, written per day."""
    out = run_folder(spark, "daily_usage_from_files")
    table = daily_ops.daily_usage(daily_ops.file_usage_events(*_drops(spark, base_dir)))
    sinks.overwrite_partitions(table, f"{out}/daily_usage", ["date"])
    return spark.read.parquet(f"{out}/daily_usage").select(*daily_ops.DAILY_COLUMNS)


def tower_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the table of hourly tower load."""
    out = run_folder(spark, "tower_load_job")
    cdr = sinks.materialize(spark, unified_cdr(spark, base_dir).drop("other_meta"), f"{out}/cdr")
    return sinks.materialize(spark, towers.tower_load(cdr), f"{out}/tower_load")


def tower_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return towers.tower_moves(unified_cdr(spark, base_dir), 1800)


# ---- CSV export ----------------------------------------------------------------------

def export_cdr_csv_files(data_drops: DataFrame, voice_drops: DataFrame, path: str) -> None:
    """Write valid CDRs as headed CSV files, one folder per kind and clock hour of the event.

    Folder names are ``file_name=cdr_<kind>_<yyyyMMdd_HHmmss>.csv``; amounts are integers,
    NULL is an empty field, times are 'yyyy-MM-dd HH:mm:ss.ffffff'.
    """
    def file_name(kind: str):
        hour = floor_to_seconds(F.col("event_ts"), 3600)
        return F.concat(F.lit(f"cdr_{kind}_"), F.date_format(hour, "yyyyMMdd_HHmmss"), F.lit(".csv"))

    data = drops.data_cdr_lines(data_drops).select(
        file_name("data").alias("file_name"), "msisdn", "tower_id", "up_bytes", "down_bytes",
        "data_type", "ip_address", "website_url", format_micros(F.col("event_ts")).alias("event_datetime"))
    voice = drops.voice_cdr_lines(voice_drops).select(
        file_name("voice").alias("file_name"), "msisdn", "tower_id", "call_type", "dest_nr",
        F.col("duration_sec").alias("call_duration_sec"), format_micros(F.col("event_ts")).alias("start_time"))
    sinks.write_csv_by_file(data, f"{path}/data", "file_name", DATA_DROP_FIELDS)
    sinks.write_csv_by_file(voice, f"{path}/voice", "file_name", VOICE_DROP_FIELDS)


def exported_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines per exported file, read back from the CSV files themselves."""
    parts = []
    for kind in ("data", "voice"):
        df = spark.read.options(**sinks.CSV_FORMAT, multiLine="true").csv(f"{path}/{kind}")
        parts.append(df.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).withColumn("kind", F.lit(kind)))
    counts = parts[0].unionByName(parts[1])
    stamp = F.regexp_extract(F.col("file_name"), r"_(\d{8}_\d{6})\.csv$", 1)
    hour = F.try_to_timestamp(stamp, F.lit("yyyyMMdd_HHmmss"))
    return counts.select("kind", hour.alias("hour"), "file_name", "lines")


def export_cdr_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "export_cdr_csv")
    export_cdr_csv_files(*_drops(spark, base_dir), out)
    return exported_file_counts(spark, out)


# ---- jobs ----------------------------------------------------------------------------

@dataclass(frozen=True)
class CdrJobConfig:
    """Window sizes of the summary tables and the session gap, in seconds."""
    window_sizes: tuple[int, ...] = usage.SUMMARY_WINDOWS
    max_gap_seconds: int | None = 1800


def run_cdr_analytics(spark: SparkSession, data_drops: DataFrame, voice_drops: DataFrame, out_dir: str,
                      config: CdrJobConfig = CdrJobConfig()) -> DataFrame:
    """Read the drops once into a unified CDR table, then replace the summary tables (one per
    window size) and the tower-session table. Returns the session table as written."""
    cdr = sinks.materialize(spark, drops.unify_cdr(data_drops, voice_drops), f"{out_dir}/cdr")
    sizes = sorted(config.window_sizes)
    finest_path = f"{out_dir}/cdr_summary_{sizes[0]}"
    finest = sinks.materialize(spark, usage.cdr_summary(cdr, sizes[0]), finest_path)
    for w in sizes[1:]:
        table = usage.rollup_summary(finest, w) if w % sizes[0] == 0 else usage.cdr_summary(cdr, w)
        sinks.overwrite_parquet(table, f"{out_dir}/cdr_summary_{w}")
    sessions_table = sessions.tower_sessions(sessions.tower_runs(cdr, config.max_gap_seconds))
    return sinks.materialize(spark, sessions_table, f"{out_dir}/tower_sessions")


def cdr_analytics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "cdr_analytics_job")
    return run_cdr_analytics(spark, *_drops(spark, base_dir), out)


# ---- file ingest ---------------------------------------------------------------------

def run_file_ingest(spark: SparkSession, data_drops: DataFrame, voice_drops: DataFrame,
                    manifest: DataFrame, out_dir: str) -> DataFrame:
    """Take each new complete '.csv' drop once and publish its lines to the routed topics.

    The published batch is written first, to ``messages/batch=<n>``, and the taken paths are
    recorded afterwards in ``manifest/batch=<n>``. A run that stops between the two leaves no
    manifest entry, so the next run recomputes the same files and overwrites the same batch
    folder: no file is taken twice or skipped. Returns this run's published messages.
    """
    done = list_batches(spark, f"{out_dir}/manifest")
    taken = manifest.select("file_path")
    if done:
        taken = taken.unionByName(spark.read.schema("file_path string").parquet(*[f"{out_dir}/manifest/batch={b}" for b in done]))
    taken, batch = taken.distinct(), max(done, default=-1) + 1
    # One pass over the lines: complete files not yet taken (the manifest is file-sized, so
    # adaptive execution can broadcast it).
    lines = drops.file_messages(data_drops, voice_drops).filter(is_complete_csv(F.col("file_path")))
    messages = lines.join(taken, "file_path", "left_anti")
    batch_path = f"{out_dir}/messages/batch={batch}"
    sinks.overwrite_parquet(messages.select("file_path", "topic", "key", "value"), batch_path)
    published = spark.read.parquet(batch_path)
    # The manifest records exactly the files whose lines were written above.
    sinks.overwrite_parquet(published.select("file_path").distinct().withColumn("ingested_at", F.current_timestamp()),
                            f"{out_dir}/manifest/batch={batch}")
    return published


def read_published(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Messages of the committed ingest batches only (a batch commits with its manifest), so
    a batch left half-written by a stopped run is never read."""
    done = list_batches(spark, f"{out_dir}/manifest")
    if not done:
        return None
    return spark.read.parquet(*[f"{out_dir}/messages/batch={b}" for b in done])


def file_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "file_ingest_job")
    data, voice = _drops(spark, base_dir)
    return run_file_ingest(spark, data, voice, read_table(spark, base_dir, "drop_manifest"), out)
