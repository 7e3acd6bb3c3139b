"""Run a job from the command line.

    python -m cellwise cdr-analytics  <raw_dir> <out_dir>
    python -m cellwise billing        <raw_dir> <out_dir>
    python -m cellwise forex          <raw_dir> <out_dir>
    python -m cellwise cdc-replication <raw_dir> <out_dir>
    python -m cellwise file-ingest    <raw_dir> <out_dir>
    python -m cellwise stream-cdr     <source> <out_dir> [--every '1 minute']
    python -m cellwise stream-ticks   <source> <out_dir> [--every '1 minute']
    python -m cellwise stream-crm     <source> <out_dir> [--every '1 minute']

``raw_dir`` holds the raw tables as ``<name>.parquet``; a batch job writes its tables under
``out_dir`` (replacing earlier versions) and prints the row count of its main result. Streams
are described in :mod:`cellwise.streaming.jobs`. Under
spark-submit the cluster's session settings apply; the library's defaults fill the rest.
"""

from __future__ import annotations

import argparse
import sys

from cellwise.session import build_session
from cellwise.sources.tables import read_table
from cellwise.streaming.jobs import STREAMS


def _cdr_analytics(spark, raw, out):
    from cellwise.plans.cdr import run_cdr_analytics

    return run_cdr_analytics(spark, read_table(spark, raw, "data_drops"), read_table(spark, raw, "voice_drops"), out)


def _billing(spark, raw, out):
    from cellwise.plans.billing import run_billing

    return run_billing(spark, read_table(spark, raw, "data_drops"), read_table(spark, raw, "voice_drops"),
                       read_table(spark, raw, "crm_log"), read_table(spark, raw, "tick_log"), out)


def _forex(spark, raw, out):
    from cellwise.plans.forex import run_forex

    return run_forex(spark, read_table(spark, raw, "tick_log"), out)


def _cdc_replication(spark, raw, out):
    from cellwise.operators.cdc import table_counts
    from cellwise.plans.crm import run_cdc_replication

    return table_counts(run_cdc_replication(spark, read_table(spark, raw, "crm_log"), out))


def _file_ingest(spark, raw, out):
    from cellwise.plans.cdr import run_file_ingest

    return run_file_ingest(spark, read_table(spark, raw, "data_drops"), read_table(spark, raw, "voice_drops"),
                           read_table(spark, raw, "drop_manifest"), out)


JOBS = {
    "cdr-analytics": _cdr_analytics,
    "billing": _billing,
    "forex": _forex,
    "cdc-replication": _cdc_replication,
    "file-ingest": _file_ingest,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cellwise", description="Run a cellwise job.")
    parser.add_argument("job", choices=sorted(JOBS | STREAMS))
    parser.add_argument("source", help="folder with the raw tables as <name>.parquet; for a stream, the folder in which "
                                       "log files land, or kafka://host:port/topic,topic")
    parser.add_argument("out_dir", help="folder the job writes its tables to")
    parser.add_argument("--every", help="keep a stream running, with a micro-batch at this interval")
    args = parser.parse_args(argv)
    if args.every and args.job not in STREAMS:
        parser.error("--every is for streams")
    spark = build_session(f"cellwise-{args.job}")
    if args.job in STREAMS:
        result = STREAMS[args.job](spark, args.source, args.out_dir, args.every)
    else:
        result = JOBS[args.job](spark, args.source, args.out_dir)
    print(f"{args.job}: {result.count()} rows in the main result under {args.out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
