"""Usage lookups answered as a table join instead of one query per HTTP request.

A table of requests (msisdn, start and end as 'yyyyMMddHHmmss' text) is validated, joined to
the daily usage table on msisdn with an inclusive date range, shaped into the response's
entries and nested into one row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Request time text: exactly 14 digits forming a real yyyyMMddHHmmss date-time.
REQUEST_TIME_PATTERN = r"^[0-9]{14}$"
REQUEST_TIME_FORMAT = "yyyyMMddHHmmss"

# Usage types reported as calls in seconds (compared lower-cased); all others are data in bytes.
CALL_USAGE_TYPES = ("voice", "video_call")

ENTRY_FIELDS = ["category", "usage_type", "total", "measure", "start_time"]


def _request_time(text_col: str):
    text = F.col(text_col)
    return F.when(text.rlike(REQUEST_TIME_PATTERN), F.try_to_timestamp(text, F.lit(REQUEST_TIME_FORMAT)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Label each request 'ok' or with its first failing check; dates only for 'ok' rows.

    Checks in order: 'missing_parameter' (msisdn, start or end NULL or empty), 'bad_format'
    (not a real 14-digit yyyyMMddHHmmss), 'start_after_end'. Equal bounds are valid.
    """
    start, end = _request_time("start_time"), _request_time("end_time")
    missing = F.lit(False)
    for c in ("msisdn", "start_time", "end_time"):
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    status = (F.when(missing, F.lit("missing_parameter"))
              .when(start.isNull() | end.isNull(), F.lit("bad_format"))
              .when(start > end, F.lit("start_after_end"))
              .otherwise(F.lit("ok")))
    return requests.select(
        "request_id", "msisdn", "start_time", "end_time", status.alias("status"),
    ).select(
        "request_id", "msisdn", "start_time", "end_time", "status",
        F.when(F.col("status") == "ok", F.to_date(_request_time("start_time"))).alias("start_date"),
        F.when(F.col("status") == "ok", F.to_date(_request_time("end_time"))).alias("end_date"),
    )


def usage_lookup(validated: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily rows of each valid request's subscriber between its two dates, inclusive.

    An equi-join on msisdn with the date range as a residual condition; the daily table's
    filter and projection reach its scan.
    """
    ok = validated.filter(F.col("status") == "ok").select(
        "request_id", F.col("msisdn").alias("_req_msisdn"), "start_date", "end_date")
    rows = daily.select("msisdn", "date", "usage_type", "total_up_bytes", "total_down_bytes",
                        "total_call_seconds")
    joined = ok.join(
        rows,
        (F.col("_req_msisdn") == F.col("msisdn"))
        & F.col("date").between(F.col("start_date"), F.col("end_date")),
        "inner",
    )
    return joined.select("request_id", "msisdn", "date", "usage_type", "total_up_bytes",
                         "total_down_bytes", "total_call_seconds")


def usage_for_subscriber(daily: DataFrame, msisdn: str, start_time: str, end_time: str) -> DataFrame:
    """One lookup: a subscriber's daily rows between the days of two 'yyyyMMddHHmmss' bounds.

    The bounds are validated as a one-row request first (raising ValueError with the status
    when they fail). The conditions are plain comparisons on the table's own columns, so on a
    stored daily table they reach the Parquet scan as pushed filters.
    """
    spark = daily.sparkSession
    checked = validate_requests(spark.createDataFrame(
        [(0, msisdn, start_time, end_time)], "request_id bigint, msisdn string, start_time string, end_time string"
    )).first()
    if checked.status != "ok":
        raise ValueError(f"invalid usage request: {checked.status}")
    return daily.filter((F.col("msisdn") == F.lit(msisdn))
                        & F.col("date").between(F.lit(checked.start_date), F.lit(checked.end_date)))


def categorize_usage(daily: DataFrame) -> DataFrame:
    """Each daily row as a call in seconds or data in bytes, in the response's shape."""
    is_call = F.lower(F.col("usage_type")).isin(*CALL_USAGE_TYPES)
    total = F.when(is_call, F.coalesce(F.col("total_call_seconds"), F.lit(0))).otherwise(
        F.coalesce(F.col("total_up_bytes"), F.lit(0)) + F.coalesce(F.col("total_down_bytes"), F.lit(0)))
    extra = [c for c in ("request_id",) if c in daily.columns]
    return daily.select(
        *extra, "msisdn", "date", "usage_type",
        F.when(is_call, F.lit("call")).otherwise(F.lit("data")).alias("category"),
        F.when(is_call, F.lit("seconds")).otherwise(F.lit("bytes")).alias("measure"),
        total.cast("bigint").alias("total"),
        F.concat(F.date_format(F.col("date"), "yyyy-MM-dd"), F.lit(" 00:00:00")).alias("start_time"),
    )


def usage_report(validated: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per valid request echoing its strings, with its sorted entries and count.

    Entries are nested per request with a grouped ``collect_list``; a request's list is
    bounded by its date range times the subscriber's usage types. No match gives an empty
    list and a count of 0.
    """
    entries = categorize_usage(usage_lookup(validated, daily)).select(
        "request_id",
        F.struct(*ENTRY_FIELDS).alias("entry"),
    )
    nested = entries.groupBy("request_id").agg(
        F.array_sort(
            F.collect_list("entry"),
            lambda a, b: F.when(a["start_time"] < b["start_time"], -1)
            .when(a["start_time"] > b["start_time"], 1)
            .when(a["usage_type"] < b["usage_type"], -1)
            .when(a["usage_type"] > b["usage_type"], 1)
            .otherwise(0),
        ).alias("usage"))
    ok = validated.filter(F.col("status") == "ok").select("request_id", "msisdn", "start_time", "end_time")
    empty = F.array().cast("array<struct<category:string,usage_type:string,total:bigint,measure:string,start_time:string>>")
    out = ok.join(nested, "request_id", "left")
    usage = F.coalesce(F.col("usage"), empty)
    return out.select("request_id", "msisdn", "start_time", "end_time", usage.alias("usage"),
                      F.size(usage).cast("int").alias("count"))


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Requests that fail validation, with their status, reported apart from the answers."""
    return validated.filter(F.col("status") != "ok").select("request_id", "msisdn", "start_time",
                                                              "end_time", "status")
