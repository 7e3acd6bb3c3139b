"""Parsing of text fields into typed columns, all as JVM-side expressions.

CDR files and messages carry every value as text (or as loosely typed JSON). These helpers
turn text into typed values with the strict rules the operators share, returning NULL where
the text is not acceptable instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid time text: yyyy-MM-dd, a space or 'T', HH:mm:ss, an optional fraction of 1-6 digits
# and an optional UTC offset +HH:MM / -HH:MM (the offset is ignored: times are kept as written).
TIME_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)([+-]\d{2}:\d{2})?\z"

# Integer text: an optional minus sign followed by decimal digits, nothing else.
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"


def time_text_to_timestamp(text: Column) -> Column:
    """Timestamp of a valid time text as written (offset ignored), else NULL.

    One regex pass rewrites valid text to 'yyyy-MM-dd HH:mm:ss[.f]Z'; text that does not
    match comes back unchanged (and valid text never ends in 'Z'), so a changed string is
    exactly a valid one. The 'Z' pins the wall-clock text to UTC whatever the session zone;
    an impossible date or time (Feb 30, hour 24) casts to NULL.
    """
    rewritten = F.regexp_replace(text, TIME_TEXT_PATTERN, "$1 $2Z")
    return F.when(rewritten != text, rewritten.try_cast("timestamp"))


def integer_text_to_long(text: Column) -> Column:
    """The number written as integer text, NULL if the text is anything else or out of range."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))


def integer_text_to_int(text: Column) -> Column:
    """As :func:`integer_text_to_long`, for 32-bit columns."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("int"))


def is_integer_text(text: Column) -> Column:
    """True when the text is an in-range 64-bit integer; NULL text gives False."""
    return F.coalesce(integer_text_to_long(text).isNotNull(), F.lit(False))


def file_name_of(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def is_complete_csv(path: Column) -> Column:
    """A finished upload: the file name ends in '.csv' (case-sensitive); '.csv.part' is not."""
    return path.endswith(".csv")


def kind_of_file(path: Column) -> Column:
    """'voice' when the file name contains 'voice' in any letter case, else 'data'."""
    return F.when(F.lower(file_name_of(path)).contains("voice"), F.lit("voice")).otherwise(F.lit("data"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.date_from_unix_date(((seconds - F.pmod(seconds, F.lit(86400))) / 86400).cast("int"))


def floor_to_seconds(ts: Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_seconds`` holding ``ts`` (half-open buckets).

    Integer microsecond arithmetic with a non-negative modulus floors exactly, also before 1970.
    """
    micros = F.unix_micros(ts)
    width = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def format_micros(ts: Column) -> Column:
    """Time text 'yyyy-MM-dd HH:mm:ss.ffffff' of a timestamp (UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
