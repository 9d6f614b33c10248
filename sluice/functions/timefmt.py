"""Time helpers that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_epoch_micros(text: str, fmt: str) -> int:
    """Parse ``text`` with a Python ``strptime`` format as a UTC wall time; microseconds since epoch."""
    value = _dt.datetime.strptime(text, fmt).replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_instant(text: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> Column:
    """A ``timestamp`` literal for a UTC wall time, whatever the session zone."""
    return F.timestamp_micros(F.lit(utc_epoch_micros(text, fmt)))


def utc_wall_time(text: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> Column:
    """A ``timestamp_ntz`` literal (wall time with no zone)."""
    value = _dt.datetime.strptime(text, fmt)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def format_utc(spark: SparkSession, ts: Column, pattern: str) -> Column:
    """Render a timestamp in UTC with a datetime pattern, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, zone), pattern)


# Text forms of timestamps found in deliveries and state files, tried in order.
TIMESTAMP_PATTERNS = ["yyyy-MM-dd-HH-mm", "yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss", "yyyyMMddHHmmss",
                      "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]", "yyyy-MM-dd HH:mm:ss[.SSS] 'UTC'"]


def parse_timestamps(c: Column, patterns: list[str] | None = None) -> Column:
    """The first pattern that parses wins; text no pattern fits gives null."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in (patterns or TIMESTAMP_PATTERNS)])


def format_in_zone(spark: SparkSession, ts: Column, pattern: str, zone: str = "UTC") -> Column:
    """Render a timestamp as wall time in ``zone`` with a datetime pattern (``uuuu`` is written ``yyyy``)."""
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.from_utc_timestamp(F.to_utc_timestamp(ts, session_zone), zone) if zone != "UTC" \
        else F.to_utc_timestamp(ts, session_zone)
    return F.date_format(wall, pattern.replace("uuuu", "yyyy"))


# Epoch milliseconds whose microseconds still fit in 64 bits (the timestamp range).
_MAX_MILLIS = (2**63 - 1) // 1000


def event_time_from_millis(millis: Column) -> Column:
    """Timestamp of epoch milliseconds; null (not an overflow error) outside the timestamp range."""
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))
