"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

import zoneinfo
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import divide_toward_zero


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a literal. Filtering on timestamps, not dates, lets Parquet skip row groups."""
    return F.lit(day).cast("timestamp_ntz")


def during(timestamp: Column, start: date, end: date) -> Column:
    """Check whether ``timestamp`` falls between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (timestamp >= start_of_day(start)) & (timestamp < start_of_day(end))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return divide_toward_zero(seconds_between(start, end), 60)


def slot_start(
    timestamp: Column, duration: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the start of the tumbling window containing ``timestamp``, aligned to ``offset`` after midnight.

    As with any tumbling window, Spark drops rows where ``timestamp`` is null.
    """
    window_size, start_time = (
        f"{delta // timedelta(microseconds=1)} microseconds"
        for delta in (duration, offset)
    )
    return F.window(timestamp, window_size, startTime=start_time)["start"]


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    return iso_weekday(day) >= 6


def is_valid_timezone(spark: SparkSession, timezone: Column) -> Column:
    """Check whether ``timezone`` is an IANA name that Spark supports. Converting with any other fails the query."""
    jvm = spark._jvm
    jvm_zones = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    valid_zones = sorted(zoneinfo.available_timezones().intersection(jvm_zones))
    return F.array_contains(F.split(F.lit(",".join(valid_zones)), ","), timezone)


def to_utc(local_time: Column, timezone: Column) -> Column:
    """Convert to UTC. Ambiguous times use their first occurrence; times in a DST gap use the pre-transition offset."""
    return F.convert_timezone(timezone, F.lit("UTC"), local_time)


def to_local_time(utc_time: Column, timezone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``."""
    return F.convert_timezone(F.lit("UTC"), timezone, utc_time)
