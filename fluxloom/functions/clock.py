"""Arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

`date_trunc` and `unix_timestamp` convert naive values through the session time zone, which shifts any that
fall in a daylight-saving gap. These expressions count whole seconds from a fixed midnight origin instead. The
origin precedes all valid timestamps, so truncation always rounds down.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_DAY = DAY // HOUR
MINUTES_PER_HOUR = HOUR // MINUTE
MINUTES_PER_DAY = DAY // MINUTE

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(dt: datetime) -> Column:
    """Create a literal from a naive UTC datetime; `lit` would interpret it in the system time zone."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_second(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since the origin."""
    return (ts - F.expr(_ORIGIN)).cast("bigint")


def from_second(seconds: Column) -> Column:
    """Convert whole seconds since the origin to a timestamp."""
    return add_seconds(F.expr(_ORIGIN), seconds)


def to_instant(ts: Column) -> Column:
    """Convert a naive UTC timestamp to the timezone-aware type that watermarks and event-time windows require."""
    return F.timestamp_seconds((ts - F.expr(_EPOCH)).cast("decimal(20, 6)"))


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp."""
    return ts + F.lit(seconds).cast("interval second")


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    """Add whole minutes to a timestamp."""
    return ts + F.lit(minutes).cast("interval minute")


def floor_timestamp(ts: Column, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of `interval_seconds`, such as a minute or an hour."""
    return from_second(F.floor(to_second(ts) / interval_seconds) * interval_seconds)


def count_full_intervals(
    start_ts: Column, end_ts: Column, interval_seconds: int
) -> Column:
    """Count the complete intervals of `interval_seconds` between `start_ts` and a later `end_ts`."""
    return F.floor((end_ts - start_ts).cast("bigint") / interval_seconds)


def day_of(ts: Column) -> Column:
    """Return the date part of a timestamp."""
    return ts.cast("date")


def start_of_day(day: Column) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return day.cast("timestamp_ntz")


def date_range(start_ts: Column, end_ts: Column) -> Column:
    """Return the dates that overlap an inclusive time range, or null if the range is null or reversed."""
    return F.when(start_ts <= end_ts, F.sequence(day_of(start_ts), day_of(end_ts)))


def twelve_hour_label(hour_of_day: Column) -> Column:
    """Format an hour of the day as 12AM, 1AM, ... 11PM."""
    hour_12 = (hour_of_day + 11) % 12 + 1
    return F.concat(
        hour_12.cast("string"), F.when(hour_of_day < 12, "AM").otherwise("PM")
    )
