"""Strict parsers for text in feeds, minute files and requests. Malformed input returns null.

Spark's casts alone are too lenient (they trim whitespace and accept `2024-3-1` or `1d`), so a regex validates the
format and the cast then validates the date, time or numeric value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fluxloom.functions.clock import day_of, add_minutes
from fluxloom.functions.flux import finite_or_null

# Wavelength band that identifies each channel in the live feed.
CHANNEL_ENERGY = {"long": "0.1-0.8nm", "short": "0.05-0.4nm"}

# Timestamp format used in CSV files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_NUMBER = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_flux(text: Column) -> Column:
    """Parse a finite decimal number, optionally padded with spaces."""
    return F.when(_full_match(text, _NUMBER), finite_or_null(text.try_cast("double")))


def parse_date(text: Column) -> Column:
    """Parse a date in `yyyy-MM-dd` format."""
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in `yyyy-MM-dd HH:mm:ss` format."""
    return F.when(_full_match(text, f"{_DATE} {_TIME}"), text.try_cast("timestamp_ntz"))


def parse_time_tag(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss`, optional fractional seconds, and `Z` or an offset like `-05:30` into UTC."""

    def parse_local_time(zone_length: int) -> Column:
        return F.left(text, F.length(text) - zone_length).try_cast("timestamp_ntz")

    offset_minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    minutes_to_utc = F.when(F.substring(text, -6, 1) == "-", offset_minutes).otherwise(
        -offset_minutes
    )
    utc_ts = F.when(text.endswith("Z"), parse_local_time(1)).otherwise(
        add_minutes(parse_local_time(6), minutes_to_utc)
    )
    return F.when(_full_match(text, rf"{_DATE}T{_TIME}(?:\.\d{{1,6}})?{_ZONE}"), utc_ts)


def parse_channel(energy: Column) -> Column:
    """Map the feed's wavelength band label to `long` or `short`. Requires an exact match."""
    return F.when(energy == CHANNEL_ENERGY["long"], "long").when(
        energy == CHANNEL_ENERGY["short"], "short"
    )


def forecast_name(model_name: Column, start_ts: Column, end_ts: Column) -> Column:
    """Build the name a forecast is stored under, such as `forecast_block_2024_03_01-2024_03_02`."""
    start_date, end_date = (
        F.translate(day_of(ts).cast("string"), "-", "_") for ts in (start_ts, end_ts)
    )
    return F.concat(
        F.lit("forecast_"), model_name, F.lit("_"), start_date, F.lit("-"), end_date
    )
