"""Serve time-range and single-day requests from previously collected minute-level data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import DAY, day_of, date_range, start_of_day, add_seconds
from fluxloom.functions.text import parse_date
from fluxloom.operators.rows import KeySet, join_ranges, salted_join

SPAN_KEY = ["sensor_id", "span_start", "span_end"]


def _last_second(day: Column) -> Column:
    return add_seconds(start_of_day(day), DAY - 1)


def _build_request_spans(
    requests: DataFrame, kind: str, start: Column, end: Column, reason: Column
) -> DataFrame:
    span_cols = {
        "kind": F.lit(kind),
        "span_start": start,
        "span_end": end,
        "reason": reason,
    }
    return requests.withColumns(span_cols).select(
        "kind", "request_id", *SPAN_KEY, "reason"
    )


def range_spans(collect_requests: DataFrame) -> DataFrame:
    """Return each range request's inclusive span, capped at `run_at`, with a rejection `reason` if invalid."""
    start = F.col("start_time")
    end = F.col("end_time")
    reason = (
        F.when(start.isNull() | end.isNull(), "null_bound")
        .when(end < start, "ends_before_start")
        .when(F.col("run_at") < start, "starts_in_future")
    )
    return _build_request_spans(
        collect_requests, "range", start, F.least(end, "run_at"), reason
    )


def day_spans(report_requests: DataFrame) -> DataFrame:
    """Return each day request's span, 00:00:00 through 23:59:59, with a rejection `reason` if invalid."""
    day = parse_date(F.col("date_iso"))
    return _build_request_spans(
        report_requests,
        "day",
        start_of_day(day),
        _last_second(day),
        F.when(day.isNull(), "invalid_date"),
    )


def clip_spans(request_spans: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the distinct valid spans, with `read_from` and `read_to` clipped to the given date range.

    This bounds the cost of an arbitrarily long span by the size of the stored history.
    """
    min_date, max_date = (
        F.lit(day.isoformat()).cast("date") for day in (first_day, last_day)
    )
    return (
        request_spans.filter("reason IS NULL")
        .select(SPAN_KEY)
        .distinct()
        .withColumn("read_from", F.greatest("span_start", start_of_day(min_date)))
        .withColumn("read_to", F.least("span_end", _last_second(max_date)))
    )


def get_span_days(spans: DataFrame) -> KeySet:
    """Return the (sensor, day) keys covered by the spans from `clip_spans`."""
    days = date_range(F.col("read_from"), F.col("read_to"))
    return KeySet.of(spans.select("sensor_id", F.explode(days).alias("day")))


def join_minutes_to_spans(
    minutes: DataFrame, spans: DataFrame, days: KeySet
) -> DataFrame:
    """Join minute rows to the spans that contain them, filtering out other sensors and days before the shuffle."""
    filtered_minutes = days.restrict(minutes, day=day_of(F.col("ts")))
    return join_ranges(
        filtered_minutes, spans, "sensor_id", "read_from", "read_to"
    ).select(*SPAN_KEY, *minutes.drop("sensor_id").columns)


def find_unserved_requests(request_spans: DataFrame, served: DataFrame) -> DataFrame:
    """Return the requests that were rejected or matched no data (`no_minutes`), each with its `reason`."""
    valid_requests = request_spans.filter("reason IS NULL")
    served_spans = served.select(SPAN_KEY).distinct()
    unmatched = salted_join(
        valid_requests, served_spans, SPAN_KEY, "request_id", "left_anti"
    )
    return request_spans.filter("reason IS NOT NULL").unionByName(
        unmatched.withColumn("reason", F.lit("no_minutes"))
    )
