"""Event-time processing of the live feed: deduplication, then chained minute and hour window aggregations.

All three use Spark's state store and evict state as the watermark advances. The watermark is shared by all sensors,
so only *on-time* records may advance it: those timestamped at or before their fetch time, by less than the watermark
delay. A future timestamp therefore cannot close a window. As long as files arrive in fetch order, no on-time record
can fall behind the watermark, even from a lagging sensor, since all previously seen event times precede its fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import (
    MINUTES_PER_HOUR,
    from_instant,
    add_minutes,
    to_instant,
)
from fluxloom.functions.flux import finite_or_null
from fluxloom.functions.text import parse_channel, parse_time_tag
from fluxloom.operators.minutes import (
    merge_sum_aggs,
    pivot_channels,
    reading_sum_aggs,
    with_means,
)
from fluxloom.operators.rows import with_parsed

WATERMARK_DELAY_MINUTES = 12 * MINUTES_PER_HOUR


def validate_records(records: DataFrame, delay_minutes: int) -> DataFrame:
    """Add the parsed `ts` and a rejection `reason`: bad_time, unknown_energy, future, late, or null if valid."""
    ts, fetched_at = F.col("ts"), F.col("fetched_at")
    reason = (
        F.when(ts.isNull(), "bad_time")
        .when(parse_channel(F.col("energy")).isNull(), "unknown_energy")
        .when(ts > fetched_at, "future")
        .when(add_minutes(ts, delay_minutes) <= fetched_at, "late")
    )
    return with_parsed(records, "ts", parse_time_tag(F.col("time_tag"))).withColumn(
        "reason", reason
    )


def deduplicate_readings(validated: DataFrame, delay_minutes: int) -> DataFrame:
    """Deduplicate valid records by sensor, timestamp, channel and flux, with a watermark on `event_time`."""
    # Adding zero normalises -0.0 to 0.0, which the state store would otherwise treat as different keys.
    reading_columns = {
        "channel": parse_channel(F.col("energy")),
        "flux": finite_or_null(F.col("flux")) + 0.0,
    }
    return (
        validated.filter("reason IS NULL")
        .withColumns(reading_columns)
        .select(
            "sensor_id",
            "ts",
            *reading_columns,
            to_instant(F.col("ts")).alias("event_time"),
        )
        .withWatermark("event_time", f"{delay_minutes} minutes")
        .dropDuplicatesWithinWatermark(["sensor_id", "ts", *reading_columns])
    )


def _aggregate_minute_windows(readings: DataFrame) -> DataFrame:
    return (
        pivot_channels(readings)
        .groupBy("sensor_id", F.window("event_time", "1 minute"))
        .agg(*reading_sum_aggs())
    )


def _format_window_results(sums: DataFrame, start_column: str) -> DataFrame:
    means = with_means(sums).withColumnRenamed("n_samples", "n_readings")
    return means.withColumn(start_column, from_instant(F.col("window.start")))


def minute_means(readings: DataFrame) -> DataFrame:
    """Aggregate `deduplicate_readings` output by sensor and minute `ts`: `n_readings`, channel means and GOES class."""
    return _format_window_results(_aggregate_minute_windows(readings), "ts")


def hour_means(readings: DataFrame) -> DataFrame:
    """Like `minute_means`, but per `hour_start` and with `n_minutes`. Rolls up sums and counts as minutes close."""
    hours = _aggregate_minute_windows(readings).groupBy(
        "sensor_id", F.window(F.window_time("window"), "1 hour")
    )
    return _format_window_results(
        hours.agg(*merge_sum_aggs(), F.count("*").alias("n_minutes")), "hour_start"
    )
