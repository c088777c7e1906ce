"""Serve requests for a sensor's time range from the archive, the live feed or both.

The feed covers the seven days before a request runs; older data comes from the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import DAY, day_of, date_range, add_seconds
from fluxloom.operators.minutes import merge_sum_aggs, with_means
from fluxloom.operators.rows import KeySet, join_ranges, with_hour
from fluxloom.session import repartition_by_input_size

FEED_DAYS = 7

_SPAN_COLUMNS = ("archive_from", "archive_to", "feed_from", "feed_to")


def route_requests(requests: DataFrame, feed_days: int = FEED_DAYS) -> DataFrame:
    """Validate each time range, cap its end at `run_at`, and split it into an archive span and a feed span."""
    start = F.col("start_time")
    is_valid = F.coalesce(F.col("end_time") >= start, F.lit(False))
    end = F.least("end_time", "run_at")
    cutoff = add_seconds(F.col("run_at"), -feed_days * DAY)
    archive_to = F.least(end, add_seconds(cutoff, -1))
    feed_from = F.greatest(start, cutoff)
    has_archive = is_valid & (start <= archive_to)
    has_feed = is_valid & (feed_from <= end)
    route = (
        F.when(~is_valid, "rejected")
        .when(has_archive & has_feed, "both")
        .when(has_archive, "archive")
        .when(has_feed, "feed")
        .otherwise("none")
    )
    return requests.select(
        "request_id",
        "sensor_id",
        "dataset",
        "run_at",
        route.alias("route"),
        F.when(has_archive, start).alias("archive_from"),
        F.when(has_archive, archive_to).alias("archive_to"),
        F.when(has_feed, feed_from).alias("feed_from"),
        F.when(has_feed, end).alias("feed_to"),
        F.when(is_valid, start).alias("range_from"),
        F.when(is_valid, end).alias("range_to"),
    )


def get_requested_days(routed: DataFrame) -> KeySet:
    """Return the (sensor, day) keys covered by the routed requests."""
    days = date_range(F.col("range_from"), F.col("range_to"))
    return KeySet.of(routed.select("sensor_id", F.explode(days).alias("day")))


def count_archive_files(routed: DataFrame, files: DataFrame) -> DataFrame:
    """Count the total and unreadable archive files in each routed request's archive span."""
    daily_counts = files.groupBy("sensor_id", "file_day").agg(
        F.count("*").alias("n_files"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
    )
    return (
        routed.withColumn(
            "file_day",
            F.explode_outer(date_range(F.col("archive_from"), F.col("archive_to"))),
        )
        .join(daily_counts, ["sensor_id", "file_day"], "left")
        .groupBy("request_id", "route", *_SPAN_COLUMNS)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_files", "n_unreadable")
            )
        )
    )


def collect_minutes(routed: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each routed request's per-minute mean flux and GOES class, from the minute sums of `union_tiers`.

    Archive files are selected by day and included in full, so their readings may extend past the archive span and be
    averaged with feed readings. Large tiers are shuffled once, by sensor and hour, for the join and both aggregations.
    """
    from_feed = F.col("file_day").isNull() & (F.col("ts") >= F.col("feed_from"))
    from_archive = F.col("file_day").between(
        day_of(F.col("archive_from")), day_of(F.col("archive_to"))
    )
    by_hour = repartition_by_input_size(with_hour(tiers), "sensor_id", "_hour")
    per_file_day = by_hour.groupBy("sensor_id", "_hour", "ts", "file_day").agg(
        *merge_sum_aggs()
    )
    return (
        join_ranges(per_file_day, routed, "sensor_id", "range_from", "range_to")
        .filter(from_feed | from_archive)
        .groupBy("request_id", "ts", "sensor_id", "_hour", "dataset", "run_at")
        .agg(*merge_sum_aggs())
        .transform(with_means)
        .select(
            "request_id",
            "ts",
            "sensor_id",
            "long_flux",
            "short_flux",
            "goes_class",
            "dataset",
            "run_at",
        )
    )


def add_request_outcomes(routes: DataFrame, collected: DataFrame) -> DataFrame:
    """Add each routed request's minute count, `n_saved`, and its `outcome`: `rejected`, `empty` or `saved`."""
    counts = collected.groupBy("request_id").agg(F.count("*").alias("n_saved"))
    outcome = (
        F.when(F.col("route") == "rejected", "rejected")
        .when(F.col("n_saved") == 0, "empty")
        .otherwise("saved")
    )
    return (
        routes.join(counts, "request_id", "left")
        .fillna(0, ["n_saved"])
        .withColumn("outcome", outcome)
    )


def get_latest_per_minute(collected: DataFrame) -> DataFrame:
    """Deduplicate by sensor and minute, keeping the row with the latest `run_at`, then the highest `request_id`."""
    payload = F.struct("request_id", "long_flux", "short_flux", "goes_class")
    latest = F.max_by(payload, F.struct("run_at", "request_id")).alias("newest")
    return (
        collected.groupBy("sensor_id", "ts")
        .agg(latest)
        .select("sensor_id", "ts", "newest.*")
    )
