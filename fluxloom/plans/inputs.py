"""Shared readers for the input tables and the views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import day_of
from fluxloom.models.shapes import SampleShape
from fluxloom.operators.cleaning import build_log_series, compute_series_extents
from fluxloom.operators.collection import collect_minutes, get_requested_days
from fluxloom.operators.feed import (
    get_current_pairs,
    parse_valid_records,
    parse_valid_records_for_days,
)
from fluxloom.operators.forecast_runs import clean_forecast_rows
from fluxloom.operators.forecasting import build_latest_seeds, add_readiness_status
from fluxloom.operators.minute_files import parse_valid_minutes, parse_minutes
from fluxloom.operators.minutes import union_tiers
from fluxloom.operators.rows import KeySet
from fluxloom.operators.segments import SEGMENT_MINUTES, build_sample_segments
from fluxloom.sources.sinks import report_rows
from fluxloom.sources.tables import read_table


def read_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Read the valid records from the live feed."""
    return parse_valid_records(read_table(spark, tables, "feed_records"))


def read_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Read the latest long and short channel readings per sensor and timestamp from the live feed."""
    return get_current_pairs(read_feed(spark, tables))


def read_pairs_for_days(spark: SparkSession, tables: str, days: KeySet) -> DataFrame:
    """Read the latest channel pairs, filtering to the given sensors and days before pairing."""
    return get_current_pairs(
        parse_valid_records_for_days(
            read_table(spark, tables, "feed_records", days), days
        )
    )


def read_archive(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Read the archive samples and the archive file listing."""
    return read_table(spark, tables, "archive_samples"), read_table(
        spark, tables, "archive_files"
    )


def read_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the union of per-minute sums from the archive and the live feed."""
    return union_tiers(*read_archive(spark, tables), read_pairs(spark, tables))


def read_collected(
    spark: SparkSession, tables: str, routed_requests: DataFrame
) -> DataFrame:
    """Return the minute rows for routed requests, aggregating only the requested sensors and days."""
    days = get_requested_days(routed_requests)
    files = read_table(spark, tables, "archive_files")
    samples = days.restrict(
        read_table(spark, tables, "archive_samples", days),
        day=day_of(F.col("sample_time")),
    )
    return collect_minutes(
        routed_requests,
        union_tiers(samples, files, read_pairs_for_days(spark, tables, days)),
    )


def read_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Read and parse the minute files, keeping rows with a valid timestamp."""
    return parse_valid_minutes(read_table(spark, tables, "minute_rows"))


def read_samples(
    spark: SparkSession,
    tables: str,
    shape: SampleShape,
    segment_minutes: int = SEGMENT_MINUTES,
) -> DataFrame:
    """Return all training samples from the cleaned minute files as segments."""
    return build_sample_segments(
        build_log_series(read_minutes(spark, tables)), shape, segment_minutes
    )


def read_latest_seeds(spark: SparkSession, tables: str, window: int) -> DataFrame:
    """Return the latest seed of each sensor whose cleaned series has both channels and at least `window` minutes."""
    return build_latest_seeds(
        build_log_series(read_minutes(spark, tables), last_minutes=window), window
    )


def read_forecasts(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Read the forecast run metadata and the forecast rows with a non-null timestamp."""
    return read_table(spark, tables, "forecast_runs"), clean_forecast_rows(
        read_table(spark, tables, "forecast_rows")
    )


def read_extents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the length and time range of the cleaned series for each sensor in the minute files."""
    return compute_series_extents(
        parse_minutes(read_table(spark, tables, "minute_rows"))
    )


def report_skipped_sensors(
    spark: SparkSession,
    tables: str,
    output: str,
    min_rows: int,
    report_name: str = "skipped_sensors",
) -> None:
    """Report the sensors that a job skips because their series is too short or is missing a channel."""
    status = F.col("status")
    report_rows(
        add_readiness_status(read_extents(spark, tables), min_rows).filter(
            status != "ready"
        ),
        output,
        report_name,
        too_short=F.count_if(status == "too_short"),
        no_channel=F.count_if(status == "no_channel"),
    )
