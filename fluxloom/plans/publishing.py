"""Jobs that validate stored forecast runs and publish hourly files, named outputs, and chart and dashboard data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.operators import forecast_runs
from fluxloom.operators.rows import salted_join
from fluxloom.plans.inputs import read_forecasts, read_minutes
from fluxloom.session import checkpoint, new_scratch_path
from fluxloom.sources.sinks import (
    replace_partitions,
    report_metrics,
    write_csv_per_key,
    write_documents,
)
from fluxloom.sources.tables import read_stored, read_table

PUBLISHED_SCHEMA = (
    "run_id bigint, issued_at timestamp_ntz, ts timestamp_ntz, long_flux_pred double, goes_class_pred string,"
    " sensor_id bigint, output_name string"
)


def validate_forecast_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Check that every forecast run is a complete, consistent 24-hour forecast before it is used."""
    runs = read_table(spark, tables, "forecast_runs")
    forecast_rows = read_table(spark, tables, "forecast_rows")
    return forecast_runs.validate_runs(runs, forecast_rows)


def hourly_forecast_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Resample minute forecasts to hourly resolution and write them as CSV to `hourly/run_id=<id>`.

    Reports the number of minute rows read and hourly rows written.
    """
    output = output or new_scratch_path(spark, "hourly-forecasts")
    forecast_rows = read_table(spark, tables, "forecast_rows")
    hourly_rows = checkpoint(
        forecast_runs.hourly_forecasts(forecast_runs.clean_forecast_rows(forecast_rows))
    )
    write_csv_per_key(hourly_rows, f"{output}/hourly", ["run_id"], "hour_start")
    metrics = {
        "minute_rows_read": forecast_rows.count(),
        "hourly_rows_written": hourly_rows.count(),
    }
    report_metrics(spark, output, "hourly_forecasts", metrics)
    return hourly_rows


def publish_forecasts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest run per sensor and output name, where the name is derived from the model and date range.

    Writes the minute rows to `published/sensor_id=<id>/output_name=<name>` and returns a summary of the table after
    the write. A stored run is retained if it is newer than all incoming runs for its partition.
    """
    path = f"{output or new_scratch_path(spark, 'published')}/published"
    partition_cols = ["sensor_id", "output_name"]
    runs, forecasts = read_forecasts(spark, tables)
    incoming_runs = forecast_runs.add_output_names(runs, forecasts)
    stored_runs = read_stored(spark, path, PUBLISHED_SCHEMA).select(
        incoming_runs.columns
    )
    latest_runs = checkpoint(
        forecast_runs.get_latest_run_per_name(
            incoming_runs.unionByName(stored_runs).distinct()
        )
    )
    replace_partitions(
        salted_join(forecasts, latest_runs.drop("n_replaced"), ["run_id"], "ts"),
        path,
        *partition_cols,
    )
    return (
        read_stored(spark, path, PUBLISHED_SCHEMA)
        .groupBy(*partition_cols, "run_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_rows"),
        )
        .join(latest_runs.select(*partition_cols, "n_replaced"), partition_cols)
    )


def forecast_overlay(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the forecast and actual series for each run's validation chart as CSV to `overlay/run_id=<id>`."""
    output = output or new_scratch_path(spark, "overlay")
    lines = checkpoint(
        forecast_runs.build_overlay_lines(
            *read_forecasts(spark, tables), read_minutes(spark, tables)
        )
    )
    write_csv_per_key(lines, f"{output}/overlay", ["run_id"], "ts")
    return lines


def day_report_documents(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export stored forecasts with their actuals as nested JSON day documents in `documents`."""
    output = output or new_scratch_path(spark, "day-documents")
    documents = forecast_runs.build_day_documents(
        *read_forecasts(spark, tables), read_minutes(spark, tables)
    )
    return write_documents(documents, f"{output}/documents")


def dashboard_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Build the dashboard's hourly strip and headline from the latest complete forecast per sensor and day."""
    runs, forecasts = read_forecasts(spark, tables)
    return forecast_runs.build_dashboard_strips(
        runs, forecast_runs.hourly_forecasts(forecasts)
    )
