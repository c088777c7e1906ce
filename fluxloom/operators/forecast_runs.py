"""Validate and name stored forecast runs, and reshape them for charts and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import (
    HOURS_PER_DAY,
    MINUTE,
    MINUTES_PER_DAY,
    day_of,
    add_minutes,
    twelve_hour_label,
    count_full_intervals,
)
from fluxloom.functions.flux import class_index, flare_class, finite_or_null
from fluxloom.functions.text import forecast_name
from fluxloom.operators.hourly import hourly_lists, resample_hours
from fluxloom.operators.rows import join_ranges, salted_join


def run_recency_struct(*extra_cols: str | Column) -> Column:
    """Return a struct ordered by `issued_at`, then `run_id`; its maximum is the latest run with its `extra_cols`."""
    return F.struct("issued_at", "run_id", *extra_cols)


def clean_forecast_rows(forecast_rows: DataFrame) -> DataFrame:
    """Drop forecast rows without a timestamp and replace non-finite predictions with null."""
    return forecast_rows.filter(F.col("ts").isNotNull()).withColumn(
        "long_flux_pred", finite_or_null(F.col("long_flux_pred"))
    )


def compute_run_spans(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the `runs` that have timestamped rows, with their `first_ts` (the run's start) and `last_ts`."""
    spans = forecasts.groupBy("run_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return runs.join(spans, "run_id")


def hourly_forecasts(forecasts: DataFrame, key: str = "run_id") -> DataFrame:
    """Resample each forecast to clock hours, from its first to its last, with the mean prediction and its class."""
    return resample_hours(forecasts, [key], "long_flux_pred").select(
        key,
        "hour_start",
        "n_rows",
        F.col("long_flux").alias("long_flux_pred"),
        F.col("goes_class").alias("goes_class_pred"),
    )


def validate_runs(
    runs: DataFrame, forecast_rows: DataFrame, horizon: int = MINUTES_PER_DAY
) -> DataFrame:
    """Report error counts and completeness over `horizon` minutes for every run, even those missing from `runs`."""
    flux = finite_or_null(F.col("long_flux_pred"))
    ts = F.col("ts")
    start = F.col("start")
    per_timestamp = forecast_rows.groupBy("run_id", "ts").agg(
        F.count("*").alias("n_rows"),
        F.count_if(flux.isNull() | (flux <= 0)).alias("n_bad_flux"),
        F.count_if(~F.col("goes_class_pred").eqNullSafe(flare_class(flux))).alias(
            "n_wrong_label"
        ),
    )
    lead_minutes = count_full_intervals(start, ts, MINUTE)
    per_run = (
        salted_join(
            per_timestamp,
            forecast_rows.groupBy("run_id").agg(F.min(ts).alias("start")),
            ["run_id"],
            "ts",
        )
        .groupBy("run_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_bad_flux", "n_wrong_label")
            ),
            F.count(ts).alias("n_times"),
            F.count_if(
                (lead_minutes < horizon) & (add_minutes(start, lead_minutes) == ts)
            ).alias("n_expected"),
        )
    )
    error_cols = ["n_absent", "n_bad_flux", "n_wrong_label"]
    is_complete = (
        F.col("is_listed")
        & (F.col("n_rows") == horizon)
        & (F.greatest(*error_cols) == 0)
    )
    return (
        per_run.join(
            runs.select("run_id", F.lit(True).alias("is_listed")), "run_id", "full"
        )
        .fillna(0)
        .fillna(False)
        .withColumn("n_absent", horizon - F.col("n_expected"))
        .select(
            "run_id",
            "is_listed",
            "n_rows",
            "n_times",
            *error_cols,
            is_complete.alias("is_complete"),
        )
    )


def add_output_names(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the `runs` that have timestamped rows, each with the `output_name` it would be published under."""
    output_name = forecast_name(
        F.col("model_name"), F.col("first_ts"), F.col("last_ts")
    )
    return compute_run_spans(runs, forecasts).select(
        "sensor_id", output_name.alias("output_name"), "run_id", "issued_at"
    )


def get_latest_run_per_name(named_runs: DataFrame) -> DataFrame:
    """Return the latest run per sensor and output name, with the number of runs it supersedes."""
    return (
        named_runs.groupBy("sensor_id", "output_name")
        .agg(
            F.max(run_recency_struct()).alias("newest"),
            (F.count("*") - 1).alias("n_replaced"),
        )
        .select("sensor_id", "output_name", "newest.*", "n_replaced")
    )


def build_overlay_lines(
    runs: DataFrame, forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Build `forecast` and `actual` chart lines over the span of each run in `runs`, for a logarithmic axis."""
    spans = compute_run_spans(runs, forecasts)
    predicted = forecasts.groupBy("run_id", "ts").agg(
        F.avg("long_flux_pred").alias("flux")
    )
    measured = actuals.groupBy("sensor_id", "ts").agg(F.avg("long_flux").alias("flux"))
    forecast_line = salted_join(predicted, spans, ["run_id"], "ts")
    actual_line = join_ranges(measured, spans, "sensor_id", "first_ts", "last_ts")
    return (
        forecast_line.select("run_id", F.lit("forecast").alias("line"), "ts", "flux")
        .unionByName(
            actual_line.select("run_id", F.lit("actual").alias("line"), "ts", "flux")
        )
        .withColumn("axis_value", F.when(F.col("flux") > 0, F.log10("flux")))
    )


def build_day_documents(
    runs: DataFrame, forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Build one nested row per day for each run in `runs`, with arrays of hourly predictions and actuals."""
    return (
        hourly_lists(forecasts, ["run_id"], "long_flux_pred", "hourly_pred")
        .join(runs, "run_id")
        .join(
            hourly_lists(actuals, ["sensor_id"], "long_flux", "hourly_actual"),
            ["sensor_id", "report_date"],
            "left",
        )
        .withColumn("hourly_actual", F.coalesce("hourly_actual", F.array()))
        .select("run_id", "report_date", "sensor_id", "hourly_actual", "hourly_pred")
    )


def build_dashboard_strips(runs: DataFrame, hourly_forecasts: DataFrame) -> DataFrame:
    """Return 24 labelled hours and a headline per sensor and day, from the latest run covering that whole day."""
    hour_of_day = F.col("hour_of_day")
    strips = (
        hourly_forecasts.groupBy(
            "run_id", day_of(F.col("hour_start")).alias("forecast_date")
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hour_start", "goes_class_pred"))
            ).alias("hours")
        )
        .filter(F.size("hours") == HOURS_PER_DAY)
        .join(runs, "run_id")
        .groupBy("sensor_id", "forecast_date")
        .agg(
            F.max(
                run_recency_struct(F.col("hours.goes_class_pred").alias("classes"))
            ).alias("newest")
        )
    )
    return strips.select(
        "*", F.posexplode("newest.classes").alias("hour_of_day", "goes_class")
    ).select(
        "sensor_id",
        "forecast_date",
        hour_of_day,
        "newest.run_id",
        twelve_hour_label(hour_of_day).alias("time_label"),
        F.concat("goes_class", F.lit("-Class")).alias("class_label"),
        class_index(F.col("goes_class")).alias("class_index"),
        F.concat(F.col("newest.classes")[0], F.lit("-Class")).alias("headline"),
    )
