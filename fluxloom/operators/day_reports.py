"""Daily reports that compare a day's forecast, seeded from the previous day's feed, with its actual readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import (
    DAY,
    MINUTES_PER_DAY,
    day_of,
    start_of_day,
    add_seconds,
)
from fluxloom.functions.text import parse_date
from fluxloom.models.forecaster import FLOOR_SHORT, Forecaster
from fluxloom.operators.forecasting import forecast_minutes, build_seeds_from_pairs
from fluxloom.operators.hourly import hourly_lists
from fluxloom.operators.rows import KeySet, salted_join

REPORT_KEY = ["sensor_id", "report_date"]

# Offset of each report slice, in days before the report date.
_SLICE_DAY_OFFSETS = {"seed": 1, "actual": 0}


def _with_report_date(requests: DataFrame) -> DataFrame:
    return requests.withColumn("report_date", parse_date(F.col("date_iso")))


def _assign_pairs_to_days(pairs: DataFrame) -> DataFrame:
    """Add each pair's `day`. Days end at exactly 23:59:59, so pairs a fraction of a second later are dropped."""
    return pairs.withColumn("day", day_of(F.col("ts"))).filter(
        F.col("ts") <= add_seconds(start_of_day(F.col("day")), DAY - 1)
    )


def _explode_slices(df: DataFrame) -> DataFrame:
    slices = F.array(
        *(
            F.struct(F.lit(name), F.lit(days))
            for name, days in _SLICE_DAY_OFFSETS.items()
        )
    )
    return df.select("*", F.inline(slices).alias("slice_name", "days_before"))


def _get_requested_slices(requests: DataFrame) -> DataFrame:
    reports = _with_report_date(requests).select(*REPORT_KEY).dropna().distinct()
    return _explode_slices(reports).withColumn(
        "day", F.date_sub("report_date", "days_before")
    )


def get_required_days(requests: DataFrame) -> KeySet:
    """Return the (sensor, day) keys of the feed data needed to build the requested reports."""
    return KeySet.of(_get_requested_slices(requests).select("sensor_id", "day"))


def day_slices(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the feed pairs for the `seed` and `actual` days of each distinct report with a valid request."""
    return (
        _get_requested_slices(requests)
        .join(_assign_pairs_to_days(pairs), ["sensor_id", "day"])
        .select(
            *REPORT_KEY, "ts", "slice_name", "long_flux", "short_flux", "goes_class"
        )
    )


def check_requests(requests: DataFrame, pairs: DataFrame, window: int) -> DataFrame:
    """Return each request's `status`: `bad_date`, `not_enough_seed` (fewer than `window` seed rows) or `ok`."""
    counts = {name: f"n_{name}_rows" for name in _SLICE_DAY_OFFSETS}
    available = (
        _explode_slices(
            _assign_pairs_to_days(pairs).groupBy("sensor_id", "day").count()
        )
        .groupBy("sensor_id", F.date_add("day", "days_before").alias("report_date"))
        .agg(
            *(
                F.sum(F.when(F.col("slice_name") == name, F.col("count"))).alias(
                    counts[name]
                )
                for name in _SLICE_DAY_OFFSETS
            )
        )
    )
    is_valid_date = F.col("report_date").isNotNull()
    status = (
        F.when(~is_valid_date, "bad_date")
        .when(F.col("n_seed_rows") < window, "not_enough_seed")
        .otherwise("ok")
    )
    return (
        salted_join(
            _with_report_date(requests), available, REPORT_KEY, "request_id", "left"
        )
        .withColumns(
            {
                count: F.when(is_valid_date, F.coalesce(count, F.lit(0)))
                for count in counts.values()
            }
        )
        .select(
            "request_id",
            "sensor_id",
            status.alias("status"),
            "report_date",
            F.date_sub("report_date", _SLICE_DAY_OFFSETS["seed"]).alias("seed_date"),
            *counts.values(),
        )
    )


def build_reports(slices: DataFrame, model: Forecaster) -> DataFrame:
    """Build one nested row for each report in `day_slices` that has enough seed rows for the model."""
    seeds = build_seeds_from_pairs(
        slices.filter(F.col("slice_name") == "seed"), REPORT_KEY, model.window
    )
    seeds = seeds.withColumn("origin_ts", start_of_day(F.col("report_date")))
    forecast = forecast_minutes(seeds, model, MINUTES_PER_DAY, FLOOR_SHORT)
    actuals = slices.filter(F.col("slice_name") == "actual")
    return (
        hourly_lists(forecast, ["sensor_id"], "long_flux_pred", "hourly_pred")
        .join(
            hourly_lists(actuals, ["sensor_id"], "long_flux", "hourly_actual"),
            REPORT_KEY,
            "left",
        )
        .select(
            *REPORT_KEY,
            F.coalesce("hourly_actual", F.array()).alias("hourly_actual"),
            "hourly_pred",
        )
    )


def explode_report_hours(reports: DataFrame) -> DataFrame:
    """Flatten nested reports to one row per report, side (`pred` or `actual`) and hour."""
    sides = F.create_map(F.lit("pred"), "hourly_pred", F.lit("actual"), "hourly_actual")
    return reports.select(*REPORT_KEY, F.explode(sides).alias("side", "hours")).select(
        *REPORT_KEY, "side", F.inline("hours")
    )
