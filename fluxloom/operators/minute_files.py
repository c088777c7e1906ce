"""Parse and audit the raw text rows of minute files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.flux import CHANNELS, flare_class
from fluxloom.functions.text import parse_flux, parse_time
from fluxloom.operators.rows import with_parsed


def parse_minutes(raw_minutes: DataFrame) -> DataFrame:
    """Parse the timestamp and flux columns of every row; malformed or empty values become null."""
    flux_cols = {
        f"{channel}_flux": parse_flux(F.col(f"{channel}_flux")) for channel in CHANNELS
    }
    return with_parsed(raw_minutes, "ts", parse_time(F.col("ts"))).withColumns(
        flux_cols
    )


def parse_valid_minutes(raw_minutes: DataFrame) -> DataFrame:
    """Return the parsed rows that have a valid timestamp."""
    return parse_minutes(raw_minutes).filter(F.col("ts").isNotNull())


def audit_minutes(minutes: DataFrame) -> DataFrame:
    """Count, per sensor, the parsed rows that cleaning would drop, merge or fill, and the incorrect labels.

    A row is on the grid if it has the same second of the minute as the sensor's earliest row. Pre-aggregating
    by that second reduces the check to selecting one of at most 60 subtotals, avoiding another scan.
    """
    long_flux = F.col("long_flux")
    has_timestamp = F.col("ts").isNotNull()
    has_correct_label = F.col("goes_class").eqNullSafe(flare_class(long_flux))
    error_conditions = {
        "n_bad_time": ~has_timestamp,
        "n_bad_long": has_timestamp & long_flux.isNull(),
        "n_bad_short": has_timestamp & F.col("short_flux").isNull(),
        "n_wrong_label": has_timestamp & long_flux.isNotNull() & ~has_correct_label,
    }
    subtotals = [F.sum(name).alias(name) for name in ("n_rows", *error_conditions)]
    per_sensor = (
        minutes.groupBy("sensor_id", "ts")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
        .groupBy("sensor_id", F.second("ts"))
        .agg(*subtotals, F.count("ts").alias("n_times"), F.min("ts").alias("first_ts"))
        .groupBy("sensor_id")
        .agg(
            *subtotals,
            F.sum("n_times").alias("n_times"),
            F.min_by("n_rows", "first_ts").alias("n_on_grid"),
        )
    )
    n_timestamped = F.col("n_rows") - F.col("n_bad_time")
    error_cols = [
        "n_bad_time",
        "n_repeated",
        "n_off_grid",
        "n_bad_long",
        "n_bad_short",
        "n_wrong_label",
    ]
    return per_sensor.withColumns(
        {
            "n_repeated": n_timestamped - F.col("n_times"),
            "n_off_grid": n_timestamped - F.coalesce("n_on_grid", F.lit(0)),
        }
    ).select(
        "sensor_id",
        "n_rows",
        *error_cols,
        (F.greatest(*error_cols) == 0).alias("is_clean"),
    )
