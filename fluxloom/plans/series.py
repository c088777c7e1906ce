"""Jobs that read, audit and clean the sensors' minute files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTE, MINUTES_PER_DAY, add_minutes
from fluxloom.models.shapes import BLOCK, ONE_STEP
from fluxloom.operators import cleaning
from fluxloom.operators.forecasting import add_readiness_status
from fluxloom.operators.minute_files import audit_minutes, parse_minutes
from fluxloom.operators.scaling import standardise_channels
from fluxloom.plans.inputs import read_extents, read_minutes
from fluxloom.session import checkpoint, run_concurrently, new_scratch_path
from fluxloom.sources.model_store import load_scaler
from fluxloom.sources.series_files import (
    check_series_files,
    read_series_files,
    store_series,
)
from fluxloom.sources.sinks import (
    observe_metrics,
    report_metrics,
    report_rows,
    write_csv,
    write_table,
)
from fluxloom.sources.tables import read_table


def read_minute_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the minute files as CSV, then read them back and parse them, converting malformed values to null.

    Writes `minute_rows.csv`, so other jobs can use `output` as their input directory, and `typed_minutes`.
    Reports each column's null count after parsing, and how many of those nulls came from malformed values.
    """
    output = output or new_scratch_path(spark, "minute-csv")
    write_csv(read_table(spark, tables, "minute_rows"), f"{output}/minute_rows.csv")
    raw_rows = read_table(spark, output, "minute_rows")
    null_count_exprs = {
        column: F.count_if(F.isnull(column))
        for column in raw_rows.drop("sensor_id").columns
    }
    raw_rows, raw_observation = observe_metrics(raw_rows, **null_count_exprs)
    parsed_rows, parsed_observation = observe_metrics(
        parse_minutes(raw_rows).replace("", None, "goes_class"), **null_count_exprs
    )
    stored_rows = write_table(parsed_rows, f"{output}/typed_minutes")
    nulls_before = raw_observation.get
    nulls_after = parsed_observation.get
    metrics = {
        column: {
            "null": nulls_after[column],
            "became_null": nulls_after[column] - nulls_before[column],
        }
        for column in null_count_exprs
    }
    report_metrics(spark, output, "null_cells", metrics)
    return stored_rows


def import_series_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Import the single-series CSV files `minutes/<sensor id>.csv` and `forecast/<run id>.csv` under `tables`.

    Columns are resolved from each file's header. Empty files and files missing a required column are reported and
    skipped. Rows are written with their ids to the `minute_rows` and `forecast_rows` tables; reimporting a series
    overwrites only that series' rows.
    """
    output = output or new_scratch_path(spark, "imported")
    files = checkpoint(check_series_files(spark, tables))
    accepted_files = files.filter("is_accepted")
    rows = checkpoint(read_series_files(accepted_files, tables))
    run_concurrently(
        spark,
        lambda: store_series(rows, accepted_files, "minutes", output),
        lambda: store_series(rows, accepted_files, "forecast", output),
        lambda: report_rows(
            files.filter("NOT is_accepted").drop("is_accepted", "uri"),
            output,
            "rejected_files",
        ),
    )
    return rows


def validate_minute_files(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each sensor's minute file for data that cleaning would drop, merge or fill."""
    return audit_minutes(parse_minutes(read_table(spark, tables, "minute_rows")))


def densify_minute_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Reindex each series to a regular one-minute grid, with null flux for missing minutes."""
    return cleaning.densify(read_minutes(spark, tables))


def clean_minute_series(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the minute files into gap-free, interpolated series for training and forecasting."""
    return cleaning.interpolate(read_minutes(spark, tables))


def carry_fill_series(spark: SparkSession, tables: str) -> DataFrame:
    """Forward-fill gaps instead of interpolating, and include the age of each value."""
    return cleaning.forward_fill(read_minutes(spark, tables))


def gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """List the ranges of missing minutes that cleaning must impute, per channel."""
    return cleaning.find_gaps(read_minutes(spark, tables))


def seed_readiness(
    spark: SparkSession, tables: str, horizon: int = MINUTES_PER_DAY
) -> DataFrame:
    """Return whether each sensor has enough history for each model, and the time range its forecast would cover."""
    model_windows = F.array(
        *(
            F.struct(F.lit(shape.model_name), F.lit(shape.window))
            for shape in (ONE_STEP, BLOCK)
        )
    )
    extents_by_model = read_extents(spark, tables).select(
        "*", F.inline(model_windows).alias("model_name", "window")
    )
    seed_end = F.when(F.col("status") == "ready", F.col("last_ts"))
    return add_readiness_status(extents_by_model, F.col("window")).select(
        "sensor_id",
        "model_name",
        "status",
        "n_minutes",
        "first_ts",
        "last_ts",
        add_minutes(seed_end, 1).alias("forecast_start"),
        add_minutes(seed_end, horizon).alias("forecast_end"),
    )


def seed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each sensor's latest twelve hours of cleaned log flux as the seed for a one-step forecast."""
    seed_start = F.col("last_second") - (ONE_STEP.window - 1) * MINUTE
    slot = ((F.col("second") - seed_start) / MINUTE).cast("int")
    return (
        cleaning.build_log_series(
            read_minutes(spark, tables), last_minutes=ONE_STEP.window
        )
        .filter(seed_start >= F.col("first_second"))
        .select("sensor_id", slot.alias("slot"), "ts", "log_long", "log_short")
    )


def standardize_series(
    spark: SparkSession, tables: str, models: str | None = None
) -> DataFrame:
    """Standardise the cleaned series with the block model's saved input scaler, then inverse-transform it to flux."""
    scaler = load_scaler(
        spark, models or tables, BLOCK.input_scaler, BLOCK.n_input_scales
    )
    return standardise_channels(clean_minute_series(spark, tables), scaler)
