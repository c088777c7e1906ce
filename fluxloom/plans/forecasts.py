"""Inference jobs that use the saved models: forecasts, daily reports, hindcasts, backtests and backfills."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTES_PER_DAY, day_of, add_minutes
from fluxloom.functions.flux import flare_class, flux_from_log, is_same_class
from fluxloom.functions.text import forecast_name
from fluxloom.models.forecaster import (
    BLOCK_FEEDBACK,
    FLOOR_SHORT,
    HOLD_SHORT,
    FeedbackPolicy,
)
from fluxloom.models.shapes import BLOCK, BLOCK_TREES, ONE_STEP, SampleShape
from fluxloom.operators import day_reports, forecasting, sensor_models
from fluxloom.operators.cleaning import build_log_series
from fluxloom.operators.forecast_runs import compute_run_spans
from fluxloom.plans.inputs import (
    read_extents,
    read_forecasts,
    read_latest_seeds,
    read_minutes,
    read_pairs_for_days,
    read_samples,
    report_skipped_sensors,
)
from fluxloom.session import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    repartition_across_cores,
)
from fluxloom.sources.kept_tables import (
    AppendOnlyTable,
    MergedTable,
    partition_by_day,
    new_load_id,
    upsert_by_key,
)
from fluxloom.sources.model_store import load_model, save_and_reload
from fluxloom.sources.schemas import SCHEMAS
from fluxloom.sources.sinks import report_rows, write_csv_per_key, write_documents
from fluxloom.sources.tables import read_table

# Each backfilled sensor-day is a single row, so it cannot be partially written.
_BACKFILL_SCHEMA = "sensor_id bigint, origin_ts timestamp_ntz, log_flux_pred array<double>, forecast_date date"


def write_named_forecasts(
    forecast: DataFrame, path: str, model_name: Column | str, horizon: int
) -> None:
    """Write each sensor's forecast as CSV, named by model and dates, overwriting any forecast of the same name."""
    first_ts = add_minutes(F.col("ts"), 1 - F.col("step"))
    name = forecast_name(
        F.lit(model_name), first_ts, add_minutes(first_ts, horizon - 1)
    )
    write_csv_per_key(
        forecast.withColumn("output_name", name).drop("step"),
        path,
        ["sensor_id", "output_name"],
        "ts",
    )


def _forecast_latest(
    spark: SparkSession,
    tables: str,
    output: str | None,
    models: str,
    horizon: int,
    shape: SampleShape,
    feedback: FeedbackPolicy,
) -> DataFrame:
    output = output or new_scratch_path(spark, "forecast")
    model = load_model(spark, models, shape)
    predictions = forecasting.forecast_minutes(
        read_latest_seeds(spark, tables, shape.window), model, horizon, feedback
    )
    forecast, _ = run_concurrently(
        spark,
        lambda: checkpoint(predictions.drop("short_flux_pred")),
        lambda: report_skipped_sensors(spark, tables, output, shape.window),
    )
    write_named_forecasts(forecast, f"{output}/forecasts", shape.model_name, horizon)
    return forecast


def forecast_one_step(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    horizon: int = MINUTES_PER_DAY,
    models: str | None = None,
) -> DataFrame:
    """Forecast every sensor autoregressively, one minute at a time, with the one-step model.

    The short channel is fed back at the flux floor. Writes CSV to `forecasts/sensor_id=<id>/output_name=<name>`
    and reports sensors with insufficient history or a missing channel.
    """
    return _forecast_latest(
        spark, tables, output, models or tables, horizon, ONE_STEP, FLOOR_SHORT
    )


def forecast_blocks(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    horizon: int = MINUTES_PER_DAY,
    models: str | None = None,
) -> DataFrame:
    """Forecast every sensor autoregressively, in 60-minute blocks, with the block model.

    The short channel is held at its last value, and the horizon must be a multiple of 60. Writes the same
    outputs and reports as `forecast_one_step`.
    """
    return _forecast_latest(
        spark, tables, output, models or tables, horizon, BLOCK, BLOCK_FEEDBACK
    )


def forecast_with_block_trees(
    spark: SparkSession,
    tables: str,
    models: str,
    output: str | None = None,
    horizon: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Forecast like `forecast_blocks`, using the tree model saved by `train_block_trees` in the `models` directory."""
    return _forecast_latest(
        spark, tables, output, models, horizon, BLOCK_TREES, BLOCK_FEEDBACK
    )


def forecast_with_sensor_models(
    spark: SparkSession,
    tables: str,
    models: str,
    output: str | None = None,
    horizon: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Forecast every sensor with its own model, saved by `train_per_sensor_models` in the `models` directory.

    Uses the same feedback policy and output layout as `forecast_one_step`. There is no fallback model: sensors
    with no model, insufficient history or a missing channel are skipped and reported.
    """
    output = output or new_scratch_path(spark, "sensor-forecast")
    per_sensor_models = spark.read.schema(sensor_models.MODELS_SCHEMA).parquet(
        f"{models}/sensor_models"
    )
    seeds = read_latest_seeds(spark, tables, ONE_STEP.window)
    skipped = (
        forecasting.add_readiness_status(read_extents(spark, tables), ONE_STEP.window)
        .join(
            per_sensor_models.select("sensor_id", F.lit("ready").alias("status")),
            ["sensor_id", "status"],
            "left_anti",
        )
        .replace("ready", "no_model", "status")
    )
    forecast, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            sensor_models.forecast_per_sensor(
                seeds, per_sensor_models, horizon, FLOOR_SHORT
            )
        ),
        lambda: report_rows(skipped, output, "skipped_sensors"),
    )
    write_named_forecasts(
        forecast.drop("n_train"), f"{output}/forecasts", "per_sensor", horizon
    )
    return forecast


def _upsert_runs(updates: DataFrame, output: str, name: str, schema: str) -> DataFrame:
    """Upsert by `run_id` into `forecast_runs` or `forecast_rows`, both partitioned by issue date."""
    table = MergedTable(
        updates.sparkSession,
        f"{output}/{name}",
        schema,
        partition_by_day("issued_at"),
        f"{output}/{name}.parquet",
    )
    table.merge(new_load_id(), updates.select(table.columns), upsert_by_key("run_id"))
    return table.read()


def issue_forecast_runs(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    horizon: int = MINUTES_PER_DAY,
    one_step_model: str | None = None,
    block_model: str | None = None,
) -> DataFrame:
    """Forecast every sensor with both models and store the runs for the downstream scoring and publishing jobs.

    Upserts into `forecast_runs` and `forecast_rows`, and returns all stored runs. `issued_at` is the seed's last
    minute and `run_id` is a hash of the sensor, model and `issued_at`, so reissuing a run overwrites it.
    """
    output = output or new_scratch_path(spark, "runs")
    series = checkpoint(
        build_log_series(
            read_minutes(spark, tables), last_minutes=max(ONE_STEP.window, BLOCK.window)
        )
    )

    def build_forecast(
        shape: SampleShape, model_dir: str | None, feedback: FeedbackPolicy
    ) -> DataFrame:
        seeds = (
            forecasting.build_latest_seeds(series, shape.window)
            .withColumns(
                {
                    "model_name": F.lit(shape.model_name),
                    "issued_at": add_minutes(F.col("origin_ts"), -1),
                }
            )
            .withColumn("run_id", F.xxhash64("sensor_id", "model_name", "issued_at"))
        )
        return forecasting.forecast_minutes(
            seeds, load_model(spark, model_dir or tables, shape), horizon, feedback
        )

    one_step = build_forecast(ONE_STEP, one_step_model, FLOOR_SHORT)
    block = build_forecast(BLOCK, block_model, BLOCK_FEEDBACK)
    forecast_rows = checkpoint(one_step.unionByName(block))
    _upsert_runs(
        forecast_rows,
        output,
        "forecast_rows",
        f"{SCHEMAS['forecast_rows']}, issued_at timestamp_ntz",
    )
    return _upsert_runs(
        forecast_rows.filter(F.col("step") == 1),
        output,
        "forecast_runs",
        SCHEMAS["forecast_runs"],
    )


def forecast_hold_short(
    spark: SparkSession,
    tables: str,
    horizon: int = MINUTES_PER_DAY,
    models: str | None = None,
) -> DataFrame:
    """Compare one-step forecasts with the short flux held at its last value versus set to the flux floor."""
    model = load_model(spark, models or tables, ONE_STEP)
    rollouts = read_latest_seeds(spark, tables, model.window).withColumns(
        {
            "held": forecasting.rollout_expr(model, horizon, HOLD_SHORT),
            "floored": forecasting.rollout_expr(model, horizon, FLOOR_SHORT),
        }
    )
    floor_flux = flux_from_log(F.col("floored_log"))
    return forecasting.explode_forecast_steps(
        rollouts, F.col("held.long"), floored_log=F.col("floored.long")
    ).select(
        "sensor_id",
        "ts",
        "step",
        "long_flux_pred",
        "goes_class_pred",
        floor_flux.alias("floor_flux_pred"),
        (~is_same_class(F.col("long_flux_pred"), floor_flux)).alias("class_differs"),
    )


def model_store_roundtrip(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save both models to one directory, reload them, and predict each sensor's next minute."""
    output = output or new_scratch_path(spark, "models")
    series = build_log_series(
        read_minutes(spark, tables), last_minutes=max(ONE_STEP.window, BLOCK.window)
    )

    def predict_first_step(shape: SampleShape) -> DataFrame:
        model = save_and_reload(spark, output, shape, load_model(spark, tables, shape))
        return (
            forecasting.forecast_minutes(
                forecasting.build_latest_seeds(series, shape.window),
                model,
                model.block,
                HOLD_SHORT,
            )
            .filter(F.col("step") == 1)
            .select(
                F.lit(shape.model_name).alias("model_name"),
                "sensor_id",
                "ts",
                "long_flux_pred",
            )
        )

    one_step, block = run_concurrently(
        spark, lambda: predict_first_step(ONE_STEP), lambda: predict_first_step(BLOCK)
    )
    return one_step.unionByName(block)


def score_one_step_samples(
    spark: SparkSession, tables: str, models: str | None = None
) -> DataFrame:
    """Apply the one-step model to every historical twelve-hour window, and return predictions with actuals."""
    model = load_model(spark, models or tables, ONE_STEP)
    return (
        forecasting.predict_samples(
            read_samples(spark, tables, ONE_STEP), model, ONE_STEP
        )
        .withColumnRenamed("predicted", "predicted_log")
        .withColumn("long_flux_pred", flux_from_log(F.col("predicted_log")))
        .withColumn("goes_class_pred", flare_class(F.col("long_flux_pred")))
    )


def hourly_block_hindcast(
    spark: SparkSession, tables: str, models: str | None = None
) -> DataFrame:
    """Hindcast 60 minutes from every hour boundary with the block model, and return predictions with actuals."""
    model = load_model(spark, models or tables, BLOCK)
    return forecasting.hindcast_hours(
        build_log_series(read_minutes(spark, tables)), model
    )


def backtest_one_step_daily(
    spark: SparkSession, tables: str, models: str | None = None
) -> DataFrame:
    """Backtest the one-step model: forecast 24 hours from every midnight in history and score each day."""
    model = load_model(spark, models or tables, ONE_STEP)
    return forecasting.backtest(
        build_log_series(read_minutes(spark, tables)),
        model,
        MINUTES_PER_DAY,
        FLOOR_SHORT,
    )


def backtest_blocks_daily(
    spark: SparkSession, tables: str, models: str | None = None
) -> DataFrame:
    """Backtest the block model: forecast 24 hourly blocks from every midnight in history and score each day."""
    model = load_model(spark, models or tables, BLOCK)
    return forecasting.backtest(
        build_log_series(read_minutes(spark, tables)),
        model,
        MINUTES_PER_DAY,
        BLOCK_FEEDBACK,
    )


def backfill_missing_forecasts(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    models: str | None = None,
    days_per_commit: int = 31,
) -> DataFrame:
    """Backfill missing one-step forecasts for every sensor-day with sufficient history.

    Appends to the day-partitioned `backfill` table in batches of `days_per_commit` days. Sensor-days already in
    the table are skipped, so the job is resumable and idempotent.
    """
    output = output or new_scratch_path(spark, "backfill")
    table = AppendOnlyTable(
        spark, f"{output}/backfill", _BACKFILL_SCHEMA, partition_by_day("forecast_date")
    )
    model = load_model(spark, models or tables, ONE_STEP)
    key_columns = ["sensor_id", "forecast_date"]
    runs, forecasts = read_forecasts(spark, tables)
    existing_keys = (
        compute_run_spans(
            runs.filter(F.col("model_name") == ONE_STEP.model_name), forecasts
        )
        .select("sensor_id", day_of(F.col("first_ts")).alias("forecast_date"))
        .unionByName(table.read().select(*key_columns))
    )
    pending_seeds = checkpoint(
        forecasting.build_midnight_seeds(
            build_log_series(read_minutes(spark, tables)), model.window
        )
        .withColumn("forecast_date", day_of(F.col("origin_ts")))
        .join(existing_keys, key_columns, "left_anti")
    )
    log_flux_pred = forecasting.rollout_expr(model, MINUTES_PER_DAY, FLOOR_SHORT)[
        "long"
    ]
    pending_dates = sorted(
        row.forecast_date
        for row in pending_seeds.select("forecast_date").distinct().collect()
    )
    for batch in batched(pending_dates, days_per_commit):
        seeds = repartition_across_cores(
            pending_seeds.filter(F.col("forecast_date").between(batch[0], batch[-1])),
            *key_columns,
        )
        table.add(new_load_id(), seeds.withColumn("log_flux_pred", log_flux_pred))
    return forecasting.explode_forecast_steps(
        table.read(), F.col("log_flux_pred")
    ).select(*key_columns, "step", "ts", "long_flux_pred", "goes_class_pred")


def _read_requests_and_pairs(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, tables, "report_requests")
    return requests, read_pairs_for_days(
        spark, tables, day_reports.get_required_days(requests)
    )


def feed_day_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feed readings for the seed day and the actuals day of each requested report."""
    return day_reports.day_slices(*_read_requests_and_pairs(spark, tables))


def validate_report_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each report request and return its status, either `ok` or the rejection reason."""
    return day_reports.check_requests(
        *_read_requests_and_pairs(spark, tables), ONE_STEP.window
    )


def day_report(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Build all requested daily reports, with hourly actuals and a forecast seeded from the previous day's feed.

    Duplicate requests for a day share one forecast. Writes one JSON document per report to `documents`, and
    reports the rejected requests with their reasons.
    """
    output = output or new_scratch_path(spark, "day-reports")
    requests, required_pairs = _read_requests_and_pairs(spark, tables)
    model, pairs = run_concurrently(
        spark,
        lambda: load_model(spark, models or tables, ONE_STEP),
        lambda: checkpoint(required_pairs),
    )
    status = F.col("status")
    rejected = day_reports.check_requests(requests, pairs, model.window).filter(
        status != "ok"
    )
    reason_counts = {
        reason: F.count_if(status == reason)
        for reason in ("bad_date", "not_enough_seed")
    }
    reports = day_reports.build_reports(day_reports.day_slices(requests, pairs), model)
    stored_reports, _ = run_concurrently(
        spark,
        lambda: write_documents(reports, f"{output}/documents"),
        lambda: report_rows(rejected, output, "rejected_requests", **reason_counts),
    )
    return day_reports.explode_report_hours(stored_reports)
