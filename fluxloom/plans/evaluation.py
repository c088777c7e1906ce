"""Jobs that score stored forecast runs against minute-level actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.models.shapes import BLOCK, ONE_STEP
from fluxloom.operators import scoring
from fluxloom.operators.forecast_runs import compute_run_spans
from fluxloom.plans.inputs import read_forecasts, read_minutes
from fluxloom.session import checkpoint, new_scratch_path
from fluxloom.sources.model_store import load_scaler
from fluxloom.sources.sinks import report_rows, write_table


def _read_scored_points(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.scored_points(
        *read_forecasts(spark, tables), read_minutes(spark, tables)
    )


def _compute_losses(spark: SparkSession, tables: str, models: str | None) -> DataFrame:
    scaler = load_scaler(spark, models or tables, BLOCK.target_scaler, BLOCK.n_targets)
    return scoring.with_losses(
        _read_scored_points(spark, tables),
        scaler.means.tolist(),
        scaler.scales.tolist(),
    )


def score_forecast_accuracy(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    actuals: str | None = None,
) -> DataFrame:
    """Compute each run's accuracy by comparing its stored flare class with the actual class at each minute.

    Reads forecasts from `tables` and minute files from the `actuals` directory, which defaults to `tables`.
    Writes `accuracy` and reports runs that do not overlap the actuals.
    """
    output = output or new_scratch_path(spark, "accuracy")
    accuracy = scoring.label_accuracy(
        *read_forecasts(spark, tables), read_minutes(spark, actuals or tables)
    )
    stored_accuracy = write_table(accuracy, f"{output}/accuracy")
    unscored_runs = stored_accuracy.filter(F.col("n_compared") == 0).select(
        "run_id", "sensor_id", "model_name"
    )
    report_rows(unscored_runs, output, "runs_without_actuals")
    return stored_accuracy


def score_hourly_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Score each run's hourly classes against the hourly means of the actuals."""
    return scoring.hourly_accuracy(
        *read_forecasts(spark, tables), read_minutes(spark, tables)
    )


def weighted_forecast_loss(
    spark: SparkSession, tables: str, models: str | None = None
) -> DataFrame:
    """Score each run with the training loss, which weights errors during flares far more than in quiet periods."""
    return scoring.loss_per_run(_compute_losses(spark, tables, models))


def epoch_mean_loss(
    spark: SparkSession,
    tables: str,
    models: str | None = None,
    batch_size: int = scoring.BATCH_SIZE,
) -> DataFrame:
    """Compute each model's epoch loss (the mean of batch means, as in training logs) and its per-point mean loss."""
    losses = checkpoint(
        _compute_losses(spark, tables, models).select(
            "model_name", "run_id", "ts", "weighted_loss"
        )
    )
    return scoring.mean_of_batch_means(losses, batch_size)


def class_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the flare class confusion matrix for each model."""
    return scoring.confusion_matrix(_read_scored_points(spark, tables))


def error_by_lead_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's error metrics by forecast lead hour."""
    return scoring.errors_by_lead(_read_scored_points(spark, tables))


def approx_error_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate uncertainty bands for forecast charts from each model's past errors at each lead hour."""
    return scoring.error_bands(_read_scored_points(spark, tables))


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the one-step and block models on exactly the same minutes, per sensor and day."""
    return scoring.head_to_head(
        _read_scored_points(spark, tables), ONE_STEP.model_name, BLOCK.model_name
    )


def persistence_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each run's skill score against a persistence baseline, the last flux observed before the run."""
    runs, forecasts = read_forecasts(spark, tables)
    actuals = read_minutes(spark, tables)
    baselines = scoring.last_measured_before(
        compute_run_spans(runs, forecasts), actuals
    )
    return scoring.skill_over_baseline(
        scoring.scored_points(runs, forecasts, actuals), baselines
    )


def flare_warning_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Count each model's hits, misses and false alarms for hours that reach class C, M or X."""
    return scoring.warning_skill(_read_scored_points(spark, tables))


def accuracy_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Track each model's daily and rolling seven-day class accuracy to detect when it needs retraining."""
    return scoring.daily_accuracy(_read_scored_points(spark, tables))
