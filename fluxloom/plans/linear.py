"""Jobs that save the linear models as Spark ML pipelines and use them for scoring and forecasting.

Each job trains its model on the cleaned minute files, saves it with its scalers as one `PipelineModel`, and uses the
reloaded pipeline. If there are no training samples, the job returns an empty DataFrame and saves no model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTES_PER_DAY
from fluxloom.models.forecaster import validate_horizon
from fluxloom.models.shapes import BLOCK, ONE_STEP
from fluxloom.models.stages import build_pipeline
from fluxloom.operators import folds
from fluxloom.operators.least_squares import BLOCK_MARGIN, fit_flare_weighted, fit_ridge
from fluxloom.operators.scaling import build_training_set
from fluxloom.plans.forecasts import write_named_forecasts
from fluxloom.plans.inputs import (
    read_latest_seeds,
    read_samples,
    report_skipped_sensors,
)
from fluxloom.session import checkpoint, run_concurrently, new_scratch_path
from fluxloom.sources.model_store import load_pipeline, save_pipeline
from fluxloom.sources.tables import empty_table

# Pipeline names, used in the model directory and in forecast output names.
LINEAR, LINEAR_BLOCK = "linear", "linear_block"

_FORECAST_SCHEMA = "sensor_id bigint, short_fill string, ts timestamp_ntz, step int, long_flux_pred double, goes_class_pred string"


def _save_and_reload(
    spark: SparkSession, models: str, name: str, pipeline: PipelineModel
) -> PipelineModel:
    save_pipeline(spark, models, name, pipeline)
    return load_pipeline(spark, models, name)


def _train_one_step(segments: DataFrame, models: str) -> PipelineModel | None:
    if (training_set := build_training_set(segments, ONE_STEP)) is None:
        return None
    return _save_and_reload(
        segments.sparkSession,
        models,
        LINEAR,
        build_pipeline(fit_ridge(training_set), *training_set.target_range()),
    )


def _train_block(segments: DataFrame, models: str) -> PipelineModel | None:
    if (training_set := build_training_set(segments, BLOCK)) is None:
        return None
    (model, _), (min_target, max_target) = (
        fit_flare_weighted(training_set),
        training_set.target_range(),
    )
    pipeline = build_pipeline(
        model, min_target - BLOCK_MARGIN, max_target + BLOCK_MARGIN
    )
    return _save_and_reload(segments.sparkSession, models, LINEAR_BLOCK, pipeline)


def _train_and_forecast(
    spark: SparkSession,
    tables: str,
    output: str,
    models: str,
    horizon: int,
    name: str,
    short_fills: Sequence[str],
) -> DataFrame:
    shape, train = {
        LINEAR: (ONE_STEP, _train_one_step),
        LINEAR_BLOCK: (BLOCK, _train_block),
    }[name]
    validate_horizon(horizon, shape.n_targets)
    pipeline, seeds, _ = run_concurrently(
        spark,
        lambda: train(checkpoint(read_samples(spark, tables, shape)), models),
        lambda: checkpoint(read_latest_seeds(spark, tables, shape.window)),
        lambda: report_skipped_sensors(spark, tables, output, shape.window),
    )
    if pipeline is None:
        return empty_table(spark, _FORECAST_SCHEMA)
    forecast = checkpoint(
        folds.forecast_recursively(seeds, pipeline, horizon, short_fills)
    )
    write_named_forecasts(
        forecast,
        f"{output}/forecasts",
        F.concat_ws("_", F.lit(name), "short_fill"),
        horizon,
    )
    return forecast


def train_linear_pipeline(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the ridge one-step model, save it as the pipeline `linear`, and score every sample with it in the JVM."""
    segments = checkpoint(read_samples(spark, tables, ONE_STEP))
    pipeline = _train_one_step(
        segments, output or new_scratch_path(spark, "linear-pipeline")
    )
    if pipeline is None:
        return empty_table(
            spark, "sensor_id bigint, ts timestamp_ntz, label double, fitted double"
        )
    return folds.score_samples(segments, pipeline, ONE_STEP).withColumn(
        "fitted", F.col("fitted")[0]
    )


def forecast_linear_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    models: str | None = None,
    horizon: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Train the ridge one-step model and generate a baseline forecast for every sensor.

    The model is saved to `<models>/linear`, and its predictions are clipped to the training label range. Each sensor
    is forecast twice: with the short channel set to the flux floor, and held at its last value. Writes CSV to
    `forecasts/sensor_id=<id>/output_name=<name>`, and reports sensors with insufficient history or a missing channel.
    """
    output = output or new_scratch_path(spark, "linear-forecast")
    return _train_and_forecast(
        spark,
        tables,
        output,
        models or f"{output}/models",
        horizon,
        LINEAR,
        folds.SHORT_FILLS,
    )


def forecast_linear_blocks(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    models: str | None = None,
    horizon: int = MINUTES_PER_DAY,
) -> DataFrame:
    """Train the flare-weighted linear block model and forecast every sensor in one-hour blocks.

    The model is saved to `<models>/linear_block`. The short channel is held at its last value, and the horizon must
    be a multiple of 60. Outputs and reports follow `forecast_linear_model`.
    """
    output = output or new_scratch_path(spark, "linear-block-forecast")
    models = models or f"{output}/models"
    return _train_and_forecast(
        spark, tables, output, models, horizon, LINEAR_BLOCK, ["hold_last"]
    )
