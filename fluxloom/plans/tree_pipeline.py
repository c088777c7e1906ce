"""Jobs that export a saved one-step model as a Spark ML pipeline and use it for scoring and forecasting in the JVM.

Use these on clusters without Python on the executors, or to include the model as a stage in another pipeline. When
Python workers are available, the jobs in `forecasts` produce the same results faster.
"""

from __future__ import annotations

from math import inf

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTES_PER_DAY
from fluxloom.functions.flux import LOG_FLOOR
from fluxloom.models.shapes import ONE_STEP
from fluxloom.models.stages import build_pipeline
from fluxloom.operators import folds
from fluxloom.plans.forecasts import write_named_forecasts
from fluxloom.plans.inputs import (
    read_latest_seeds,
    read_samples,
    report_skipped_sensors,
)
from fluxloom.session import checkpoint, run_concurrently, new_scratch_path
from fluxloom.sources.model_store import load_model, load_pipeline, save_pipeline

# Pipeline name, used in the model directory and in forecast output names.
TREE_PIPELINE_NAME = "trees"


def _export_and_reload_pipeline(
    spark: SparkSession, models: str, output: str
) -> PipelineModel:
    save_pipeline(
        spark,
        output,
        TREE_PIPELINE_NAME,
        build_pipeline(load_model(spark, models, ONE_STEP), LOG_FLOOR, inf),
    )
    return load_pipeline(spark, output, TREE_PIPELINE_NAME)


def score_tree_pipeline(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Save the one-step model with its scalers as the pipeline `trees`, and score every sample with it in the JVM."""
    pipeline = _export_and_reload_pipeline(
        spark, models or tables, output or new_scratch_path(spark, "tree-pipeline")
    )
    predictions = folds.score_samples(
        read_samples(spark, tables, ONE_STEP), pipeline, ONE_STEP
    )
    return predictions.withColumn("fitted", F.col("fitted")[0])


def forecast_tree_pipeline(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    models: str | None = None,
    horizon: int = MINUTES_PER_DAY,
    short_fill: str = "floor",
) -> DataFrame:
    """Save the one-step model as the pipeline `trees`, and forecast every sensor recursively in the JVM.

    `short_fill` sets the short channel to the flux floor (`floor`) or its last value (`hold_last`) at each step.
    Predictions below the floor are clipped to it. Writes CSV to `forecasts/sensor_id=<id>/output_name=<name>`, and
    reports sensors with insufficient history or a missing channel.
    """
    output = output or new_scratch_path(spark, "tree-forecast")
    pipeline, seeds, _ = run_concurrently(
        spark,
        lambda: _export_and_reload_pipeline(spark, models or tables, output),
        lambda: checkpoint(read_latest_seeds(spark, tables, ONE_STEP.window)),
        lambda: report_skipped_sensors(spark, tables, output, ONE_STEP.window),
    )
    forecast = checkpoint(
        folds.forecast_recursively(seeds, pipeline, horizon, [short_fill]).drop(
            "short_fill"
        )
    )
    write_named_forecasts(
        forecast,
        f"{output}/forecasts",
        F.lit(f"{TREE_PIPELINE_NAME}_{short_fill}"),
        horizon,
    )
    return forecast
