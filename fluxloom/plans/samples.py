"""Jobs that build the models' sliding-window samples and fit their scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.models.shapes import BLOCK, N_CHANNELS, ONE_STEP, SampleShape
from fluxloom.operators import scaling
from fluxloom.operators.cleaning import build_log_series
from fluxloom.operators.samples import store_samples
from fluxloom.operators.segments import build_sample_segments
from fluxloom.plans.inputs import read_minutes, read_samples
from fluxloom.session import checkpoint, new_scratch_path
from fluxloom.sources.model_store import save_scalers


def _store_samples(
    spark: SparkSession, tables: str, output: str | None, shape: SampleShape
) -> DataFrame:
    path = f"{output or new_scratch_path(spark, 'samples')}/{shape.model_name}_samples"
    return store_samples(read_samples(spark, tables, shape), shape, path)


def one_step_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the one-step model's twelve-hour samples to `one_step_samples` and return a summary of each."""
    return _store_samples(spark, tables, output, ONE_STEP).select(
        "sensor_id",
        "ts",
        F.col("first_target").alias("label"),
        F.col("first_input").alias("first_feature"),
        F.col("last_input").alias("last_feature"),
        F.col("input_check").alias("feature_check"),
    )


def block_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the block model's one-day samples to `block_samples` and return a summary of each."""
    return _store_samples(spark, tables, output, BLOCK).select(
        "sensor_id", "ts", "first_target", "last_target", "input_check", "target_check"
    )


def _save_fitted_scalers(
    spark: SparkSession, output: str | None, scales: dict[str, DataFrame]
) -> None:
    scalers = {
        name: scaler
        for name, df in scales.items()
        if (scaler := scaling.collect_scaler(df))
    }
    if scalers:
        save_scalers(spark, output or new_scratch_path(spark, "scalers"), scalers)


def fit_lag_scaler(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the one-step model's feature scaler: a mean and a scale for each channel at each lag."""
    moments = scaling.compute_sample_moments(read_samples(spark, tables, ONE_STEP))
    scales = checkpoint(scaling.lag_scales(moments, ONE_STEP))
    _save_fitted_scalers(spark, output, {ONE_STEP.input_scaler: scales})
    position = F.col("position")
    return scales.select(
        position.alias("feature"),
        scaling.channel_at(position).alias("channel"),
        (ONE_STEP.window - F.floor(position / N_CHANNELS))
        .cast("int")
        .alias("lag_minutes"),
        F.col("n").alias("n_samples"),
        "mean_value",
        "scale_value",
    )


def fit_channel_scaler(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the block model's input scaler: one mean and scale per channel over all its windows."""
    moments = scaling.compute_sample_moments(read_samples(spark, tables, BLOCK))
    scales = checkpoint(scaling.channel_scales(moments, BLOCK))
    _save_fitted_scalers(spark, output, {BLOCK.input_scaler: scales})
    channel = scaling.channel_at(F.col("position"))
    return scales.select(
        channel.alias("channel"),
        F.col("n").alias("n_values"),
        "mean_value",
        "scale_value",
    )


def fit_target_scalers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the target scalers for the one-step label and for each minute of the block model's output."""
    series = build_log_series(read_minutes(spark, tables))

    def compute_scales(shape: SampleShape) -> DataFrame:
        moments = scaling.compute_sample_moments(build_sample_segments(series, shape))
        return scaling.compute_target_scales(moments, shape).withColumn(
            "model_name", F.lit(shape.model_name)
        )

    scales = checkpoint(compute_scales(ONE_STEP).unionByName(compute_scales(BLOCK)))
    model_name = F.col("model_name")
    model_scales = {
        shape.target_scaler: scales.filter(model_name == shape.model_name)
        for shape in (ONE_STEP, BLOCK)
    }
    _save_fitted_scalers(spark, output, model_scales)
    return scales.select(
        model_name,
        F.col("position").alias("target_no"),
        F.col("n").alias("n_samples"),
        "mean_value",
        "scale_value",
    )
