"""Score and forecast with a model's pipeline using Catalyst expressions.

A forecast is a fold over its steps. The accumulator holds the predictions so far and a sliding input window, which
drops one old row for each predicted row appended. Each seed is a row, so forecasts run in parallel.

Catalyst copies both arrays at every step. For a wide linear model that predicts one minute at a time, copying
dominates the cost, so that case alone runs on Arrow batches, sliding the window over a preallocated buffer.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.arrays import once
from fluxloom.functions.flux import LOG_FLOOR
from fluxloom.models.forecaster import validate_horizon
from fluxloom.models.shapes import N_CHANNELS, SampleShape
from fluxloom.models.stages import (
    Clipper,
    LinearHead,
    fuse_stages,
    get_pipeline_dimensions,
)
from fluxloom.operators.forecasting import explode_forecast_steps
from fluxloom.operators.segments import explode_anchors, value_at, values_at
from fluxloom.session import repartition_across_cores

SHORT_FILLS = ("floor", "hold_last")

_SEED_BATCH_SIZE = 64


def score_samples(
    segments: DataFrame, pipeline: PipelineModel, shape: SampleShape
) -> DataFrame:
    """Return each sample's first target as `label` and its predictions as `fitted`, without shuffling windows."""
    samples = explode_anchors(segments).withColumn(
        "inputs", values_at(0, shape.n_inputs)
    )
    label = value_at(shape.target_positions()[0])
    return (
        PipelineModel(fuse_stages(pipeline))
        .transform(samples)
        .select("sensor_id", "ts", label.alias("label"), "fitted")
    )


def _linear_forecast_expr(
    head: LinearHead, clipper: Clipper, seed: Column, log_short: Column, horizon: int
) -> Column:
    """Forecast with a single-output linear model. A window with a null yields the lower bound, as in `Clipper`."""
    linear_map, (lower_bound, upper_bound) = head.linear_map(), clipper.getOrDefault(
        clipper.limits
    )
    (weights,), (bias,) = linear_map.weights, linear_map.bias

    @F.pandas_udf("array<double>")
    def forecast_udf(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        for seeds, short_values in batches:
            for start in range(0, len(seeds), _SEED_BATCH_SIZE):
                batch_slice = slice(start, start + _SEED_BATCH_SIZE)
                new_rows = short_values.to_numpy()[batch_slice, None].repeat(
                    N_CHANNELS * horizon, axis=1
                )
                buffer = np.hstack([np.stack(seeds.array[batch_slice]), new_rows])
                predictions = buffer[:, len(weights) :: N_CHANNELS]
                for step in range(horizon):
                    window = buffer[:, N_CHANNELS * step :][:, : len(weights)]
                    predictions[:, step] = np.fmin(
                        np.fmax(np.vecdot(window, weights) + bias, lower_bound),
                        upper_bound,
                    )
                yield pd.Series(list(predictions.copy()))

    return forecast_udf(
        F.coalesce(seed, F.array_repeat(F.lit(np.nan), len(weights))), log_short
    )


def recursive_forecast_expr(
    pipeline: PipelineModel, seed: Column, log_short: Column, horizon: int
) -> Column:
    """Forecast `horizon` minutes of long log flux from a seed, feeding each prediction back with `log_short`."""
    n_inputs, block_size = get_pipeline_dimensions(pipeline)
    validate_horizon(horizon, block_size)
    head, *_, clipper = stages = fuse_stages(pipeline)
    if isinstance(head, LinearHead) and head.is_one_wide_row():
        return _linear_forecast_expr(head, clipper, seed, log_short, horizon)

    def append_predictions(state: Column, predictions: Column) -> Column:
        new_rows = F.flatten(
            F.transform(predictions, lambda log_long: F.array(log_long, log_short))
        )
        buffer = F.slice(
            F.concat(state["buffer"], new_rows), N_CHANNELS * block_size + 1, n_inputs
        )
        return F.struct(
            buffer.alias("buffer"), F.concat(state["path"], predictions).alias("path")
        )

    def forecast_step(state: Column, _: Column) -> Column:
        outputs = reduce(
            lambda values, stage: stage.apply(values), stages, state["buffer"]
        )
        return once(outputs, lambda predictions: append_predictions(state, predictions))

    initial_state = F.struct(seed, F.array()).cast(
        "struct<buffer:array<double>, path:array<double>>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon // block_size)),
        initial_state,
        forecast_step,
        lambda state: state["path"],
    )


def forecast_recursively(
    seeds: DataFrame,
    pipeline: PipelineModel,
    horizon: int,
    short_fills: Sequence[str] = SHORT_FILLS,
) -> DataFrame:
    """Forecast `horizon` minutes from every seed, once for each `short_fill`.

    With `floor` the short channel is fed back at the flux floor, and with `hold_last` at the seed's last value.
    """
    if not set(short_fills) <= set(SHORT_FILLS):
        raise ValueError(
            f"the short channel can be filled by {' or '.join(SHORT_FILLS)}"
        )
    keys = [*seeds.drop("seed", "origin_ts").columns, "short_fill"]
    seeds_with_fill = repartition_across_cores(
        seeds.withColumn("short_fill", F.explode(F.lit(list(short_fills)))),
        *keys,
        "origin_ts",
    )
    log_short = F.when(F.col("short_fill") == "floor", LOG_FLOOR).otherwise(
        F.element_at("seed", -1)
    )
    steps = explode_forecast_steps(
        seeds_with_fill,
        recursive_forecast_expr(pipeline, F.col("seed"), log_short, horizon),
    )
    return steps.select(*keys, "ts", "step", "long_flux_pred", "goes_class_pred")
