"""Apply a fitted model to every historical window, or forecast recursively from seeds.

A *seed* row holds `seed`, the window of log flux that a forecast starts from, and `origin_ts`, the time of its
first step. The steps of one forecast are sequential, so the work is parallelised by seed instead: each task
forecasts a batch of seeds together, and all pre- and post-processing stays in the JVM.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.functions.clock import (
    MINUTE,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    floor_timestamp,
    from_second,
    add_minutes,
)
from fluxloom.functions.flux import (
    flare_class,
    log_error,
    log_flux,
    flux_from_log,
    is_same_class,
)
from fluxloom.models.forecaster import FeedbackPolicy, Forecaster, validate_horizon
from fluxloom.models.shapes import N_CHANNELS, SampleShape
from fluxloom.operators.rows import get_latest_rows
from fluxloom.operators.segments import build_segments, explode_anchors, value_at
from fluxloom.session import broadcast_model, repartition_across_cores

# Windows per batch within a task: large enough to amortise NumPy call overhead, small enough to fit in cache.
_WINDOW_BATCH_SIZE = 128
_SEGMENTS_AT_ONCE = 32


def add_readiness_status(extents: DataFrame, min_rows: Column | int) -> DataFrame:
    """Add a `status` of `too_short`, `no_channel` or `ready` to the output of `compute_series_extents`."""
    status = F.when(F.col("n_minutes") < min_rows, "too_short").when(
        ~F.col("has_channels"), "no_channel"
    )
    return extents.withColumn("status", status.otherwise("ready")).drop("has_channels")


def _build_seeds(df: DataFrame, keys: Sequence[str], window_size: int) -> DataFrame:
    """Build seeds from at most `window_size` rows of log flux per key, dropping keys with fewer rows."""
    row_struct = F.struct("ts", F.array("log_long", "log_short").alias("values"))
    return (
        df.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(row_struct)).alias("rows"),
            add_minutes(F.max("ts"), 1).alias("origin_ts"),
        )
        .where(F.size("rows") == window_size)
        .select(*keys, "origin_ts", F.flatten("rows.values").alias("seed"))
    )


def build_latest_seeds(series: DataFrame, window_size: int) -> DataFrame:
    """Build each sensor's seed from its last `window_size` rows of `build_log_series` output."""
    latest_rows = series.where(
        F.col("second") > F.col("last_second") - window_size * MINUTE
    )
    return _build_seeds(
        repartition_across_cores(latest_rows, "sensor_id"), ["sensor_id"], window_size
    )


def get_latest_pairs(
    pairs: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Return the latest `window_size` feed pairs per key in log scale, without flooring or gap filling."""
    return get_latest_rows(pairs, keys, ["ts"], window_size).select(
        *keys,
        "ts",
        "age_rank",
        log_flux(F.col("long_flux")).alias("log_long"),
        log_flux(F.col("short_flux")).alias("log_short"),
    )


def build_seeds_from_pairs(
    pairs: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Build each key's seed from `get_latest_pairs`; the forecast starts at the next whole minute."""
    seeds = _build_seeds(get_latest_pairs(pairs, keys, window_size), keys, window_size)
    return repartition_across_cores(
        seeds.withColumn("origin_ts", floor_timestamp(F.col("origin_ts"), MINUTE)),
        *keys,
        "origin_ts",
    )


def _first_origin(window_size: int, interval_minutes: int) -> Column:
    """Return the earliest grid time in the first minute of an hour or day with `window_size` preceding rows."""
    grid_offset = F.col("first_second") % MINUTE
    interval_seconds = interval_minutes * MINUTE
    return (
        F.ceil(
            (F.col("first_second") + window_size * MINUTE - grid_offset)
            / interval_seconds
        )
        * interval_seconds
        + grid_offset
    )


def build_midnight_seeds(
    series: DataFrame, window_size: int, eval_minutes: int = 0
) -> DataFrame:
    """Build a seed for every midnight in `build_log_series` output that has `window_size` preceding rows.

    `measured` holds up to `eval_minutes` of actual long flux, starting at the origin. If `eval_minutes`
    is 0, a midnight immediately after a series' last row is also an origin.
    """
    return build_segments(
        series,
        anchors_from=_first_origin(window_size, MINUTES_PER_DAY),
        anchors_to=F.col("last_second") + (0 if eval_minutes else MINUTE),
        rows_before=window_size,
        rows_after=eval_minutes - 1,
        stride=MINUTES_PER_DAY,
    ).select(
        "sensor_id",
        from_second(F.col("first_anchor")).alias("origin_ts"),
        F.slice("values", 1, N_CHANNELS * window_size).alias("seed"),
        F.slice("measured", window_size + 1, eval_minutes).alias("measured"),
    )


def rollout_expr(model: Forecaster, horizon: int, feedback: FeedbackPolicy) -> Column:
    """Forecast from the `seed` column, returning a struct of `long` and `short` arrays of `horizon` log fluxes."""
    validate_horizon(horizon, model.block)
    get_model = broadcast_model(model)

    @F.pandas_udf("long array<double>, short array<double>")
    def rollout_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local_model = get_model()
        for seeds in batches:
            for start in range(0, len(seeds), _WINDOW_BATCH_SIZE):
                log_long, log_short = local_model.roll(
                    np.stack(seeds.array[start : start + _WINDOW_BATCH_SIZE]),
                    horizon,
                    feedback,
                )
                yield pd.DataFrame({"long": list(log_long), "short": list(log_short)})

    return rollout_udf("seed")


def explode_forecast_steps(
    forecasts: DataFrame, log_long: Column, **extra_arrays: Column
) -> DataFrame:
    """Explode an array of predicted log flux into rows with `step`, `ts`, `long_flux_pred` and its class.

    Any `extra_arrays` are zipped and exploded with it, padded with nulls.
    """
    arrays = {"log_long": log_long, **extra_arrays}
    steps = F.posexplode(F.arrays_zip(*arrays)).alias("steps_before", "entry")
    return (
        forecasts.withColumns(arrays)
        .select(
            *(column for column in forecasts.columns if column not in arrays), steps
        )
        .withColumns(
            {
                "step": F.col("steps_before") + 1,
                "ts": add_minutes(F.col("origin_ts"), F.col("steps_before")),
                "long_flux_pred": flux_from_log(F.col("entry.log_long")),
                **{name: F.col("entry")[name] for name in extra_arrays},
            }
        )
        .withColumn("goes_class_pred", flare_class(F.col("long_flux_pred")))
        .drop("steps_before", "entry")
    )


def forecast_minutes(
    seeds: DataFrame, model: Forecaster, horizon: int, feedback: FeedbackPolicy
) -> DataFrame:
    """Forecast `horizon` minutes from every seed. `short_flux_pred` is the value fed back for the short channel."""
    rollouts = seeds.withColumn("path", rollout_expr(model, horizon, feedback))
    return explode_forecast_steps(
        rollouts, F.col("path.long"), log_short=F.col("path.short")
    ).select(
        *seeds.drop("seed", "origin_ts").columns,
        "ts",
        "step",
        "long_flux_pred",
        flux_from_log(F.col("log_short")).alias("short_flux_pred"),
        "goes_class_pred",
    )


def backtest(
    series: DataFrame, model: Forecaster, horizon: int, feedback: FeedbackPolicy
) -> DataFrame:
    """Forecast from every midnight in `build_log_series` output and score each forecast against available actuals."""
    predicted = F.col("long_flux_pred")
    measured = F.col("measured")
    rollouts = build_midnight_seeds(series, model.window, horizon).withColumn(
        "path", rollout_expr(model, horizon, feedback)
    )
    return (
        explode_forecast_steps(rollouts, F.col("path.long"), measured=measured)
        .groupBy("sensor_id", "origin_ts")
        .agg(
            F.avg(predicted).alias("mean_pred"),
            F.max_by(predicted, "step").alias("last_pred"),
            F.count(measured).alias("n_compared"),
            F.count_if(measured.isNotNull() & is_same_class(predicted, measured)).alias(
                "n_matched"
            ),
            F.avg(F.abs(log_error(predicted, measured))).alias("mae"),
        )
    )


def _predict_segments(
    model: Forecaster,
    values: Sequence[np.ndarray],
    anchor_counts: np.ndarray,
    stride: int,
) -> pd.Series:
    """Return one array per segment with the concatenated predictions for all its anchors."""
    segment_offsets = np.cumsum([0, *map(len, values)])
    window_starts = np.concatenate(
        [
            offset + np.arange(count) * stride * N_CHANNELS
            for offset, count in zip(segment_offsets, anchor_counts)
        ]
    )
    windows = sliding_window_view(np.concatenate(values), model.n_inputs)
    predictions = [
        model.predict(
            windows[window_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]]
        )
        for batch_start in range(0, len(window_starts), _WINDOW_BATCH_SIZE)
    ]
    return pd.Series(
        np.split(
            np.concatenate(predictions).ravel(),
            np.cumsum(anchor_counts[:-1]) * model.block,
        )
    )


def predict_anchors(
    segments: DataFrame, model: Forecaster, stride: int = 1
) -> DataFrame:
    """Return the `explode_anchors` rows with `predicted`, the log fluxes predicted from each preceding window.

    Only segments are serialised to Python, where the windows are created as array views.
    """
    get_model = broadcast_model(model)

    @F.pandas_udf("array<double>")
    def predict_udf(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        local_model = get_model()
        for values, anchor_counts in batches:
            for start in range(0, len(values), _SEGMENTS_AT_ONCE):
                batch_slice = slice(start, start + _SEGMENTS_AT_ONCE)
                yield _predict_segments(
                    local_model,
                    values.to_numpy()[batch_slice],
                    anchor_counts.to_numpy()[batch_slice],
                    stride,
                )

    anchors = explode_anchors(
        segments.withColumn("predicted", predict_udf("values", "n_anchors")), stride
    )
    return anchors.withColumn(
        "predicted",
        F.slice("predicted", F.col("anchor_no") * model.block + 1, model.block),
    )


def predict_samples(
    segments: DataFrame, model: Forecaster, shape: SampleShape
) -> DataFrame:
    """Return each training sample's first target as `label` and its `predicted` log flux (an array for a block)."""
    predicted = F.col("predicted")
    return predict_anchors(segments, model).select(
        "sensor_id",
        "ts",
        value_at(shape.target_positions()[0]).alias("label"),
        (predicted[0] if model.block == 1 else predicted).alias("predicted"),
    )


def hindcast_hours(series: DataFrame, model: Forecaster) -> DataFrame:
    """Predict one block from the start of every hour in `build_log_series` output, with the actual long flux."""
    segments = build_segments(
        series,
        anchors_from=_first_origin(model.window, MINUTES_PER_HOUR),
        anchors_to=F.col("last_second"),
        rows_before=model.window,
        rows_after=model.block - 1,
        stride=MINUTES_PER_HOUR,
    )
    hindcasts = predict_anchors(segments, model, MINUTES_PER_HOUR).select(
        "sensor_id",
        F.col("ts").alias("origin_ts"),
        "predicted",
        F.slice(
            "measured", F.col("rows_skipped") + model.window + 1, model.block
        ).alias("measured"),
    )
    return explode_forecast_steps(
        hindcasts, F.col("predicted"), long_flux=F.col("measured")
    ).select("sensor_id", "origin_ts", "step", "ts", "long_flux_pred", "long_flux")
