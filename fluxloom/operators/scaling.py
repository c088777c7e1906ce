"""Fit scalers to sliding-window samples without materialising the samples.

Across a segment's samples, each window position covers a contiguous slice of one channel. Cumulative sums
therefore give the moments of all positions in O(rows) time rather than O(rows * window). Moments are stored as
count, mean and sum of squared deviations, which can be merged without catastrophic cancellation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxloom.functions.flux import CHANNELS, log_flux, flux_from_log
from fluxloom.models.forecaster import Forecaster, Scaler
from fluxloom.models.regressors import Regressor
from fluxloom.models.shapes import N_CHANNELS, SampleShape
from fluxloom.operators.segments import unpack_segments
from fluxloom.session import checkpoint

_MOMENTS_SCHEMA = "position int, n bigint, mean double, deviations double"


class _Moments(NamedTuple):
    n: int
    mean: np.ndarray
    deviations: np.ndarray


def _compute_segment_moments(rows: np.ndarray, n: int) -> _Moments:
    """Compute rolling moments over `n` rows. A constant slice gets an exact mean and zero deviation."""

    def rolling_sum(values: np.ndarray, length: int) -> np.ndarray:
        cumulative = np.cumsum(np.vstack([np.zeros(N_CHANNELS), values]), axis=0)
        return cumulative[length:] - cumulative[: len(cumulative) - length]

    centre = rows.mean(axis=0)
    centred = rows.astype(np.longdouble) - centre
    sums = rolling_sum(centred, n)
    sum_squares = rolling_sum(centred * centred, n)
    is_constant = rolling_sum(rows[1:] != rows[:-1], n - 1) == 0
    mean = np.where(is_constant, rows[: len(sums)], centre + sums / n)
    deviations = np.where(is_constant, 0, np.maximum(sum_squares - sums * sums / n, 0))
    return _Moments(n, mean.ravel().astype(float), deviations.ravel().astype(float))


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    n = first.n + second.n
    delta = second.mean - first.mean
    correction = delta * delta * (first.n * second.n / n)
    return _Moments(
        n,
        first.mean + delta * (second.n / n),
        first.deviations + second.deviations + correction,
    )


def _compute_partition_moments(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    moments = (
        _compute_segment_moments(rows, n) for rows, n in unpack_segments(batches)
    )
    if (first := next(moments, None)) is not None:
        total = reduce(_merge_moments, moments, first)
        yield pd.DataFrame(
            {"position": np.arange(len(total.mean), dtype=np.int32), **total._asdict()}
        )


def _aggregate_moments(moments: DataFrame) -> DataFrame:
    """Merge the partial moments for each `position`, given one row per task or per lag of a channel."""
    n, mean = F.col("n"), F.col("mean")
    by_position = Window.partitionBy("position")
    all_equal = F.min(mean).over(by_position) == F.max(mean).over(by_position)
    pooled_mean = F.when(all_equal, mean).otherwise(
        F.sum(n * mean).over(by_position) / F.sum(n).over(by_position)
    )
    return (
        moments.withColumn("overall", pooled_mean)
        .groupBy("position")
        .agg(
            F.sum(n).alias("n"),
            F.max("overall").alias("mean"),
            F.sum(F.col("deviations") + n * (mean - F.col("overall")) ** 2).alias(
                "deviations"
            ),
        )
    )


def compute_sample_moments(segments: DataFrame) -> DataFrame:
    """Compute moments across all samples for each `position`, indexed from the oldest input through the targets."""
    return _aggregate_moments(
        segments.select("values", "n_anchors").mapInPandas(
            _compute_partition_moments, _MOMENTS_SCHEMA
        )
    )


def _moments_to_scales(moments: DataFrame) -> DataFrame:
    deviations = F.col("deviations")
    scale = F.when(deviations > 0, F.sqrt(deviations / F.col("n"))).otherwise(1.0)
    return moments.select(
        "position", "n", F.col("mean").alias("mean_value"), scale.alias("scale_value")
    )


def lag_scales(moments: DataFrame, shape: SampleShape) -> DataFrame:
    """Return the mean and scale (population standard deviation, or 1 if constant) of each input `position`."""
    return _moments_to_scales(moments.where(F.col("position") < shape.n_inputs))


def channel_scales(moments: DataFrame, shape: SampleShape) -> DataFrame:
    """Return each channel's mean and scale over all inputs. A minute counts once per sample that contains it."""
    inputs = moments.where(F.col("position") < shape.n_inputs)
    return _moments_to_scales(
        _aggregate_moments(
            inputs.withColumn("position", F.col("position") % N_CHANNELS)
        )
    )


def compute_target_scales(
    moments: DataFrame, shape: SampleShape, channel: str = "long"
) -> DataFrame:
    """Return the mean and scale of each target, with `position` 0 for the earliest."""
    positions = shape.target_positions(channel)
    target_index = (F.col("position") - positions[0]) / N_CHANNELS
    return _moments_to_scales(
        moments.where(F.col("position").isin(positions)).withColumn(
            "position", target_index.cast("int")
        )
    )


def channel_at(position: Column) -> Column:
    """Return the channel name for an input position."""
    return F.lit(list(CHANNELS))[position % N_CHANNELS]


def collect_scaler(scales: DataFrame) -> Scaler:
    """Collect fitted scales to the driver. There is only one row per sample position, regardless of data volume."""
    table = scales.toArrow().sort_by("position")
    return Scaler(table["mean_value"].to_numpy(), table["scale_value"].to_numpy())


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training samples stored as segments, together with their fitted scalers."""

    segments: DataFrame
    shape: SampleShape
    n_samples: int
    label_variance: float
    inputs: Scaler
    targets: Scaler
    target_positions: list[int]

    @property
    def mean_label(self) -> float:
        return float(self.targets.means[0])

    def target_range(self) -> tuple[float, float]:
        """Return the minimum and maximum over all targets, in log flux."""
        n_rows = F.col("n_anchors") + self.shape.n_targets - 1
        target_slice = F.slice(
            "values", self.target_positions[0] + 1, N_CHANNELS * n_rows
        )
        targets = F.filter(target_slice, lambda _, position: position % N_CHANNELS == 0)
        return tuple(
            self.segments.agg(
                F.min(F.array_min(targets)), F.max(F.array_max(targets))
            ).first()
        )

    def target_bounds(self, margin: float) -> np.ndarray:
        """Return `target_range` widened by `margin` (in log flux) and standardised for each target."""
        min_target, max_target = self.target_range()
        return self.targets.standardise(
            np.array([[min_target - margin], [max_target + margin]])
        ).T

    def forecaster(self, regressor: Regressor) -> Forecaster:
        """Build a forecaster from this training set's scalers and a regressor fitted to its samples."""
        return Forecaster(regressor, self.shape.window, self.inputs, self.targets)


def build_training_set(
    segments: DataFrame, shape: SampleShape, channel: str = "long"
) -> TrainingSet | None:
    """Fit scalers on `build_sample_segments` output for predicting `channel`. Return None if there are no samples."""
    moments = checkpoint(compute_sample_moments(segments))
    positions = shape.target_positions(channel)
    label_moments = moments.where(F.col("position") == positions[0]).first()
    if label_moments is None:
        return None
    compute_input_scales = lag_scales if shape.scaled_per_lag else channel_scales
    return TrainingSet(
        segments,
        shape,
        n_samples=label_moments.n,
        label_variance=label_moments.deviations / label_moments.n,
        inputs=collect_scaler(compute_input_scales(moments, shape)),
        targets=collect_scaler(compute_target_scales(moments, shape, channel)),
        target_positions=positions,
    )


def standardise_channels(series: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each channel's standardised log flux (`z_long`, `z_short`) and its inverse transform back to flux."""
    standardised, restored = [], []
    for channel, mean, scale in zip(
        CHANNELS, scaler.means.tolist(), scaler.scales.tolist(), strict=True
    ):
        z = (log_flux(F.col(f"{channel}_flux")) - mean) / scale
        standardised.append(z.alias(f"z_{channel}"))
        restored.append(flux_from_log(z * scale + mean).alias(f"restored_{channel}"))
    return series.select("sensor_id", "ts", *standardised, *restored)
