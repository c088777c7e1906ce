"""Per-sensor one-step-ahead models that are fitted, stored and applied as table rows.

The model table grows with the number of sensors, so it is joined to samples and seeds and never broadcast.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.models.forecaster import FeedbackPolicy, Forecaster, Scaler
from fluxloom.models.shapes import SampleShape
from fluxloom.models.spans import MAX_SPANS, SpanModels, span_edges, span_means
from fluxloom.operators.forecasting import explode_forecast_steps
from fluxloom.operators.least_squares import RIDGE_PENALTY, elementwise
from fluxloom.operators.rows import salted_join
from fluxloom.operators.segments import explode_anchors, unpack_segments, value_at
from fluxloom.session import repartition_across_cores

_MODEL_ARRAY_COLUMNS = ("means", "scales", "lowest", "highest", "weights")
MODELS_SCHEMA = "sensor_id bigint, n_train bigint, edges array<int>, " + ", ".join(
    f"{p} array<double>" for p in _MODEL_ARRAY_COLUMNS
)

_SEED_BATCH_SIZE = 128
# Keep batches small: a summary has thousands of values, and each becomes a Python object when returned to Spark.
_SEGMENTS_AT_ONCE = 32

# A log-flux variance below this threshold is rounding noise from a constant column.
_MIN_VARIANCE = 1e-12


def _solve_ridge(flat_gram: np.ndarray, penalty: float) -> dict:
    """Compute one sensor's scalers and ridge weights from the flattened Gram matrix of (1, span means, label)."""
    normalised_gram = flat_gram.reshape(isqrt(len(flat_gram)), -1) / flat_gram[0]
    means = normalised_gram[0, 1:]
    covariance = normalised_gram[1:, 1:] - np.outer(means, means)
    variances = covariance.diagonal()
    scales = np.sqrt(np.where(variances > _MIN_VARIANCE, variances, 1.0))
    correlation = covariance / np.outer(scales, scales)
    weights = np.linalg.solve(
        correlation[:-1, :-1] + penalty * np.eye(len(means) - 1), correlation[:-1, -1]
    )
    return {"means": means, "scales": scales, "weights": weights}


def fit_sensor_models(
    segments: DataFrame,
    shape: SampleShape,
    max_spans: int = MAX_SPANS,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit scalers and a ridge model (see `SpanModels`) for each sensor, returning one `MODELS_SCHEMA` row each.

    Samples are never shuffled: each segment is summarised map-side, and only the summaries are merged per sensor.
    """
    label_row = shape.window + shape.target_rows[0]
    edges = span_edges(shape.window, max_spans)

    def summarise_segment(rows: np.ndarray, n: int) -> dict:
        matrix = np.column_stack(
            [np.ones(n), span_means(rows, n, edges), rows[label_row:][:n, 0]]
        )
        return {
            "sums": (matrix.T @ matrix).ravel(),
            "lowest": matrix.min(0)[1:],
            "highest": matrix.max(0)[1:],
        }

    @F.pandas_udf("sums array<double>, lowest array<double>, highest array<double>")
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_AT_ONCE):
                chunk = batch.iloc[start : start + _SEGMENTS_AT_ONCE]
                yield pd.DataFrame(
                    [summarise_segment(rows, n) for rows, n in unpack_segments([chunk])]
                )

    @F.pandas_udf("means array<double>, scales array<double>, weights array<double>")
    def solve(sums: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_solve_ridge(flat_gram, penalty) for flat_gram in sums])

    agg_funcs = {
        "sums": Summarizer.sum,
        "lowest": Summarizer.min,
        "highest": Summarizer.max,
    }
    agg_exprs = (
        elementwise(agg_func, F.col("summary")[name]).alias(name)
        for name, agg_func in agg_funcs.items()
    )
    return (
        segments.withColumn("summary", summarise(F.struct("values", "n_anchors")))
        .groupBy("sensor_id")
        .agg(F.sum("n_anchors").alias("n_train"), *agg_exprs)
        .withColumns({"edges": F.lit(edges.tolist()), "solved": solve("sums")})
        .select("sensor_id", "n_train", "edges", "lowest", "highest", "solved.*")
    )


def _models_from_rows(rows: pd.DataFrame) -> SpanModels:
    """Build `SpanModels` from rows of a single model table, which all share the same span edges."""
    return SpanModels(
        rows["edges"].iloc[0],
        *(np.stack(rows[column].array) for column in _MODEL_ARRAY_COLUMNS),
    )


def apply_sensor_models(
    segments: DataFrame, models: DataFrame, shape: SampleShape
) -> DataFrame:
    """Return each sample's `label`, its sensor's mean label (`baseline`) and its model's prediction (`fitted`)."""

    @F.pandas_udf("array<double>")
    def predict(batch: pd.DataFrame) -> pd.Series:
        predictions = []
        for i, (rows, n) in enumerate(unpack_segments([batch])):
            model = _models_from_rows(batch.iloc[i : i + 1])
            predictions.append(model.from_span_means(span_means(rows, n, model.edges)))
        return pd.Series(predictions)

    joined = salted_join(segments, models, ["sensor_id"], "first_anchor")
    return explode_anchors(
        joined.withColumn(
            "fitted",
            predict(F.struct("values", "n_anchors", "edges", *_MODEL_ARRAY_COLUMNS)),
        )
    ).select(
        "sensor_id",
        "ts",
        value_at(shape.target_positions()[0]).alias("label"),
        F.element_at("means", -1).alias("baseline"),
        F.col("fitted")[F.col("anchor_no")].alias("fitted"),
    )


def forecast_per_sensor(
    seeds: DataFrame, models: DataFrame, horizon: int, feedback: FeedbackPolicy
) -> DataFrame:
    """Forecast `horizon` minutes from the seed of every sensor that has a model."""
    identity_scaler = Scaler(np.zeros(1), np.ones(1))

    @F.pandas_udf("array<double>")
    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            for start in range(0, len(batch), _SEED_BATCH_SIZE):
                chunk = batch.iloc[start : start + _SEED_BATCH_SIZE]
                chunk_models = _models_from_rows(chunk)
                forecaster = Forecaster(
                    chunk_models,
                    int(chunk_models.edges[-1]),
                    identity_scaler,
                    identity_scaler,
                )
                yield pd.Series(
                    list(
                        forecaster.roll(
                            np.stack(chunk["seed"].array), horizon, feedback
                        )[0]
                    )
                )

    joined = repartition_across_cores(
        seeds.join(models, "sensor_id"), "sensor_id", "origin_ts"
    )
    forecasts = joined.select(
        "sensor_id",
        "origin_ts",
        "n_train",
        forecast(F.struct("seed", "edges", *_MODEL_ARRAY_COLUMNS)).alias("path"),
    )
    steps = explode_forecast_steps(forecasts, F.col("path"))
    return steps.select(
        "sensor_id", "ts", "step", "n_train", "long_flux_pred", "goes_class_pred"
    )
