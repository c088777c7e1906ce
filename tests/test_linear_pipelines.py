"""Tests for linear Spark ML pipelines against a NumPy fit on the full sample matrix and a naive recursive forecast."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from fluxloom.models.forecaster import HOLD_SHORT, Forecaster, Scaler
from fluxloom.models.regressors import LinearRegressor
from fluxloom.models.stages import build_pipeline, fuse_stages
from fluxloom.operators.folds import forecast_recursively
from fluxloom.plans import linear
from fluxloom.plans.inputs import read_latest_seeds
from fluxloom.session import get_parallelism
from fluxloom.sources import folders
from fluxloom.sources.model_store import ModelError, load_pipeline, save_pipeline
from tests import brute_force
from tests.brute_force import classify_flux, complete_series
from tests.compare import collect_sorted_rows
from tests.made_up import at, write_tables
from tests.outputs import read_csv_rows, read_metrics
from tests.stops import InjectedFailure, fail_at_call


def get_physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def runs_python(df):
    return any(name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow"))


def make_small_pipeline(bias):
    """Build a two-minute model: latest long value + 0.1 * previous short value + `bias`, clipped to [-9, -4]."""
    identity = Scaler(np.zeros(1), np.ones(1))
    return build_pipeline(
        Forecaster(
            LinearRegressor(np.array([[0, 0.1, 1, 0]]), np.array([bias])),
            2,
            identity,
            identity,
        ),
        -9,
        -4,
    )


def ridge_model(tables):
    _, inputs, labels = brute_force.build_samples(tables, 720, range(1, 2), 1)
    means = inputs.mean(axis=0)
    scales = inputs.std(axis=0)
    x = (inputs - means) / scales
    label_mean = labels.mean()
    bounds = (labels.min(), labels.max())
    weights = np.linalg.solve(
        x.T @ x / len(x) + 0.01 * np.eye(1440), x.T @ (labels - label_mean) / len(x)
    )
    return lambda window: np.clip(
        (window - means) / scales @ weights + label_mean, *bounds
    ).tolist()


def assert_matches_recursive_forecast(
    forecast_df, tables, model, window, horizon, short_fills
):
    actual_by_key = {
        (row["sensor_id"], row["short_fill"], row["step"]): row
        for row in collect_sorted_rows(forecast_df)
    }
    eligible_series = {
        sensor_id: rows
        for sensor_id, rows in complete_series(tables).items()
        if len(rows) >= window
    }
    assert len(actual_by_key) == len(eligible_series) * len(short_fills) * horizon > 0
    for sensor_id, rows in eligible_series.items():
        for fill in short_fills:
            expected = brute_force.forecast(
                model, rows[-window:], horizon, fill == "hold_last", -np.inf
            )
            actual = [
                actual_by_key[sensor_id, fill, step + 1] for step in range(horizon)
            ]
            assert np.log10([row["long_flux_pred"] for row in actual]) == pytest.approx(
                np.log10(expected), abs=1e-7
            )
            assert all(
                row["ts"] == rows[-1]["ts"] + timedelta(minutes=row["step"])
                for row in actual
            )
            assert all(
                row["goes_class_pred"] == classify_flux(row["long_flux_pred"])
                for row in actual
            )


def test_forecast_matches_reference_for_both_short_fill_strategies(
    spark, odd_tables, output
):
    forecast_df = linear.forecast_linear_model(spark, odd_tables, output)
    assert_matches_recursive_forecast(
        forecast_df,
        odd_tables,
        ridge_model(odd_tables),
        720,
        1440,
        ("floor", "hold_last"),
    )
    for fill in ("floor", "hold_last"):
        written_rows = read_csv_rows(
            f"{output}/forecasts/sensor_id=4/output_name=forecast_linear_{fill}_2024_03_08-2024_03_08"
        )
        assert [row["ts"] for row in written_rows] == [
            str(at(1440 + minute)) for minute in range(1440)
        ]
    assert read_metrics(output, "skipped_sensors") == {
        "n_rows": 5,
        "too_short": 4,
        "no_channel": 1,
    }


def test_recursive_forecast_feeds_back_clipped_predictions(spark):
    seeds_df = spark.createDataFrame(
        [(at(0), [0.0, 0.0, -5.5, -5.0])], "origin_ts timestamp_ntz, seed array<double>"
    )
    rows = (
        forecast_recursively(seeds_df, make_small_pipeline(1.1), 4)
        .orderBy("short_fill", "step")
        .collect()
    )
    assert np.log10([row.long_flux_pred for row in rows]) == pytest.approx(
        [-4.4, -4, -4.1, -4.2, -4.4, -4, -4, -4]
    )


def test_recursive_forecast_is_evaluated_once_at_full_parallelism_without_python_udfs(
    spark, odd_tables
):
    forecast_df = forecast_recursively(
        read_latest_seeds(spark, odd_tables, 2), make_small_pipeline(0.0), 3
    )
    assert (
        not runs_python(forecast_df)
        and get_physical_plan(forecast_df).count("zip_with([[") == 1
    )
    assert "from_json" not in get_physical_plan(
        forecast_df
    ) and forecast_df.rdd.getNumPartitions() == get_parallelism(spark)


def test_save_pipeline_overwrites_only_same_name_and_only_on_success(spark, output):
    with pytest.raises(ModelError, match="no first model"):
        load_pipeline(spark, output, "first")
    for name, bias in (("first", 1.0), ("second", 2.0), ("first", 3.0)):
        save_pipeline(spark, output, name, make_small_pipeline(bias))
    with fail_at_call(folders, "write_json"), pytest.raises(InjectedFailure):
        save_pipeline(spark, output, "first", make_small_pipeline(4.0))
    assert [
        load_pipeline(spark, output, name).stages[1].linear_map().bias
        for name in ("first", "second")
    ] == [3, 2]


@pytest.mark.parametrize(
    "job", [linear.train_linear_pipeline, linear.forecast_linear_model]
)
def test_job_without_samples_returns_no_rows_and_saves_no_model(
    spark, tmp_path, output, job
):
    tables = write_tables(
        tmp_path,
        minute_rows=[(1, str(at(minute)), "1e-6", "1e-7", "C") for minute in (0, 720)],
    )
    assert job(spark, tables, output).isEmpty() and not list(
        Path(output).rglob("pipeline")
    )


def make_wide_model(n_outputs, span=1):
    """Build a model with a 50-minute window, where each group of `span` consecutive inputs shares a weight."""
    weights = (
        np.random.default_rng(0).random((n_outputs, 100 // span)).repeat(span, axis=1)
        / 50
    )
    input_scaler = Scaler(np.full(1, -6.0), np.full(1, 2.0))
    target_scaler = Scaler(np.full(n_outputs, -6.0), np.ones(n_outputs))
    return Forecaster(
        LinearRegressor(weights, np.zeros(n_outputs)), 50, input_scaler, target_scaler
    )


def check_fold_and_get_plan(spark, model):
    seed = np.random.default_rng(1).uniform(-8, -5, (1, 100))
    seeds_df = spark.createDataFrame(
        [(at(0), seed[0].tolist())], "origin_ts timestamp_ntz, seed array<double>"
    )
    forecast_df = forecast_recursively(
        seeds_df, build_pipeline(model, -12, 0), 6, ["hold_last"]
    )
    actual = np.log10([row.long_flux_pred for row in forecast_df.collect()])
    assert actual == pytest.approx(model.roll(seed, 6, HOLD_SHORT)[0][0], abs=1e-12)
    return get_physical_plan(forecast_df)


def test_wide_model_forecast_multiplies_weights_in_compiled_code(spark):
    assert "zip_with" not in check_fold_and_get_plan(spark, make_wide_model(1))


def test_wide_model_scores_outside_lambda_and_propagates_nulls(spark):
    model = make_wide_model(1)
    window = np.linspace(-8, -5, 100).tolist()
    windows_df = spark.createDataFrame(
        [(window,), ([None, *window[1:]],), (None,)], "inputs array<double>"
    )
    scored_df = (
        PipelineModel(fuse_stages(build_pipeline(model, -12, 0)))
        .transform(windows_df)
        .select("fitted")
    )
    assert "transform(array(" not in get_physical_plan(scored_df)
    expected = pytest.approx(model.predict(np.array([window]))[0, 0], abs=1e-12)
    assert [row.fitted for row in scored_df.collect()] == [[expected], [None], [None]]


def test_inputs_with_shared_weights_are_summed_before_multiplication(spark):
    assert "zip_with([1,26,51,76], [25,25,25,25]" in check_fold_and_get_plan(
        spark, make_wide_model(3, span=25)
    )
    assert check_fold_and_get_plan(spark, make_wide_model(3)).count("zip_with(") == 2


def test_wide_model_forecast_avoids_window_copies_and_feeds_back_clipped_predictions_per_seed(
    spark,
):
    model = make_wide_model(1)
    windows = np.random.default_rng(2).uniform(-8, -5, (300, 100))
    rows = [
        (sensor_id, at(0), window.tolist()) for sensor_id, window in enumerate(windows)
    ]
    seeds_df = spark.createDataFrame(
        rows, "sensor_id bigint, origin_ts timestamp_ntz, seed array<double>"
    )
    forecast_df = forecast_recursively(seeds_df, build_pipeline(model, -6.3, -6.25), 5)
    assert (
        "slice(" not in get_physical_plan(forecast_df)
        and get_physical_plan(forecast_df).count("ArrowEvalPython") == 1
    )

    expected = []
    for seed in windows:
        for short_fill_value in (-12, seed[-1]):
            window = seed
            for _ in range(5):
                expected.append(model.predict(window[None])[0, 0].clip(-6.3, -6.25))
                window = np.append(window[2:], [expected[-1], short_fill_value])
    actual = forecast_df.orderBy("sensor_id", "short_fill", "step").toArrow()[
        "long_flux_pred"
    ]
    assert {-6.3, -6.25} < set(expected) and np.log10(actual) == pytest.approx(
        expected, abs=1e-12
    )
