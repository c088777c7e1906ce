"""Jobs that keep the training, seed and actuals datasets separate to prevent data leakage during evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.functions.clock import MINUTES_PER_DAY
from fluxloom.models.forecaster import BLOCK_FEEDBACK, Forecaster
from fluxloom.models.shapes import BLOCK
from fluxloom.operators.cleaning import build_log_series, compute_series_extents
from fluxloom.operators.collection import (
    get_latest_per_minute,
    add_request_outcomes,
    route_requests,
)
from fluxloom.operators.forecast_runs import hourly_forecasts
from fluxloom.operators.forecasting import (
    forecast_minutes,
    build_latest_seeds,
    add_readiness_status,
)
from fluxloom.operators.least_squares import fit_flare_weighted
from fluxloom.operators.minute_files import parse_minutes
from fluxloom.operators.scaling import build_training_set
from fluxloom.operators.segments import build_sample_segments
from fluxloom.plans.inputs import read_collected
from fluxloom.session import checkpoint, run_concurrently, new_scratch_path
from fluxloom.sources.model_store import save_and_reload
from fluxloom.sources.schemas import SCHEMAS
from fluxloom.sources.sinks import (
    report_metrics,
    report_rows,
    write_csv_per_key,
    write_table,
)
from fluxloom.sources.tables import empty_table, read_stored, read_table

DATASETS = ("training", "prediction", "actual")

_DATASET_SCHEMA = f"{SCHEMAS['minute_rows']}, request_id bigint"
_FORECAST_SCHEMA = (
    "request_id bigint, ts timestamp_ntz, long_flux_pred double, goes_class_pred string"
)


def _read_dataset(spark: SparkSession, output: str, name: str) -> DataFrame:
    minutes = parse_minutes(
        read_stored(spark, f"{output}/{name}/minute_rows.parquet", _DATASET_SCHEMA)
    )
    return minutes.select(
        F.lit(name).alias("dataset"),
        "sensor_id",
        "ts",
        "request_id",
        "long_flux",
        "short_flux",
        "goes_class",
    )


def _write_dataset(collected: DataFrame, output: str, name: str) -> None:
    string_casts = {
        column: F.col(column).cast("string")
        for column in ("ts", "long_flux", "short_flux")
    }
    minutes = get_latest_per_minute(collected.filter(F.col("dataset") == name))
    write_table(
        minutes.withColumns(string_casts), f"{output}/{name}/minute_rows.parquet"
    )


def _collect_and_write_datasets(
    spark: SparkSession, tables: str, output: str, datasets: Sequence[str]
) -> DataFrame:
    """Write the selected datasets that have requests, report request outcomes, and return minute rows per request."""
    if unknown := set(datasets) - set(DATASETS):
        raise ValueError(f"unknown datasets {sorted(unknown)}")
    routed = route_requests(read_table(spark, tables, "collect_requests"))
    is_selected, is_known = (
        F.col("dataset").isin(*names).eqNullSafe(True) for names in (datasets, DATASETS)
    )
    collected = checkpoint(read_collected(spark, tables, routed.filter(is_selected)))
    requested_datasets = [
        name
        for (name,) in routed.filter(is_selected).select("dataset").distinct().collect()
    ]
    outcome = (
        F.when(is_known, F.col("outcome")).otherwise("unknown_dataset").alias("outcome")
    )
    requests = add_request_outcomes(routed.filter(is_selected | ~is_known), collected)
    counts = {
        name: F.count_if(F.col("outcome") == name)
        for name in ("rejected", "empty", "unknown_dataset")
    }
    run_concurrently(
        spark,
        *(
            partial(_write_dataset, collected, output, name)
            for name in requested_datasets
        ),
        lambda: report_rows(
            requests.select("request_id", "dataset", outcome, "n_saved"),
            output,
            "requests",
            **counts,
        ),
    )
    return collected


def collect_datasets(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Collect the requested minute rows into separate training, seed (`prediction`) and actuals datasets.

    Each dataset is deduplicated by sensor and minute, keeping the row from the latest request. It is written as
    the `minute_rows` table under `<output>/<dataset>`, and is overwritten only if it is in `datasets` and has
    requests. Reports rejected, empty and unknown-dataset requests, and returns the union of all stored datasets.
    """
    output = output or new_scratch_path(spark, "datasets")
    _collect_and_write_datasets(spark, tables, output, datasets)
    return reduce(
        DataFrame.union, (_read_dataset(spark, output, name) for name in DATASETS)
    )


def _train_without_actuals(
    spark: SparkSession, output: str
) -> tuple[Forecaster | None, int]:
    """Train and save the block model with the actuals held out, and return it with its training sample count."""
    join_keys = ["sensor_id", "ts"]
    train_rows = _read_dataset(spark, output, "training").join(
        _read_dataset(spark, output, "actual").select(join_keys), join_keys, "anti"
    )
    training_set = build_training_set(
        checkpoint(build_sample_segments(build_log_series(train_rows), BLOCK)), BLOCK
    )
    if training_set is None:
        return None, 0
    model, metrics = fit_flare_weighted(training_set)
    report_metrics(spark, output, "block_training", metrics)
    return (
        save_and_reload(spark, f"{output}/model", BLOCK, model),
        training_set.n_samples,
    )


def _forecast_seeds(series: DataFrame, model: Forecaster) -> DataFrame:
    seeds = build_latest_seeds(
        build_log_series(series, last_minutes=model.window), model.window
    )
    minutes = forecast_minutes(seeds, model, MINUTES_PER_DAY, BLOCK_FEEDBACK)
    return checkpoint(
        minutes.drop("step", "short_flux_pred").withColumnRenamed(
            "sensor_id", "request_id"
        )
    )


def _score_forecasts(
    forecast: DataFrame, requests: DataFrame, actuals: DataFrame
) -> DataFrame:
    return (
        forecast.join(requests, "request_id")
        .join(
            actuals.select("sensor_id", "ts", "goes_class"), ["sensor_id", "ts"], "left"
        )
        .groupBy("request_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.sort_array(F.collect_list(F.struct("ts", "long_flux_pred")))[
                "long_flux_pred"
            ].alias("predictions"),
            F.count("goes_class").alias("n_compared"),
            F.avg(
                (F.col("goes_class_pred") == F.col("goes_class")).cast("double")
            ).alias("accuracy"),
        )
    )


def train_seed_verify(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the block model on the training set, forecast from every seed request and score against the actuals.

    Minutes in the actuals dataset are held out of training. Writes the `collect_datasets` outputs, `seeds`,
    `model`, per-request CSVs in `forecasts` and `hourly`, and `accuracy`. Reports each skipped seed with its reason.
    """
    output = output or new_scratch_path(spark, "verification")
    is_seed = F.col("dataset") == "prediction"
    seeds = write_table(
        _collect_and_write_datasets(spark, tables, output, DATASETS).filter(is_seed),
        f"{output}/seeds",
    )
    model, n_train = _train_without_actuals(spark, output)

    # Use request_id as the series key so that each request's seed is cleaned and forecast independently.
    series = seeds.drop("sensor_id").withColumnRenamed("request_id", "sensor_id")
    forecast = (
        _forecast_seeds(series, model)
        if model
        else empty_table(spark, _FORECAST_SCHEMA)
    )
    extents = add_readiness_status(compute_series_extents(series), BLOCK.window)
    requests = (
        read_table(spark, tables, "collect_requests")
        .filter(is_seed)
        .select("request_id", "sensor_id")
    )
    results = checkpoint(
        requests.withColumn("n_train", F.lit(n_train).cast("bigint"))
        .join(
            extents.selectExpr(
                "sensor_id AS request_id", "n_minutes AS n_seed", "status"
            ),
            "request_id",
            "left",
        )
        .join(
            _score_forecasts(
                forecast, requests, _read_dataset(spark, output, "actual")
            ),
            "request_id",
            "left",
        )
        .fillna({"n_seed": 0, "status": "too_short", "n_compared": 0})
    )
    hourly_forecast = hourly_forecasts(forecast, "request_id")
    skipped = results.filter("first_ts IS NULL").selectExpr(
        "request_id", "n_seed", "status AS reason"
    )
    run_concurrently(
        spark,
        lambda: write_csv_per_key(
            forecast, f"{output}/forecasts", ["request_id"], "ts"
        ),
        lambda: write_csv_per_key(
            hourly_forecast, f"{output}/hourly", ["request_id"], "hour_start"
        ),
        lambda: write_table(
            results.drop("status", "predictions"), f"{output}/accuracy"
        ),
        lambda: report_rows(
            skipped.replace("ready", "no_model", "reason"), output, "skipped_seeds"
        ),
    )
    return results.drop("status")
