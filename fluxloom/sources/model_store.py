"""Versioned storage for models and their scalers as small Parquet tables.

Each save creates a version, `<folder>/<model name>/v<number>`, containing `model_scalers` plus `model_trees`,
`model_weights` or both, with the same schemas as the corresponding input tables. One folder can therefore hold all
models and be passed to any forecasting job. If no version exists, the tables are read from the folder itself.
Model size is independent of the training data and is checked before loading.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fluxloom.models.forecaster import Forecaster, Scaler
from fluxloom.models.horizon_trees import HorizonTrees
from fluxloom.models.regressors import (
    ClippedLinearRegressor,
    LinearRegressor,
    RecurrentNetwork,
    Regressor,
    TreeEnsemble,
)
from fluxloom.models.shapes import SampleShape
from fluxloom.session import MAX_MODEL_BYTES_KEY, model_size_limit
from fluxloom.sources.folders import current_version, new_version, get_size_bytes
from fluxloom.sources.schemas import SCHEMAS
from fluxloom.sources.sinks import replace_partitions
from fluxloom.sources.tables import locate_table, read_table


class ModelError(ValueError):
    """Raised when a model is incomplete, inconsistent, too large or of an unsupported type."""


def _rows_to_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    ).coalesce(1)


def _read_rows(spark: SparkSession, folders: str, table: str) -> list[dict]:
    try:
        folder, file_format = locate_table(spark, folders, table)
    except FileNotFoundError:
        return []
    if get_size_bytes(spark, f"{folder}/{table}.{file_format}") > model_size_limit(
        spark
    ):
        raise ModelError(
            f"{table} in {folder} is larger than {MAX_MODEL_BYTES_KEY} allows"
        )
    return read_table(spark, folder, table).toArrow().to_pandas().to_dict("records")


def _locate_model_tables(spark: SparkSession, folders: str, model_name: str) -> str:
    """Return the model's current version path from the first folder that has one, falling back to `folders`."""
    version_paths = (
        current_version(spark, f"{folder}/{model_name}")
        for folder in folders.split(",")
    )
    return next(filter(None, version_paths), folders)


def _scalers_to_dataframe(
    spark: SparkSession, scalers: Mapping[str, Scaler]
) -> DataFrame:
    rows = [
        {"scaler": name, "means": scaler.means, "scales": scaler.scales}
        for name, scaler in scalers.items()
    ]
    return _rows_to_dataframe(spark, "model_scalers", rows)


def save_scalers(
    spark: SparkSession, folder: str, scalers: Mapping[str, Scaler]
) -> None:
    """Upsert scalers by name into the folder's unversioned `model_scalers` table."""
    replace_partitions(
        _scalers_to_dataframe(spark, scalers),
        f"{folder}/model_scalers.parquet",
        "scaler",
    )


def _scaler_from_rows(rows: list[dict], name: str, expected_length: int) -> Scaler:
    row = next((row for row in rows if row["scaler"] == name), None)
    if row is None:
        raise ModelError(f"scaler {name} is absent")
    if not len(row["means"]) == len(row["scales"]) == expected_length:
        raise ModelError(f"scaler {name} must have {expected_length} means and scales")
    return Scaler(np.array(row["means"]), np.array(row["scales"]))


def load_scaler(
    spark: SparkSession, folder: str, name: str, expected_length: int
) -> Scaler:
    """Load a scaler, such as `block_x`. Raise `ModelError` if it is missing or has the wrong length."""
    model_path = _locate_model_tables(spark, folder, model_name=name.rpartition("_")[0])
    return _scaler_from_rows(
        _read_rows(spark, model_path, "model_scalers"), name, expected_length
    )


def _zero_bias_layer(weights: np.ndarray) -> LinearRegressor:
    return LinearRegressor(weights.astype(float), np.zeros(len(weights)))


def _decompose_regressor(
    regressor: Regressor,
) -> tuple[TreeEnsemble | None, dict[str, LinearRegressor]]:
    """Split a regressor into its tree ensemble, if any, and its remaining parameters as named layers."""
    match regressor:
        case TreeEnsemble():
            return regressor, {}
        case HorizonTrees(trees, edges, bounds):
            return trees, {
                "spans": _zero_bias_layer(edges[None]),
                "bounds": _zero_bias_layer(bounds),
            }
        case LinearRegressor():
            return None, {"head": regressor}
        case ClippedLinearRegressor(head, bounds):
            return None, {"head": head, "bounds": _zero_bias_layer(bounds)}
        case RecurrentNetwork(layers, head):
            return None, {
                **{f"lstm{i}": layer for i, layer in enumerate(layers, 1)},
                "head": head,
            }
    raise ModelError(f"a {type(regressor).__name__} cannot be saved")


def _layer_from_rows(rows: list[dict], name: str) -> LinearRegressor:
    layer_rows = sorted(
        (row for row in rows if row["layer"] == name), key=lambda row: row["row_no"]
    )
    if not layer_rows:
        raise ModelError(f"layer {name} is absent")
    return LinearRegressor(
        np.array([row["weights"] for row in layer_rows]),
        np.array([row["bias"] for row in layer_rows]),
    )


def _regressor_from_layers(
    rows: list[dict],
) -> LinearRegressor | ClippedLinearRegressor | RecurrentNetwork:
    head = _layer_from_rows(rows, "head")
    other_layer_names = {row["layer"] for row in rows} - {"head"}
    if other_layer_names == {"bounds"}:
        return ClippedLinearRegressor(head, _layer_from_rows(rows, "bounds").weights)
    lstm_layers = tuple(
        _layer_from_rows(rows, f"lstm{i}") for i in range(1, len(other_layer_names) + 1)
    )
    return RecurrentNetwork(lstm_layers, head) if lstm_layers else head


def _serialize_regressor(regressor: Regressor) -> dict[str, list[dict]]:
    """Serialize a regressor to rows keyed by table name, omitting empty tables."""
    trees, layers = _decompose_regressor(regressor)
    tables = {
        "model_trees": [
            {"tree_id": i, "nodes": nodes}
            for i, nodes in enumerate(trees.to_nodes() if trees else [])
        ],
        "model_weights": [
            {"layer": name, "row_no": row_no, "bias": bias, "weights": weights}
            for name, layer in layers.items()
            for row_no, (bias, weights) in enumerate(zip(layer.bias, layer.weights))
        ],
    }
    return {table: rows for table, rows in tables.items() if rows}


def save_model(
    spark: SparkSession, folder: str, shape: SampleShape, model: Forecaster
) -> None:
    """Save a new model version for this sample shape. The previous version stays current until the save completes."""
    scalers_df = _scalers_to_dataframe(
        spark, {shape.input_scaler: model.inputs, shape.target_scaler: model.targets}
    )
    with new_version(spark, f"{folder}/{shape.model_name}") as version_path:
        for table, rows in _serialize_regressor(model.regressor).items():
            _rows_to_dataframe(spark, table, rows).write.parquet(
                f"{version_path}/{table}.parquet"
            )
        scalers_df.write.parquet(f"{version_path}/model_scalers.parquet")


def is_saved(spark: SparkSession, folder: str, shape: SampleShape) -> bool:
    """Return whether the folder has a committed model version for this sample shape."""
    return current_version(spark, f"{folder}/{shape.model_name}") is not None


def _load_trees(spark: SparkSession, model_path: str) -> TreeEnsemble | None:
    rows = sorted(
        _read_rows(spark, model_path, "model_trees"), key=lambda row: row["tree_id"]
    )
    return TreeEnsemble.from_nodes([row["nodes"] for row in rows]) if rows else None


def _load_regressor(
    spark: SparkSession, model_path: str, shape: SampleShape
) -> Regressor:
    if shape.n_targets == 1 and (trees := _load_trees(spark, model_path)):
        return trees
    weights = _read_rows(spark, model_path, "model_weights")
    if any(row["layer"] == "spans" for row in weights) and (
        trees := _load_trees(spark, model_path)
    ):
        return HorizonTrees(
            trees,
            _layer_from_rows(weights, "spans").weights[0].astype(int),
            _layer_from_rows(weights, "bounds").weights,
        )
    if weights:
        return _regressor_from_layers(weights)
    raise ModelError(f"{model_path} has no {shape.model_name} model")


def load_model(spark: SparkSession, folder: str, shape: SampleShape) -> Forecaster:
    """Load the model for this sample shape. Raise `ModelError` if a component is missing or incompatible."""
    model_path = _locate_model_tables(spark, folder, shape.model_name)
    scaler_rows = _read_rows(spark, model_path, "model_scalers")
    input_scaler = _scaler_from_rows(
        scaler_rows, shape.input_scaler, shape.n_input_scales
    )
    target_scaler = _scaler_from_rows(scaler_rows, shape.target_scaler, shape.n_targets)
    regressor = _load_regressor(spark, model_path, shape)
    if not regressor.fits(shape.n_inputs, shape.n_targets):
        raise ModelError(
            f"the model in {model_path} does not map {shape.n_inputs} inputs to {shape.n_targets} results"
        )
    return Forecaster(regressor, shape.window, input_scaler, target_scaler)


def save_and_reload(
    spark: SparkSession, folder: str, shape: SampleShape, model: Forecaster
) -> Forecaster:
    """Save and reload a model, so that the job reports on the same model that downstream jobs will load."""
    save_model(spark, folder, shape, model)
    return load_model(spark, folder, shape)


def save_pipeline(
    spark: SparkSession, folder: str, name: str, pipeline: PipelineModel
) -> None:
    """Save a new version of a Spark ML pipeline. The previous version stays current until the save completes."""
    with new_version(spark, f"{folder}/{name}") as version_path:
        pipeline.write().session(spark).save(f"{version_path}/pipeline")


def load_pipeline(spark: SparkSession, folder: str, name: str) -> PipelineModel:
    """Load the latest committed version of the named pipeline."""
    if (version_path := current_version(spark, f"{folder}/{name}")) is None:
        raise ModelError(f"{folder} has no {name} model")
    if get_size_bytes(spark, version_path) > model_size_limit(spark):
        raise ModelError(f"{version_path} is larger than {MAX_MODEL_BYTES_KEY} allows")
    return PipelineModel.read().session(spark).load(f"{version_path}/pipeline")
