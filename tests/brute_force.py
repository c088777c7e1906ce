"""Naive reference implementations of model inference and recursive forecasting, independent of the library's own."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from fluxloom.plans.series_sql import CLEAN_SERIES_SQL
from tests.compare import run_sql

Model = Callable[[list[float]], list[float]]


def to_log_flux(flux: float | None) -> float:
    return math.nan if flux is None else math.log10(max(flux, 1e-12))


def classify_flux(flux: float | None) -> str:
    return "ABCMX"[
        sum((flux or 0) >= threshold for threshold in (1e-7, 1e-6, 1e-5, 1e-4))
    ]


def build_input_window(rows: list[dict]) -> list[float]:
    return [
        to_log_flux(row[column])
        for row in rows
        for column in ("long_flux", "short_flux")
    ]


def query_by_sensor(sql: str, tables: str) -> dict[int, list[dict]]:
    rows = run_sql(f"SELECT * FROM ({sql}) ORDER BY sensor_id, ts", tables).to_pylist()
    return {
        sensor_id: list(group)
        for sensor_id, group in groupby(rows, lambda row: row["sensor_id"])
    }


@cache
def complete_series(tables: str) -> dict[int, list[dict]]:
    """Return the cleaned rows for each sensor that has both channels."""
    series = query_by_sensor(CLEAN_SERIES_SQL, tables)
    return {
        sensor_id: rows
        for sensor_id, rows in series.items()
        if None not in rows[0].values()
    }


def build_samples(
    tables: str, window: int, target_offsets: range, lookahead_rows: int
) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Return the keys, inputs and targets of all samples, ordered by sensor and time."""
    keys, inputs, targets = [], [], []
    for sensor_id, rows in complete_series(tables).items():
        values = np.array(build_input_window(rows))
        for anchor in range(window, len(rows) - lookahead_rows):
            keys.append({"sensor_id": sensor_id, "ts": rows[anchor]["ts"]})
            inputs.append(values[2 * (anchor - window) : 2 * anchor])
            targets.append([values[2 * (anchor + offset)] for offset in target_offsets])
    return keys, np.array(inputs), np.array(targets)


def held_out_mask(keys) -> np.ndarray:
    """Return a mask selecting the latest 20% of each sensor's samples. `keys` must be ordered by sensor and time."""
    counts = np.unique([key["sensor_id"] for key in keys], return_counts=True)[1]
    return np.concatenate([np.arange(count) >= count - count // 5 for count in counts])


def _read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _find_latest_version(folder: str, model_name: str) -> str:
    return str(max(Path(folder, model_name).glob("v*"), default=folder))


def _load_scalers(folder: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    return {
        row["scaler"]: (np.array(row["means"]), np.array(row["scales"]))
        for row in _read_table(folder, "model_scalers")
    }


def predict_tree(nodes: list[dict], features: list[float]) -> float:
    node = nodes[0]
    while node["feature"] is not None:
        node = nodes[
            node[
                (
                    "left_node"
                    if features[node["feature"]] <= node["threshold"]
                    else "right_node"
                )
            ]
        ]
    return node["leaf_value"]


def load_one_step_model(folder: str) -> Model:
    folder = _find_latest_version(folder, "one_step")
    trees = [row["nodes"] for row in _read_table(folder, "model_trees")]
    scalers = _load_scalers(folder)
    (x_means, x_scales), (y_mean, y_scale) = (
        scalers["one_step_x"],
        scalers["one_step_y"],
    )

    def predict(window: list[float]) -> list[float]:
        features = ((window - x_means) / x_scales).tolist()
        return (
            sum(predict_tree(nodes, features) for nodes in trees) * y_scale + y_mean
        ).tolist()

    return predict


def load_block_model(folder: str) -> Model:
    rows = sorted(_read_table(folder, "model_weights"), key=lambda row: row["row_no"])
    scalers = _load_scalers(folder)
    (x_means, x_scales), (y_means, y_scales) = scalers["block_x"], scalers["block_y"]
    weights, biases = (
        {
            name: np.array([row[column] for row in rows if row["layer"] == name])
            for name in ("lstm1", "lstm2", "head")
        }
        for column in ("weights", "bias")
    )

    def run_lstm_layer(layer: str, inputs) -> list[np.ndarray]:
        cell_state, outputs = np.zeros(4), [np.zeros(4)]
        for step_input in inputs:
            gates = biases[layer] + weights[layer] @ np.concatenate(
                [step_input, outputs[-1]]
            )
            sigmoid = 1 / (1 + np.exp(-gates))
            cell_state = sigmoid[4:8] * cell_state + sigmoid[:4] * np.tanh(gates[8:12])
            outputs.append(sigmoid[12:] * np.tanh(cell_state))
        return outputs[1:]

    def predict(window: list[float]) -> list[float]:
        outputs = run_lstm_layer(
            "lstm2",
            run_lstm_layer("lstm1", (np.reshape(window, (-1, 2)) - x_means) / x_scales),
        )
        return (
            (biases["head"] + weights["head"] @ np.concatenate(outputs).clip(0))
            * y_scales
            + y_means
        ).tolist()

    return predict


def load_linear_block_model(folder: str) -> Model:
    folder = _find_latest_version(folder, "block")
    rows = sorted(_read_table(folder, "model_weights"), key=lambda row: row["row_no"])
    scalers = _load_scalers(folder)
    (x_means, x_scales), (y_means, y_scales) = scalers["block_x"], scalers["block_y"]
    head, bounds = (
        [row for row in rows if row["layer"] == name] for name in ("head", "bounds")
    )

    def predict(window: list[float]) -> list[float]:
        features = ((np.reshape(window, (-1, 2)) - x_means) / x_scales).ravel()
        outputs = [
            np.clip(row["bias"] + features @ row["weights"], *bounds_row["weights"])
            for row, bounds_row in zip(head, bounds)
        ]
        return (outputs * y_scales + y_means).tolist()

    return predict


def forecast(
    model: Model,
    seed: list[dict],
    horizon: int,
    hold_short: bool,
    min_log_flux: float = -12,
) -> list[float]:
    """Recursively forecast linear-scale flux for `horizon` minutes after the seed rows."""
    window, predictions = build_input_window(seed), []
    log_short = window[-1] if hold_short else -12
    while len(predictions) < horizon:
        for log_long in model(window):
            predictions.append(10**log_long)
            window = [*window[2:], max(log_long, min_log_flux), log_short]
    return predictions
