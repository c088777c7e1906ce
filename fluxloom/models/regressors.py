"""Regressors for time series windows: linear models, tree ensembles and recurrent networks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

Node = Mapping[str, float | int | None]


class Regressor(Protocol):
    """Common interface for the models used in forecasting."""

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return one row of standardised predictions for each row of standardised inputs."""

    def fits(self, n_inputs: int, n_outputs: int) -> bool:
        """Return whether the model is compatible with the given input and output dimensions."""


@dataclass(frozen=True, eq=False)
class LinearRegressor:
    """Linear model computing `bias + weights @ input`, with one row of weights per output."""

    weights: np.ndarray
    bias: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights.T + self.bias

    def fits(self, n_inputs: int, n_outputs: int) -> bool:
        return self.weights.shape == (n_outputs, n_inputs)


@dataclass(frozen=True, eq=False)
class ClippedLinearRegressor:
    """Linear model with predictions clipped to `bounds`, which holds one (min, max) row per output."""

    head: LinearRegressor
    bounds: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.head.predict(inputs).clip(*self.bounds.T)

    def fits(self, n_inputs: int, n_outputs: int) -> bool:
        return self.head.fits(n_inputs, n_outputs) and self.bounds.shape == (
            n_outputs,
            2,
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Additive ensemble of regression trees, with the nodes of all trees stored in shared flat arrays.

    Each leaf points to itself, so all trees can be traversed together for `depth` levels.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    """Child indices per node: right (feature > threshold or missing), then left (feature <= threshold)."""
    leaf_value: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, trees: Sequence[Sequence[Node]]) -> TreeEnsemble:
        """Build an ensemble from the `nodes` lists of the `model_trees` table."""
        sizes = [len(nodes) for nodes in trees]
        roots = np.cumsum([0, *sizes[:-1]])
        feature, threshold, left, right, leaf_value = (
            np.array(
                [node.get(field) for nodes in trees for node in nodes], dtype=float
            )
            for field in (
                "feature",
                "threshold",
                "left_node",
                "right_node",
                "leaf_value",
            )
        )
        is_leaf = np.isnan(feature)
        children = np.where(
            is_leaf, np.arange(len(feature)), [right, left] + np.repeat(roots, sizes)
        )
        children = np.ascontiguousarray(children.T, dtype=np.intp)
        depth, level = 0, roots
        while not is_leaf[level].all():
            depth = depth + 1
            level = np.unique(children[level])
            if depth > max(sizes):
                raise ValueError("the nodes of a tree form a cycle")
        return cls(
            roots,
            np.nan_to_num(feature).astype(np.intp),
            threshold,
            children,
            leaf_value,
            depth,
        )

    def to_nodes(self) -> list[list[Node]]:
        """Serialise the ensemble to the `nodes` lists of the `model_trees` table."""

        def serialise_node(node: int, root: int) -> Node:
            right, left = (int(child) - root for child in self.children[node])
            if left == node - root:
                return {"leaf_value": float(self.leaf_value[node])}
            split = {
                "feature": int(self.feature[node]),
                "threshold": float(self.threshold[node]),
            }
            return {**split, "left_node": left, "right_node": right}

        bounds = [*self.roots.tolist(), len(self.feature)]
        return [
            [serialise_node(node, root) for node in range(root, end)]
            for root, end in zip(bounds, bounds[1:])
        ]

    def leaves(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sample's leaf index in each tree. A sample's features start at its offset into `values`."""
        node = np.broadcast_to(self.roots, (len(offsets), len(self.roots)))
        for _ in range(self.depth):
            goes_left = values.take(
                offsets[:, None] + self.feature.take(node)
            ) <= self.threshold.take(node)
            node = self.children.take(2 * node + goes_left)
        return node

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        n_rows, n_features = inputs.shape
        return self.leaf_value.take(
            self.leaves(inputs, np.arange(n_rows) * n_features)
        ).sum(axis=1, keepdims=True)

    def fits(self, n_inputs: int, n_outputs: int) -> bool:
        return n_outputs == 1 and self.feature.max() < n_inputs


@dataclass(frozen=True, eq=False)
class RecurrentNetwork:
    """Stacked LSTM with a linear head over the last layer's ReLU-activated outputs from all time steps.

    Each layer maps its input, concatenated with its previous hidden state, to its input, forget, cell and output gates.
    """

    layers: tuple[LinearRegressor, ...]
    head: LinearRegressor

    @property
    def n_channels(self) -> int:
        n_gates, n_columns = self.layers[0].weights.shape
        return n_columns - n_gates // 4

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        sequence = inputs.T.reshape(-1, self.n_channels, len(inputs))
        for layer in self.layers:
            sequence = _run_lstm_layer(layer, sequence)
        return self.head.predict(np.maximum(sequence, 0).reshape(-1, len(inputs)).T)

    def fits(self, n_inputs: int, n_outputs: int) -> bool:
        n_units = len(self.layers[-1].bias) // 4
        return self.head.fits(n_inputs // self.n_channels * n_units, n_outputs)


def _run_lstm_layer(layer: LinearRegressor, sequence: np.ndarray) -> np.ndarray:
    """Run one LSTM layer from a zero state over an array of shape (n_minutes, n_inputs, n_windows)."""
    n_minutes, n_inputs, n_windows = sequence.shape
    n_units = len(layer.bias) // 4
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all four gates.
    gate_scale = np.repeat([0.5, 0.5, 1.0, 0.5], n_units)[:, None]
    weights = np.column_stack([layer.bias, layer.weights]) * gate_scale
    slope = np.repeat(gate_scale, n_windows, axis=1)
    offset = 1 - slope

    # Row t holds a constant 1 for the bias, the input at minute t and the hidden state from minute t - 1.
    rows = np.zeros((n_minutes + 1, 1 + n_inputs + n_units, n_windows))
    rows[:, 0] = 1
    rows[:-1, 1:-n_units] = sequence
    outputs = rows[1:, -n_units:]
    gates = np.empty((4 * n_units, n_windows))
    cell = np.zeros((n_units, n_windows))
    input_gate, forget_gate, candidate, output_gate = np.split(gates, 4)
    for row, output in zip(rows, outputs):
        np.tanh(weights.dot(row), out=gates)
        gates *= slope
        gates += offset
        cell *= forget_gate
        cell += input_gate * candidate
        np.multiply(output_gate, np.tanh(cell), out=output)
    return outputs
