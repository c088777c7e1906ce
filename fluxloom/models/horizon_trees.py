"""A direct multi-horizon model: a single tree ensemble, evaluated once per minute of the horizon.

A window's features are the latest value of both channels and, for each older span, the span mean minus that
channel's latest value. The last feature is the lead time in minutes. The trees predict the change from the latest
long-channel value, so a leaf captures a flare's shape regardless of the absolute flux level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fluxloom.models.regressors import TreeEnsemble
from fluxloom.models.shapes import N_CHANNELS

LATEST_LONG_INDEX = -N_CHANNELS


def compute_window_features(means: np.ndarray) -> np.ndarray:
    """Compute all features except the lead time from rows of `span_means`."""
    spans = means.reshape(len(means), -1, N_CHANNELS)
    return np.hstack([spans[:, :-1] - spans[:, -1:], spans[:, -1:]]).reshape(
        means.shape
    )


@dataclass(frozen=True, eq=False)
class HorizonTrees:
    """Tree ensemble over the spans delimited by `edges`. Predictions are clipped to `bounds`, one row per lead time."""

    trees: TreeEnsemble
    edges: np.ndarray
    bounds: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        span_sums = np.add.reduceat(
            inputs.reshape(len(inputs), -1, N_CHANNELS), self.edges[:-1], axis=1
        )
        features = compute_window_features(
            (span_sums / np.diff(self.edges)[:, None]).reshape(len(inputs), -1)
        )
        lead_times = np.arange(len(self.bounds))
        feature_matrix = np.column_stack(
            [features.repeat(len(lead_times), axis=0), np.tile(lead_times, len(inputs))]
        )
        deltas = self.trees.predict(feature_matrix).reshape(len(inputs), -1)
        return (features[:, [LATEST_LONG_INDEX]] + deltas).clip(*self.bounds.T)

    def fits(self, n_inputs: int, n_outputs: int) -> bool:
        n_features = N_CHANNELS * (len(self.edges) - 1) + 1
        shape_matches = (n_inputs, n_outputs) == (
            N_CHANNELS * self.edges[-1],
            len(self.bounds),
        )
        return shape_matches and self.trees.fits(n_features, 1)
