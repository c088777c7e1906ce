"""Recursive multi-step forecasting with a regressor and its input and target scalers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import numpy as np

from fluxloom.functions.flux import LOG_FLOOR
from fluxloom.models.regressors import Regressor
from fluxloom.models.shapes import N_CHANNELS


@dataclass(frozen=True, eq=False)
class Scaler:
    """Standard scaler with a mean and a positive scale per position."""

    means: np.ndarray
    scales: np.ndarray

    def __len__(self) -> int:
        return len(self.means)

    def standardise(self, values: np.ndarray) -> np.ndarray:
        return (values - self.means) / self.scales

    def restore(self, standardised: np.ndarray) -> np.ndarray:
        return standardised * self.scales + self.means


@dataclass(frozen=True)
class FeedbackPolicy:
    """Controls which values are fed back into the input buffer for each predicted minute."""

    short: Literal["floor", "hold"] | Forecaster
    """Source of the short channel: the flux floor, the seed's last value, or a second model's prediction."""
    floor_long: bool = True
    """Whether long-channel predictions are clipped to the flux floor before being fed back."""


FLOOR_SHORT = FeedbackPolicy("floor")
HOLD_SHORT = FeedbackPolicy("hold")
BLOCK_FEEDBACK = FeedbackPolicy("hold", floor_long=False)


def validate_horizon(horizon: int, block_size: int) -> None:
    """Raise ValueError unless the horizon is a positive multiple of the block size."""
    if horizon < 1 or horizon % block_size:
        raise ValueError(
            f"the horizon must be a positive multiple of {block_size} minutes, not {horizon}"
        )


@dataclass(frozen=True, eq=False)
class Forecaster:
    """Predicts the next `block` log fluxes from `window` minutes of log flux (oldest first, long before short)."""

    regressor: Regressor
    window: int
    inputs: Scaler
    """Input scaler, fitted either per window position or per channel."""
    targets: Scaler

    @property
    def block(self) -> int:
        return len(self.targets)

    @property
    def n_inputs(self) -> int:
        return N_CHANNELS * self.window

    @cached_property
    def per_position(self) -> Scaler:
        """The input scaler expanded to one entry per position, even if it was fitted per channel."""
        return Scaler(
            np.resize(self.inputs.means, self.n_inputs),
            np.resize(self.inputs.scales, self.n_inputs),
        )

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Predict `block` log fluxes for each row of `windows`."""
        return self.targets.restore(
            self.regressor.predict(self.per_position.standardise(windows))
        )

    def roll(
        self, seeds: np.ndarray, horizon: int, feedback: FeedbackPolicy
    ) -> tuple[np.ndarray, np.ndarray]:
        """Recursively forecast `horizon` minutes of long and short log flux, vectorized over the seed windows."""
        buffer = np.concatenate(
            [seeds, np.empty((len(seeds), N_CHANNELS * horizon))], axis=1
        )
        feedback_view = buffer.reshape(len(seeds), -1, N_CHANNELS)[:, self.window :]
        long_flux = np.empty((len(seeds), horizon))
        short_flux = np.full_like(
            long_flux, seeds[:, -1:] if feedback.short == "hold" else LOG_FLOOR
        )
        long_floor = LOG_FLOOR if feedback.floor_long else -np.inf
        for step in range(0, horizon, self.block):
            window = buffer[:, N_CHANNELS * step :][:, : self.n_inputs]
            block_slice = slice(step, step + self.block)
            long_flux[:, block_slice] = self.predict(window)
            if isinstance(feedback.short, Forecaster):
                short_flux[:, block_slice] = feedback.short.predict(window)
            feedback_view[:, block_slice, 0] = np.maximum(
                long_flux[:, block_slice], long_floor
            )
            feedback_view[:, block_slice, 1] = np.maximum(
                short_flux[:, block_slice], LOG_FLOOR
            )
        return long_flux, short_flux
