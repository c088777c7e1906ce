"""Input and target windows for each model, relative to an *anchor* timestamp on a sensor's grid."""

from __future__ import annotations

from dataclasses import dataclass, replace

from fluxloom.functions.flux import CHANNELS

N_CHANNELS = len(CHANNELS)


@dataclass(frozen=True)
class SampleShape:
    """Layout of a sample's inputs and targets. Values are ordered oldest first, long channel before short."""

    model_name: str
    window: int
    """Number of input rows, ending just before the anchor."""
    target_rows: range
    """Offsets of the target rows from the anchor."""
    rows_after: int
    """Number of rows required after an anchor to produce a training sample."""
    scaled_per_lag: bool = True
    """Whether inputs are scaled per lag and channel, rather than only per channel."""

    @property
    def n_inputs(self) -> int:
        return N_CHANNELS * self.window

    @property
    def n_targets(self) -> int:
        return len(self.target_rows)

    @property
    def n_input_scales(self) -> int:
        return self.n_inputs if self.scaled_per_lag else N_CHANNELS

    @property
    def rows_per_sample(self) -> int:
        """Minimum series length required to produce a sample."""
        return self.window + 1 + self.rows_after

    @property
    def input_scaler(self) -> str:
        return f"{self.model_name}_x"

    @property
    def target_scaler(self) -> str:
        return f"{self.model_name}_y"

    def target_positions(self, channel: str = "long") -> list[int]:
        """Return the indices of a channel's targets in the flattened values, counted from the oldest input."""
        return [
            self.n_inputs + N_CHANNELS * row + CHANNELS.index(channel)
            for row in self.target_rows
        ]


# The one-step model uses a 12-hour input window. Its label skips the anchor and is two minutes after the last input,
# although forecasts use it for the next minute. NEXT_MINUTE has the same inputs with the next minute as its label.
ONE_STEP = SampleShape("one_step", window=720, target_rows=range(1, 2), rows_after=1)
NEXT_MINUTE = SampleShape("one_step", window=720, target_rows=range(1), rows_after=1)

# The block model uses a 24-hour input window and predicts the hour starting at the anchor.
BLOCK = SampleShape(
    "block", window=1440, target_rows=range(60), rows_after=60, scaled_per_lag=False
)
# The tree variant has a separate model name so that both can be stored in one directory.
BLOCK_TREES = replace(BLOCK, model_name="block_trees")
