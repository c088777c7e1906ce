"""Vectorized execution of a character-level state machine over many text segments, with memoized transitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np

# The cache is cleared and rebuilt once it exceeds this many transitions (about 200 MB).
_REMEMBERED_STEPS = 1_200_000
_SEGMENTS_PER_BATCH = 2**13
# One NumPy step costs as much as this many pure-Python steps, so smaller batches are processed one segment at a time.
_FEW_STRETCHES = 32
_NUM_SLOTS = 2_000_003

# Bit width of each field packed into a slot: state id, code point and next state id.
_BITS = 21
_MASK = 2**_BITS - 1


class State(Protocol):
    """A hashable state of the state machine."""

    step: int
    """Output of the transition into this state, from -128 to 127."""


class StepCache:
    """A cache of `advance` transitions. Recent entries are also stored in an array for vectorized lookup."""

    def __init__(self, advance: Callable[[State, str], State], start: State):
        self._advance, self._start = advance, start
        self._forget()

    def walk(self, code_points: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Return the `step` output for each code point, resetting the state at each offset in `cuts`.

        `cuts` must be ascending and include both ends of the input.
        """
        steps = np.empty(len(code_points), np.int8)
        for batch_start in range(0, len(cuts), _SEGMENTS_PER_BATCH):
            offsets = cuts[batch_start : batch_start + _SEGMENTS_PER_BATCH + 1]
            positions, ends, state_ids = (
                offsets[:-1],
                offsets[1:],
                np.zeros(len(offsets) - 1, np.int64),
            )
            while len(positions) > _FEW_STRETCHES:
                state_ids = self._next(state_ids, code_points[positions])
                steps[positions] = self._step_of[state_ids]
                is_active = positions + 1 < ends
                positions, ends, state_ids = (
                    positions[is_active] + 1,
                    ends[is_active],
                    state_ids[is_active],
                )
            for start, end, state in zip(
                positions, ends, [self._states[state_id] for state_id in state_ids]
            ):
                steps[start:end] = np.fromiter(
                    self._walk_alone(state, code_points[start:end]), np.int8
                )
        return steps

    def _walk_alone(self, state: State, code_points: np.ndarray) -> Iterator[int]:
        state_id = self._number(state)
        for code_point in map(int, code_points):
            if len(self._known) > _REMEMBERED_STEPS:
                (state_id,) = self._forget_all_but([state_id])
            state_id = self._look_up(state_id << _BITS | code_point)
            yield self._states[state_id].step

    def _next(self, state_ids: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        if len(self._known) > _REMEMBERED_STEPS:
            state_ids = np.array(self._forget_all_but(state_ids))
        keys = state_ids << _BITS | code_points
        slots = keys % _NUM_SLOTS
        entries = self._slots[slots]
        if len(misses := np.flatnonzero(entries >> _BITS != keys)):
            entries[misses] = keys[misses] << _BITS | [
                self._look_up(key) for key in keys[misses].tolist()
            ]
            self._slots[slots[misses]] = entries[misses]
        return entries & _MASK

    def _look_up(self, key: int) -> int:
        if (state_id := self._known.get(key)) is None:
            state_id = self._known[key] = self._number(
                self._advance(self._states[key >> _BITS], chr(key & _MASK))
            )
        return state_id

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._step_of[state_id] = state.step
        return state_id

    def _forget_all_but(self, state_ids: Iterable[int]) -> list[int]:
        """Clear the cache, re-register the given active states and return their new ids."""
        active_states = [self._states[state_id] for state_id in state_ids]
        self._forget()
        return [self._number(state) for state in active_states]

    def _forget(self) -> None:
        self._states, self._numbers, self._known = [self._start], {self._start: 0}, {}
        self._step_of, self._slots = np.zeros(2**_BITS, np.int8), np.full(
            _NUM_SLOTS, -1
        )
