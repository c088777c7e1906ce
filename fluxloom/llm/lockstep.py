"""Align two tokenizations of a batch of documents with a vectorized two-pointer merge of their token end offsets.

A state array holds one lane per document: a pointer into its A tokens, a pointer into its B tokens, and the start of
its current group. At each step, every lane advances the pointer whose token ends first, or both if they end at the
same offset. At such a shared boundary (a cut), the lane emits the completed group. Finished lanes are dropped.

Long documents are split into extra lanes at some of their cuts, so that they do not become stragglers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fluxloom.llm.texts import sizes_to_offsets
from fluxloom.llm.tokenizer_pair import ID_BITS

# Interval, in A tokens, between candidate start positions for extra lanes.
_LANE_TOKENS = 64
# Groups with more links than this aggregate duplicate ids before taking the cross product.
_LARGE_GROUP = 256
# Separators that follow an id in the text format: within a side, after side A, after a group and after a document.
_SEPARATORS = (",", "|", ";", "")


class Tokens(NamedTuple):
    """One tokenization of concatenated documents: token ids, their end byte offsets, and document boundaries."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class AlignmentGroups(NamedTuple):
    """Aligned token ranges. Each links every A token in [a_first, a_stop) to every B token in [b_first, b_stop)."""

    a_stop: np.ndarray
    b_stop: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray


def _lane_bounds(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the lane boundaries as A and B token indices: all document boundaries, plus some cuts."""
    a_stops = np.union1d(a.bounds, np.arange(0, len(a.ids), _LANE_TOKENS))[1:]
    b_stops = np.searchsorted(b.ends, a.ends[a_stops - 1]) + 1
    is_cut = a.ends[a_stops - 1] == b.ends[b_stops - 1]
    return np.append(0, a_stops[is_cut]), np.append(0, b_stops[is_cut])


def merge(a: Tokens, b: Tokens) -> AlignmentGroups:
    """Align two tokenizations of the same bytes and return their groups in order."""
    a_bounds, b_bounds = _lane_bounds(a, b)
    state = np.stack(
        [a_bounds[:-1], b_bounds[:-1], a_bounds[:-1], b_bounds[:-1], a_bounds[1:]]
    )
    emitted = [state[:4, :0]]
    while state.size:
        a_pos, b_pos, a_first, b_first, a_limit = state
        end_diff = a.ends.take(a_pos) - b.ends.take(b_pos)
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        lanes_at_cut = np.flatnonzero(end_diff == 0)
        emitted.append(completed := state[:4].take(lanes_at_cut, axis=1))
        a_first[lanes_at_cut], b_first[lanes_at_cut] = completed[:2]
        if not (is_active := a_pos < a_limit).all():
            state = state.compress(is_active, axis=1)

    groups = np.hstack(emitted)
    group_by_start = np.full(len(a.ids), -1)
    group_by_start[AlignmentGroups(*groups).a_first] = np.arange(groups.shape[1])
    return AlignmentGroups(*groups.take(group_by_start[group_by_start >= 0], axis=1))


def id_labels(n_ids: int) -> pa.StringArray:
    """Build a lookup table of every id in decimal, followed by each of the `_SEPARATORS`."""
    return pa.array(
        f"{token_id}{separator}"
        for token_id in range(n_ids)
        for separator in _SEPARATORS
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def _build_list_array(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields.values(), list(fields))
    )


@dataclass(frozen=True, eq=False)
class Alignment:
    """A batch of aligned documents. Its methods return one value per document."""

    a: Tokens
    b: Tokens
    blocks: AlignmentGroups
    labels: pa.StringArray

    @cached_property
    def _group_bounds(self) -> np.ndarray:
        return np.searchsorted(self.blocks.a_first, self.a.bounds)

    @cached_property
    def _sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.blocks.a_stop - self.blocks.a_first,
            self.blocks.b_stop - self.blocks.b_first,
        )

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.bounds)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.bounds)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_bounds)

    def n_links(self) -> np.ndarray:
        return np.diff(sizes_to_offsets(np.multiply(*self._sizes))[self._group_bounds])

    def a_ids(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.a.bounds, self.a.ids)

    def b_ids(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.b.bounds, self.b.ids)

    def cuts(self) -> pa.ListArray:
        def to_relative(stops: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return (stops - np.repeat(bounds[:-1], self.n_groups())).astype(np.int32)

        a_stop = self.blocks.a_stop
        b_stop = self.blocks.b_stop
        offsets = np.append(0, self.a.ends)
        n_a = to_relative(a_stop, self.a.bounds)
        n_b = to_relative(b_stop, self.b.bounds)
        return _build_list_array(
            self._group_bounds,
            n_a=n_a,
            n_b=n_b,
            n_bytes=to_relative(offsets[a_stop], offsets[self.a.bounds]),
        )

    def links(self) -> pa.ListArray:
        (a_sizes, b_sizes), doc_prefixes = (
            self._sizes,
            np.arange(len(self.a.bounds)) << 2 * ID_BITS,
        )
        a_keys = (
            np.repeat(doc_prefixes[:-1], self.n_a())
            | self.a.ids.astype(np.int64) << ID_BITS
        )
        is_large = a_sizes * b_sizes > _LARGE_GROUP
        links_per_token = np.repeat(np.where(is_large, 0, b_sizes), a_sizes)
        linked_b_ids = self.b.ids.take(
            _concat_ranges(np.repeat(self.blocks.b_first, a_sizes), links_per_token)
        )
        partial_counts = [
            np.unique(
                np.repeat(a_keys, links_per_token) | linked_b_ids, return_counts=True
            )
        ]

        for a_stop, b_stop, a_first, b_first in zip(
            *(bound[is_large] for bound in self.blocks)
        ):
            a_unique, a_counts = np.unique(a_keys[a_first:a_stop], return_counts=True)
            b_unique, b_counts = np.unique(
                self.b.ids[b_first:b_stop], return_counts=True
            )
            partial_counts.append(
                (
                    (a_unique[:, None] | b_unique).ravel(),
                    np.outer(a_counts, b_counts).ravel(),
                )
            )
        keys, counts = map(np.concatenate, zip(*partial_counts))
        if len(partial_counts) > 1:
            keys, inverse_idx = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse_idx, counts).astype(np.int64)

        a_id, b_id = (
            (keys >> shift & 2**ID_BITS - 1).astype(np.int32) for shift in (ID_BITS, 0)
        )
        return _build_list_array(
            np.searchsorted(keys, doc_prefixes), a_id=a_id, b_id=b_id, n=counts
        )

    def groups(self) -> pa.StringArray:
        (a_sizes, b_sizes), blocks, bounds = (
            self._sizes,
            self.blocks,
            self.a.bounds + self.b.bounds,
        )
        label_idx = np.empty(bounds[-1], np.int32)
        label_idx[np.arange(len(self.a.ids)) + np.repeat(blocks.b_first, a_sizes)] = (
            self.a.ids
        )
        label_idx[np.arange(len(self.b.ids)) + np.repeat(blocks.a_stop, b_sizes)] = (
            self.b.ids
        )
        label_idx *= len(_SEPARATORS)
        label_idx[blocks.a_stop + blocks.b_first - 1] += _SEPARATORS.index("|")
        label_idx[blocks.a_stop + blocks.b_stop - 1] += _SEPARATORS.index(";")
        label_idx[np.unique(bounds)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        _, offsets, characters = self.labels.take(label_idx).buffers()
        doc_offsets = np.frombuffer(offsets, np.int32, len(label_idx) + 1)[bounds]
        return pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(doc_offsets), characters
        )
