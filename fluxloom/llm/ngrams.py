"""Tokenize texts into sequences of hashes and compute the n-gram counts needed for Kneser-Ney smoothing.

A text's tokens are its ASCII-lowercased words followed by `END`, left-padded with `BEGIN` so that the first word ends a
full n-gram. An n-gram with multiple leading `BEGIN` tokens only propagates its count down to the order with just one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fluxloom.llm.texts import sizes_to_offsets, word_hashes

BEGIN, END = np.uint64(1), np.uint64(2)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing is vectorized, eight bytes per step, for words up to this many bytes. Rare longer words are hashed one by one.
_SHORT_WORD = 32
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class NgramCounts(NamedTuple):
    """Kneser-Ney count statistics, with one array per field."""

    adjusted: np.ndarray
    """The raw count at the highest order and after `BEGIN`; otherwise the number of distinct preceding tokens."""
    occurrences: np.ndarray
    after: np.ndarray
    """The sum of the adjusted counts of this n-gram's one-token continuations."""
    after_once: np.ndarray
    after_twice: np.ndarray
    after_more: np.ndarray
    """The number of continuations with adjusted count 3 or more; `after_once` and `after_twice` cover 1 and 2."""


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Every range must end at least seven bytes before the end of `data`."""
    uint64_windows = sliding_window_view(data, 8).view("<u8")[:, 0]

    def mix_chunk(
        state: np.ndarray, offsets: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        return extended(
            extended(
                state,
                uint64_windows[offsets] & _BYTE_MASKS.take(n_remaining, mode="clip"),
            ),
            END,
        )

    hashes = mix_chunk(lengths.view(np.uint64) * _MULTIPLIER, starts, lengths)
    for offset in range(8, _SHORT_WORD, 8):
        pending = np.flatnonzero(lengths > offset)
        hashes[pending] = mix_chunk(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
    long_idx = np.flatnonzero(lengths > _SHORT_WORD)
    hashes[long_idx] = word_hashes([data[starts[i] :][: lengths[i]] for i in long_idx])
    return hashes


def tokenize_and_hash(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    lowered = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(
        pa.binary()
    )
    data = np.frombuffer(b" ".join([b"", *lowered.to_pylist(), b" " * 8]), np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    word_offsets = np.searchsorted(
        starts, sizes_to_offsets(pc.binary_length(lowered).to_numpy() + 1)
    )
    return _hash_byte_ranges(data, starts, ends - starts), np.diff(word_offsets)


def build_token_sequence(texts: pa.BinaryArray, order: int) -> np.ndarray:
    """Return the concatenated tokens of all texts, including the `BEGIN` and `END` markers."""
    words, n_words = tokenize_and_hash(texts)
    tokens = np.full(len(words) + order * len(texts), BEGIN)
    tokens[
        np.arange(len(words))
        + np.repeat(order * np.arange(1, len(texts) + 1) - 1, n_words)
    ] = words
    tokens[np.cumsum(n_words + order) - 1] = END
    return tokens


def extended(keys: np.ndarray | np.uint64, tokens: np.ndarray) -> np.ndarray:
    """Compute n-gram hash keys from the keys of their (n - 1)-token prefixes (0 if empty) and their last tokens."""
    mixed = keys ^ tokens
    mixed *= _MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed 64-bit hash key for each column of a matrix."""
    return reduce(extended, matrix, np.uint64(0))


class NgramBatch(NamedTuple):
    """A matrix with one column per n-gram: `order` rows of tokens, then rows of sums used to derive `counts`.

    The highest order has a single sum row, the occurrence count. Lower orders have the six `NgramCounts` fields, which
    include only repeated continuations, followed by the occurrences those account for. Each remaining occurrence is a
    distinct continuation, so singleton n-grams, the vast majority, never need to send an update to their context.
    """

    order: int
    cells: np.ndarray

    @classmethod
    def in_run(cls, tokens: np.ndarray, order: int) -> NgramBatch:
        """Extract the n-gram ending at each non-`BEGIN` token of a `build_token_sequence` result, with count 1."""
        starts = np.flatnonzero(tokens != BEGIN) - (order - 1)
        cells = np.ones((order + 1, len(starts)), np.uint64)
        for position in range(order):
            tokens[position:].take(starts, out=cells[position], mode="clip")
        return cls(order, cells)

    @property
    def tokens(self) -> np.ndarray:
        return self.cells[: self.order]

    def counts(self) -> NgramCounts:
        """Return the count statistics. The n-grams must be distinct and fully aggregated."""
        sums = self.cells[self.order :]
        if len(sums) == 1:
            return NgramCounts(*sums, *sums, *[np.zeros_like(sums[0])] * 4)
        partial = NgramCounts(*sums[:-1])
        n_accounted = sums[-1]
        n_singletons = (partial.occurrences - n_accounted) * (self.tokens[-1] != END)
        return partial._replace(
            after=partial.after + n_singletons,
            after_once=partial.after_once + n_singletons,
        )

    @property
    def is_padded(self) -> np.ndarray:
        return (self.tokens[1:2] == BEGIN).any(axis=0)

    def added_up(self, sort_idx: np.ndarray) -> NgramBatch:
        """Reorder the n-grams by `sort_idx` and merge adjacent duplicates, summing their counts."""
        sorted_tokens = self.tokens.take(sort_idx, axis=1, mode="clip")
        is_duplicate = np.zeros(len(sort_idx), bool)
        is_duplicate[1:] = (sorted_tokens[:, 1:] == sorted_tokens[:, :-1]).all(axis=0)
        first_idx = np.flatnonzero(~is_duplicate)
        dup_idx = np.flatnonzero(is_duplicate)
        cells = np.zeros((len(self.cells), len(first_idx)), np.uint64)
        sorted_tokens.take(first_idx, axis=1, out=cells[: self.order], mode="clip")
        group_idx = dup_idx - np.arange(1, len(dup_idx) + 1)
        first_idx = sort_idx[first_idx]
        dup_idx = sort_idx[dup_idx]
        for sums, counts in zip(cells[self.order :], self.cells[self.order :]):
            if max_count := counts.max(initial=0):
                # Counts are accessed randomly, so downcast them to the smallest dtype to keep them in the CPU cache.
                downcast_counts = counts.astype(np.min_scalar_type(max_count))
                sums[:] = downcast_counts.take(first_idx)
                np.add.at(
                    sums, group_idx, downcast_counts.take(dup_idx).astype(np.uint64)
                )
        return NgramBatch(self.order, cells)

    def shortened(self) -> Iterator[NgramBatch]:
        """Yield next-lower-order counts for the suffixes, then the prefixes, of distinct, fully aggregated n-grams."""
        adjusted, occurrences, *_ = self.counts()
        is_padded = self.is_padded
        yield self._part(
            adjusted > 0,
            self.tokens[1:],
            np.where(is_padded, occurrences, 1),
            occurrences,
            *[0] * 5,
        )

        # `BEGIN` has no occurrences of its own, so all its continuations update it and account for zero occurrences.
        follows_begin = self.tokens[-2] == BEGIN
        updates_context = (follows_begin | (occurrences > 1)) & ~is_padded
        continuation_stats = (adjusted, adjusted == 1, adjusted == 2, adjusted > 2)
        yield self._part(
            updates_context,
            self.tokens[:-1],
            0,
            0,
            *continuation_stats,
            occurrences * ~follows_begin,
        )

    @classmethod
    def _part(
        cls, mask: np.ndarray, tokens: np.ndarray, *sums: np.ndarray | int
    ) -> NgramBatch:
        selected_idx = np.flatnonzero(mask)
        cells = np.zeros((len(tokens) + len(sums), len(selected_idx)), np.uint64)
        for row, values in zip(cells, (*tokens, *sums)):
            if np.ndim(values):
                row[:] = values[selected_idx]
        return cls(len(tokens), cells)
