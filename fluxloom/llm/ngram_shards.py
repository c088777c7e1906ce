"""An n-gram model shard, stored as a sorted hash array and searched in place in a memory-mapped file.

A shard is an array of unsigned 64-bit integers: the record count, the records, and one entry per n-gram in sorted
order. A record is one of the few distinct `NgramCounts` in the shard. An entry is the n-gram's key with its low bits
replaced by the index of its record.
"""

from __future__ import annotations

import mmap
import os
from typing import NamedTuple

import numpy as np

from fluxloom.llm.ngrams import NgramCounts, hash_columns

N_COUNTS = len(NgramCounts._fields)

_INTERPOLATION_STEPS = 3
_BINARY_SEARCH_STEPS = (8, 4, 2, 1)


def lower_bounds(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Like `np.searchsorted`, by interpolation search: on uniform entries, a few memory reads per key instead of 20."""
    density = len(entries) / 2**64
    estimate = (keys * density).astype(np.intp)
    for _ in range(_INTERPOLATION_STEPS):
        estimate += (
            (keys - entries.take(estimate, mode="clip")).view(np.int64) * density
        ).astype(np.intp)
    low = estimate - _BINARY_SEARCH_STEPS[0]
    for step in _BINARY_SEARCH_STEPS:
        low += step * (entries.take(low + step, mode="clip") < keys)
    needs_fallback = (entries.take(low, mode="clip") >= keys) | (
        entries.take(low + 1, mode="clip") < keys
    )
    low[needs_fallback] = np.searchsorted(entries, keys[needs_fallback]) - 1
    return low + 1


class Shard(NamedTuple):
    """A table of deduplicated count `records`, whose first row is all zeros, and the sorted `entries`."""

    records: np.ndarray = np.zeros((1, N_COUNTS), np.uint64)
    entries: np.ndarray = np.zeros(0, np.uint64)

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Shard:
        """Build a shard from distinct, sorted keys and a matrix with one column of counts per key."""
        record_hashes = hash_columns(counts)
        unique_hashes = np.unique(record_hashes)
        record_idx = np.searchsorted(unique_hashes, record_hashes) + 1
        representative_idx = np.zeros(len(unique_hashes) + 1, np.intp)
        representative_idx[record_idx] = np.arange(len(keys))
        shard = cls(np.vstack([cls().records, counts[:, representative_idx[1:]].T]))
        return shard._replace(
            entries=keys & ~shard.record_mask | record_idx.astype(np.uint64)
        )

    @classmethod
    def parse(cls, content: bytes | mmap.mmap) -> Shard:
        """Return a zero-copy view of a serialized shard, ignoring the file's trailing newline."""
        values = np.frombuffer(content, "<u8", len(content) // 8)
        records_end = 1 + int(values[0]) * N_COUNTS
        return cls(values[1:records_end].reshape(-1, N_COUNTS), values[records_end:])

    @classmethod
    def mapped(cls, folder: str) -> Shard:
        """Memory-map the shard in a local or mounted folder while it is in use. Return an empty shard if there is none."""
        for name in os.listdir(folder) if os.path.isdir(folder) else ():
            if name.startswith("part-"):
                with open(f"{folder}/{name}", "rb", buffering=0) as file:
                    return cls.parse(
                        mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
                    )
        return cls()

    @property
    def record_mask(self) -> np.uint64:
        return np.uint64(2 ** (len(self.records) - 1).bit_length() - 1)

    def to_bytes(self) -> bytes:
        n_records = np.array([len(self.records)], np.uint64)
        return np.concatenate(
            [n_records, self.records.ravel(), self.entries], dtype="<u8"
        ).tobytes()

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's entry, or 0 if the key is missing."""
        if not len(self.entries):
            return np.zeros_like(keys)
        candidates = self.entries.take(
            lower_bounds(self.entries, keys & ~self.record_mask), mode="clip"
        )
        return candidates * (candidates ^ keys <= self.record_mask)

    def record_numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index in `records`."""
        return (self._find(keys) & self.record_mask).view(np.int64)


class ShardLookupResult(Shard):
    """The result of looking up keys in a shard. Keys are omitted: entries are just record indices, in key order."""

    @classmethod
    def from_shard(cls, shard: Shard, keys: np.ndarray) -> ShardLookupResult:
        """Look up distinct, sorted keys in `shard`."""
        record_idx = shard.record_numbers(keys)
        is_used = np.bincount(record_idx, minlength=len(shard.records)) > 0
        return cls(
            shard.records[is_used], (is_used.cumsum() - 1).astype(np.uint64)[record_idx]
        )

    def record_numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index in `records`. Expects the original set of keys, in any order, duplicates allowed."""
        return self.entries[np.unique(keys, return_inverse=True)[1]].view(np.int64)
