"""Shuffle n-gram counts to their shards using a compact encoding of a few bytes per n-gram.

N-grams are hash-partitioned on their full key, so frequent words and contexts cause no skew, and duplicates are
pre-aggregated before the shuffle. The data for each target task is sent as a compressed block in which frequent words
are dictionary-encoded as short codes instead of hashes. The encoding only saves space and does not affect the counts.

Blocks must be large to compress well, so each task sends to at most `FAN_OUT` tasks. With more shards than that, the
shuffle runs in multiple stages. Each stage is balanced across its tasks, which forward n-grams in bounded batches.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from fluxloom.llm.ngrams import NgramBatch, hash_columns

CODE_BITS = 20
MAX_CODES = 2**CODE_BITS - 1
# Up to roughly this many tasks, the overhead of smaller blocks costs fewer bytes than an extra shuffle stage.
FAN_OUT = 4096
RELAYED_NGRAMS = 2**20

_CODE_BYTES = 3
# Bits left for the n-gram key in a 64-bit sort key, after the task and the word code.
_KEY_BITS = 64 - (FAN_OUT - 1).bit_length() - CODE_BITS
_SLOTS_PER_CODE = 4
_LARGE_COUNT = 255
_HEADER = "<BBI"
# Blocks with at least this many n-grams compress better when each byte plane is entropy-coded separately.
_LARGE_BLOCK = 1000

Batches = Iterator[pa.RecordBatch]
NgramSource = Callable[[Batches], Iterator[NgramBatch]]


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute `keys.argsort()` twice as fast: sort with indices packed into the low bits, then re-sort by full key."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    approx_order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return approx_order.take(
        keys.take(approx_order, mode="clip").argsort(kind="stable")
    )


def _strides(n_shards: int) -> list[int]:
    """Return the width of the task range containing an n-gram's shard after each stage. All stages share a fan-out."""
    n_stages = next(n for n in count(1) if FAN_OUT**n >= n_shards)
    fan_out = next(n for n in count(1) if n**n_stages >= n_shards)
    return [fan_out**stages_left for stages_left in reversed(range(n_stages))]


@dataclass(frozen=True, eq=False)
class Codebook:
    """Dictionary encoding of up to `MAX_CODES` word hashes, most frequent first from code 1. Other words get code 0."""

    frequent: np.ndarray

    @cached_property
    def _words(self) -> np.ndarray:
        return np.append(np.uint64(0), self.frequent)

    @cached_property
    def _slots(self) -> np.ndarray:
        """Lookup table from a hash's low bits to its code. On a collision, the most frequent word gets the slot."""
        slots = np.zeros(
            2 ** (_SLOTS_PER_CODE * len(self.frequent)).bit_length(), np.uint32
        )
        slots[self.frequent[::-1] & len(slots) - 1] = np.arange(
            len(self.frequent), 0, -1
        )
        return slots

    def codes(self, words: np.ndarray) -> np.ndarray:
        codes = self._slots.take(words.view(np.int64) & len(self._slots) - 1)
        return codes * (self._words.take(codes) == words)

    def pack(self, ngrams: NgramBatch, offsets: np.ndarray) -> Iterator[bytes]:
        """Yield a compressed block for each slice of n-grams. Each slice must be sorted by its first-word codes.

        A block stores the codes as byte planes, delta-encoded for the first word, then one byte per count, and
        finally the full 64-bit values of words that have no code and of large counts.
        """
        codes = self.codes(ngrams.tokens)
        counts = ngrams.cells[ngrams.order :]
        is_literal = np.vstack([codes == 0, counts >= _LARGE_COUNT])
        base_codes = codes[0, offsets[:-1]]
        codes[0, 1:] = np.diff(codes[0])
        codes[0, offsets[:-1]] = base_codes
        code_bytes = (
            (codes >> 8 * byte).astype(np.uint8) for byte in range(_CODE_BYTES)
        )
        planes = np.vstack(
            [
                *code_bytes,
                *(np.minimum(row, _LARGE_COUNT).astype(np.uint8) for row in counts),
            ]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        for start, end in pairwise(offsets):
            encoded = planes[:, start:end]
            literals = (
                ngrams.cells[:, start:end].T[is_literal[:, start:end].T].tobytes()
            )
            stream = compressor.compressobj(encoded.size + len(literals))
            block = [struct.pack(_HEADER, ngrams.order, len(planes), end - start)]
            for chunk in encoded if end - start >= _LARGE_BLOCK else [encoded]:
                block += [
                    stream.compress(chunk.tobytes()),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
            yield b"".join([*block, stream.compress(literals), stream.flush()])

    def unpack(self, blocks: list[bytes]) -> NgramBatch:
        """Decode blocks of the same n-gram order into a single batch."""
        decompressor = zstandard.ZstdDecompressor()
        planes = []
        literals = []
        for block in blocks:
            order, n_planes, n_ngrams = struct.unpack_from(_HEADER, block)
            payload = decompressor.decompress(block[struct.calcsize(_HEADER) :])
            planes.append(
                np.frombuffer(payload, np.uint8, n_planes * n_ngrams).reshape(
                    n_planes, n_ngrams
                )
            )
            literals.append(payload[n_planes * n_ngrams :])
        sizes = [encoded.shape[1] for encoded in planes]
        *code_bytes, counts = np.split(
            np.hstack(planes), order * np.arange(1, _CODE_BYTES + 1)
        )
        codes = sum(
            plane.astype(np.uint32) << 8 * byte for byte, plane in enumerate(code_bytes)
        )
        prefix_sums = codes[0].cumsum(dtype=np.int64)
        codes[0] = prefix_sums - np.repeat(
            np.append(0, prefix_sums[np.cumsum(sizes)[:-1] - 1]), sizes
        )
        cells = np.vstack([self._words.take(codes), counts])
        cells.T[np.vstack([codes == 0, counts == _LARGE_COUNT]).T] = np.frombuffer(
            b"".join(literals), np.uint64
        )
        return NgramBatch(order, cells)


@dataclass(frozen=True, eq=False)
class NgramShuffler:
    """Shuffles n-grams into `n_shards` partitions using a broadcast `Codebook`."""

    shared: Broadcast
    """The codebook's `frequent` words, broadcast as plain data so that workers can load them without this package."""
    n_shards: int

    @property
    def codebook(self) -> Codebook:
        """The codebook, built once per worker and cached in the broadcast value, which persists across tasks."""
        return self.shared.value.setdefault(
            "codebook", Codebook(self.shared.value["frequent"])
        )

    def to_shards(self, df: DataFrame, source: NgramSource) -> DataFrame:
        """Shuffle the n-grams that `source` extracts from each partition. Partition i of the result is shard i."""
        for stride in _strides(self.n_shards):
            blocks_df = df.mapInArrow(
                partial(self._send, source, stride), "task int, block binary"
            )
            df = blocks_df.repartitionById(
                ceil(self.n_shards / stride) * stride, "task"
            )
            source = self._relayed
        return df

    def received(self, batches: Batches) -> Iterator[NgramBatch]:
        """Yield the n-grams shuffled to this task, if any, aggregated and sorted by key."""
        if blocks := [
            block for batch in batches for block in batch["block"].to_pylist()
        ]:
            ngrams = self.codebook.unpack(blocks)
            ngrams = ngrams.added_up(_fast_argsort(hash_columns(ngrams.tokens)))
            yield ngrams

    def _relayed(self, batches: Batches) -> Iterator[NgramBatch]:
        """Yield the n-grams this task forwards in batches of about `RELAYED_NGRAMS`, regardless of input size."""
        blocks, n_ngrams = [], 0
        for block in (value.as_py() for batch in batches for value in batch["block"]):
            blocks.append(block)
            n_ngrams += struct.unpack_from(_HEADER, block)[-1]
            if n_ngrams >= RELAYED_NGRAMS:
                yield self.codebook.unpack(blocks)
                blocks, n_ngrams = [], 0
        if blocks:
            yield self.codebook.unpack(blocks)

    def _send(self, source: NgramSource, stride: int, batches: Batches) -> Batches:
        """Route each n-gram to the range of `stride` tasks containing its shard, round-robin within the range."""
        codebook = self.codebook
        for batch_index, ngrams in enumerate(
            source(batches), TaskContext.get().partitionId()
        ):
            keys = hash_columns(ngrams.tokens)
            task_offset = batch_index % stride
            # A single sort by task, first word and key also makes duplicate n-grams adjacent.
            sort_prefix = (
                keys % self.n_shards // stride % FAN_OUT << CODE_BITS
                | codebook.codes(ngrams.tokens[0])
            )
            ngrams = ngrams.added_up(
                _fast_argsort(sort_prefix << _KEY_BITS | keys >> 64 - _KEY_BITS)
            )
            task_ids = (
                hash_columns(ngrams.tokens) % self.n_shards // stride * stride
                + task_offset
            ).astype(np.int32)
            block_starts = np.flatnonzero(np.diff(task_ids, prepend=-1))
            blocks = pa.array(
                codebook.pack(ngrams, np.append(block_starts, len(task_ids))),
                pa.binary(),
            )
            yield pa.record_batch({"task": task_ids[block_starts], "block": blocks})
