"""Word-level column expressions and helpers for running Python functions on Arrow batches.

A word is a sequence of characters other than ASCII whitespace, consistent with `bytes.split`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"

_ROWS_PER_BATCH = 512
_BYTES_PER_BATCH = 16 * 2**20


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate `text` after `count` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(F.split(text, r"(?<=\S)(?=\s)"), 1, count.cast("int")), ""
    )


def utf8_bytes(text: Column) -> Column:
    """Encode `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last item, is less than `limit`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return starmap(
        slice,
        pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
        ),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def elementwise_udf(
    func: Callable[[Any], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each value, converting one value at a time to a Python object."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return F.arrow_udf(process_batch, result_type)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows, flushing at `_ROWS_PER_BATCH` rows or `_BYTES_PER_BATCH` of binary data, whichever comes first."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(batch) == _ROWS_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` as tuples and emit the results in small Arrow batches."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for output_rows in _batch_rows(func(rows)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's values and flatten the tuples it yields into output rows."""
    return map_rows(df, lambda rows: chain.from_iterable(starmap(func, rows)), schema)
