"""Token counting and truncation to a token budget, based on a table of per-prefix token counts.

Only `prefix_table` needs the tokenizer. Its output takes one byte per character and can be stored alongside
the text, then reused for any budget. Truncating at a token offset would not be exact, because the truncated
text may tokenize differently.
"""

from __future__ import annotations

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.llm.frames import pack_rows, unpack_rows
from fluxloom.llm.prefix_counter import PrefixCounter, validate_tokenizer
from fluxloom.llm.texts import elementwise_udf, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20

_TEXTS_PER_BATCH = 512


def prefix_table(text: Column, tokenizer: str | None = None) -> Column:
    """Return the token count of every prefix of the text, packed into bytes. Null is treated as empty.

    `tokenizer` is the path to a byte-level BPE definition for the `tokenizers` library and defaults to
    `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. The definition is broadcast to the workers.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every task")
    definition = path.read_text(encoding="utf-8")
    validate_tokenizer(json.loads(definition))
    broadcast_state = SparkSession.active().sparkContext.broadcast(
        {"definition": definition}
    )

    def build_prefix_tables(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so cache the counter and its memoized count deltas there.
        if "counter" not in broadcast_state.value:
            broadcast_state.value["counter"] = PrefixCounter(
                broadcast_state.value["definition"]
            )
        batches = batched(
            (text.as_py().decode(errors="replace") for text in texts), _TEXTS_PER_BATCH
        )
        return pa.array(
            chain.from_iterable(map(broadcast_state.value["counter"].steps, batches)),
            pa.binary(),
        )

    return F.arrow_udf(build_prefix_tables, "binary")(utf8_bytes(text))


def _unpack_prefix_table(table: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(b"\0" + table, np.int8), dtype=np.int32)


def prefix_counts(table: Column) -> Column:
    """Unpack a `prefix_table` into an array whose element n is the token count of the first n characters."""
    return elementwise_udf(_unpack_prefix_table, "array<int>")(table)


def longest_prefix_within_budget(table: Column, budget: int) -> Column:
    """Return `n_tokens` for the full text, and `fit_chars` and `fit_tokens` for its longest prefix within the budget,
    from a `prefix_table`. Counts are not monotonic, so that prefix may extend past where the budget is first reached.
    """
    if budget < 0:
        raise ValueError("a token budget cannot be negative")

    def find_longest_prefix(deltas: bytes) -> tuple[int, int, int]:
        counts = _unpack_prefix_table(deltas)
        prefix_length = np.flatnonzero(counts <= budget)[-1]
        return counts[-1], prefix_length, counts[prefix_length]

    return elementwise_udf(
        find_longest_prefix, "n_tokens long, fit_chars long, fit_tokens long"
    )(table)


def count_tokens(
    docs: DataFrame, limit: int = 1024, tokenizer: str | None = None
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` for each row's `text`, and `fit_chars` and `fit_tokens` for its
    longest prefix within the limit.

    Null text is treated as empty, and `limit` is inclusive. Rows are processed independently, including duplicates.
    Other columns are preserved unless they share a name with a result column. Empty input produces empty output.
    """
    text = F.col("text")
    n_bytes = F.length(utf8_bytes(text)).cast("long")
    prefix = longest_prefix_within_budget(prefix_table(text, tokenizer), limit)
    counted = pack_rows(docs, n_bytes=n_bytes, answer=prefix).select("*", "answer.*")
    counted = counted.withColumn("over_limit", F.col("n_tokens") > limit)
    return unpack_rows(
        counted, "n_bytes", "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def truncate_to_tokens(
    docs: DataFrame, limit: int, tokenizer: str | None = None
) -> DataFrame:
    """Truncate each `text` to its longest prefix that encodes to at most `limit` tokens. Nulls are preserved."""
    prefix = longest_prefix_within_budget(prefix_table(F.col("text"), tokenizer), limit)
    return docs.withColumn("text", F.left("text", prefix["fit_chars"].cast("int")))
