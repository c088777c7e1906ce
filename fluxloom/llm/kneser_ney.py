"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained in Spark on a full corpus.

The highest-order n-grams are counted from the texts, and each lower order is derived from the distinct n-grams of the
order above: one shuffle per order, with no pruning. Each order is stored in bounded-size shards, each a sorted hash
array. Shards store counts rather than probabilities, which avoids joins between orders; `lm_scoring` interpolates.

    <folder>/model.json
    <folder>/<name>/<name>-order=<n>/shard=<number>/part-*

Within a shard, n-grams are identified by about 50 hash bits, so roughly one lookup in a billion hits a collision.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.llm.frames import top_n_count_threshold
from fluxloom.llm.ngram_shards import Shard
from fluxloom.llm.ngram_shuffle import MAX_CODES, Batches, NgramShuffler
from fluxloom.llm.ngrams import (
    END,
    NgramCounts,
    NgramBatch,
    tokenize_and_hash,
    hash_columns,
    build_token_sequence,
)
from fluxloom.llm.texts import slice_by_size, utf8_bytes
from fluxloom.session import checkpoint, new_scratch_path
from fluxloom.sources.folders import exists, read_json, write_json

ORDER = 3
MAX_ORDER = 9
SHARD_TOKENS = 1_000_000

# Discounts for counts of 1, 2 and 3+, used when an order's counts are too sparse or irregular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Bytes of text a task processes at a time when extracting n-grams, counting words and hashing those words.
CHUNK_BYTES = 6 * 2**20
_WORD_CHUNK_BYTES = 32 * 2**20
_HASHED_BYTES = 2**19

# Each shard's partial `OrderStats` are written alongside the shards, under this sentinel order.
_STATS_ORDER = 0


@dataclass(frozen=True)
class OrderStats:
    """Totals over the n-grams of one order; `n1` to `n4` count those with that adjusted count."""

    n_grams: int = 0
    adjusted: int = 0
    occurrences: int = 0
    n1: int = 0
    n2: int = 0
    n3: int = 0
    n4: int = 0

    @property
    def discounts(self) -> tuple[float, float, float]:
        """The discounts for adjusted counts of 1, 2 and 3+."""
        n = (None, self.n1, self.n2, self.n3, self.n4)
        if 0 in n:
            return FALLBACK_DISCOUNTS
        estimates = tuple(
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _order_column(name: str) -> str:
    return f"{name}-order"


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the shard location and an `OrderStats` for each order, starting at 1."""

    folder: str
    name: str
    n_shards: int
    tallies: tuple[OrderStats, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that `fit_language_model` wrote to `folder`."""
        metadata = read_json(spark, f"{folder}/model.json")
        return cls(
            folder,
            metadata["name"],
            metadata["n_shards"],
            tuple(OrderStats(**stats) for stats in metadata["tallies"]),
        )

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def path_of(self, order: int) -> str:
        """Return an order's shard folder. Its basename is unique because Spark identifies added folders by basename."""
        return f"{self.path}/{_order_column(self.name)}={order}"

    @property
    def order(self) -> int:
        return len(self.tallies)

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including each text's end token."""
        return self.tallies[0].occurrences

    @property
    def n_distinct(self) -> int:
        return self.tallies[0].n_grams


def chunk_batches(batches: Batches, n_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of about `n_bytes` of `text`. Individual texts are never split."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), n_bytes
            )
        )


def _count_repeated_words(batches: Batches) -> Batches:
    """Count the words that occur more than once in each chunk. All other tokens are counted under `END`."""
    for chunk in chunk_batches(batches, _WORD_CHUNK_BYTES):
        words = np.concatenate(
            [
                tokenize_and_hash(subchunk["text"])[0]
                for subchunk in chunk_batches([chunk], _HASHED_BYTES)
            ]
        )
        hashes, counts = np.unique(words, return_counts=True)
        hashes = hashes[counts > 1]
        counts = counts[counts > 1]
        n_other_tokens = len(words) + len(chunk) - counts.sum()
        yield pa.record_batch(
            {
                "word": np.append(hashes, END).view(np.int64),
                "n": np.append(counts, n_other_tokens),
            }
        )


def _plan_shuffle(texts: DataFrame, shard_tokens: int) -> NgramShuffler:
    """Scan the texts once to choose the shard count and up to `MAX_CODES` frequent words to dictionary-encode."""
    sc = texts.sparkSession.sparkContext
    chunk_counts = texts.mapInArrow(_count_repeated_words, "word long, n long")
    word_counts = checkpoint(chunk_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens = word_counts.agg(F.sum("n")).first()[0] or 0
    frequent_words = word_counts.filter(
        F.col("n") >= top_n_count_threshold(word_counts, "n", MAX_CODES)
    ).toArrow()
    codebook = {
        "frequent": frequent_words.sort_by([("n", "descending")])["word"]
        .to_numpy()
        .view(np.uint64)
    }
    return NgramShuffler(
        sc.broadcast(codebook),
        max(ceil(n_tokens / shard_tokens), sc.defaultParallelism),
    )


def _extract_highest_order_ngrams(order: int, batches: Batches) -> Iterator[NgramBatch]:
    return (
        NgramBatch.in_run(build_token_sequence(chunk["text"], order), order)
        for chunk in chunk_batches(batches)
    )


def _derive_lower_order_ngrams(
    shuffler: NgramShuffler, batches: Batches
) -> Iterator[NgramBatch]:
    return (
        lower_ngrams
        for ngrams in shuffler.received(batches)
        for lower_ngrams in ngrams.shortened()
    )


def _serialize_shard(shuffler: NgramShuffler, batches: Batches) -> Batches:
    """Serialize a task's shard and its partial `OrderStats`."""
    for ngrams in shuffler.received(batches):
        keys, is_unpadded = hash_columns(ngrams.tokens), ~ngrams.is_padded
        count_matrix = np.array([row[is_unpadded] for row in ngrams.counts()])
        counts = NgramCounts(*count_matrix)
        low_count_masks = (counts.adjusted == count for count in (1, 2, 3, 4))
        stat_arrays = (
            counts.adjusted > 0,
            counts.adjusted,
            counts.occurrences,
            *low_count_masks,
        )
        stats = {"of_order": ngrams.order} | asdict(
            OrderStats(*(int(values.sum()) for values in stat_arrays))
        )
        if ngrams.order > 1:
            # Scoring only needs unigram occurrences; zeroing the rest reduces the shard's distinct records.
            counts.occurrences[:] = 0
        contents = [
            Shard.of(keys[is_unpadded], count_matrix).to_bytes(),
            json.dumps(stats).encode(),
        ]
        shard = int(keys[0] % shuffler.n_shards)
        yield pa.record_batch(
            {
                "order": [ngrams.order, _STATS_ORDER],
                "shard": [shard, shard],
                "content": contents,
            }
        )


def _read_order_stats(spark: SparkSession, path: str, order: int) -> list[dict]:
    field_names, stats_by_order = [field.name for field in fields(OrderStats)], {}
    if exists(spark, path):
        shard_stats = spark.read.json(
            path, ", ".join(f"{name} long" for name in ("of_order", *field_names))
        )
        stats_by_order = {
            n: OrderStats(*sums)
            for n, *sums in shard_stats.groupBy("of_order").sum(*field_names).collect()
        }
    return [asdict(stats_by_order.get(n, OrderStats())) for n in range(1, order + 1)]


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count all n-grams up to `order` in the full `text` of every row, and write the model to a shared folder.

    One shard is created per `shard_tokens` tokens, which bounds task memory and does not affect scores. A null or
    empty text counts as a single end token. Duplicate rows are each counted, and a very long text needs memory
    proportional to its length. Other columns are ignored, and empty input produces a model with an empty vocabulary.
    Until the new model is complete, loading the folder returns the previous model, if any.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    spark = docs.sparkSession
    name = f"shards-{uuid.uuid4().hex}"
    folder = folder or new_scratch_path(spark, "language-model")
    texts = docs.select(utf8_bytes(F.col("text")).alias("text"))
    shuffler = _plan_shuffle(texts, shard_tokens)
    ngram_dfs = [
        shuffler.to_shards(texts, partial(_extract_highest_order_ngrams, order))
    ]
    while len(ngram_dfs) < order:
        ngram_dfs.append(
            shuffler.to_shards(
                ngram_dfs[-1], partial(_derive_lower_order_ngrams, shuffler)
            )
        )

    # A single query reuses each order's shuffle for both its files and the next lower order. The text writer stores
    # bytes unchanged and commits them safely on any file system.
    shard_dfs = (
        df.mapInArrow(
            partial(_serialize_shard, shuffler),
            "order long, shard long, content binary",
        )
        for df in ngram_dfs
    )
    output_df = reduce(DataFrame.union, shard_dfs).withColumn(
        "content", F.col("content").cast("string")
    )
    path = f"{folder}/{name}"
    order_col = _order_column(name)
    output_df.withColumnRenamed("order", order_col).write.partitionBy(
        order_col, "shard"
    ).text(path, compression="none")
    order_stats = _read_order_stats(spark, f"{path}/{order_col}={_STATS_ORDER}", order)
    write_json(
        spark,
        f"{folder}/model.json",
        {"name": name, "n_shards": shuffler.n_shards, "tallies": order_stats},
    )
    return LanguageModel.load(spark, folder)
