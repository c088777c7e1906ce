"""Score texts with a Kneser-Ney `LanguageModel` whose shards are memory-mapped on the workers.

A token's probability is (discounted n-gram count + the context's discount mass * lower-order probability) divided by
the context's total count. Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown
token.

Workers memory-map a model in place if its folder is mounted, and otherwise map a copy that Spark distributes to each
executor. A model can be too large for one machine, so only the lower orders that fit within a size limit are mapped.
For the higher orders, lookup keys are routed to the shards, except those that the mapped orders already rule out.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxloom.llm.kneser_ney import LanguageModel, chunk_batches
from fluxloom.llm.ngram_shards import ShardLookupResult, Shard
from fluxloom.llm.ngram_shuffle import Batches
from fluxloom.llm.ngrams import BEGIN, END, NgramCounts, extended, build_token_sequence
from fluxloom.llm.texts import flat_map, map_rows, utf8_bytes
from fluxloom.session import checkpoint
from fluxloom.sources.folders import (
    absolute_path,
    exists,
    is_mounted,
    qualified_path,
    get_size_bytes,
)

MAX_MAPPED_BYTES = 16 * 2**30

# Bytes of text scored each time a shard is mapped, to amortize the cost of faulting in all its pages.
_MAPPED_CHUNK_BYTES = 18 * 2**20

# Additive smoothing constant for the unigram baseline.
UNIGRAM_PRIOR = 0.5

_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"
_ROUTED_SCHEMA = "order int, shard int, chunk long, content binary"

ShardOpener = Callable[[int, int], Shard]
# Maps each order that workers can read as local files to a function that resolves its folder on the worker.
LocalFolders = dict[int, Callable[[], str]]


def _group_keys_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Return the indices that sort keys by shard, and a (shard number, keys) pair for each shard with any keys."""
    shards = (keys % n_shards).astype(np.min_scalar_type(n_shards))
    sort_idx = shards.argsort(kind="stable")
    ends = np.bincount(shards).cumsum()
    return sort_idx, [
        (number, group)
        for number, group in enumerate(np.split(keys.take(sort_idx), ends))
        if len(group)
    ]


def _look_up(
    keys: np.ndarray, n_shards: int, open_shard: Callable[[int], Shard]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of records, whose first row is all zeros, and each key's row index in it."""
    sort_idx, keys_by_shard = _group_keys_by_shard(keys, n_shards)
    rows = [np.zeros(0, np.int32)]
    records = [Shard().records]
    n_records = 1
    for number, shard_keys in keys_by_shard:
        shard = open_shard(number)
        record_idx = shard.record_numbers(shard_keys)
        is_used = np.bincount(record_idx, minlength=len(shard.records)) > 0
        rows.append((n_records - 1 + is_used.cumsum(dtype=np.int32)).take(record_idx))
        records.append(shard.records[is_used])
        n_records += len(records[-1])
    row_idx = np.empty(len(keys), np.int32)
    row_idx[sort_idx] = np.concatenate(rows)
    return np.vstack(records), row_idx


class _NgramLookups:
    """Looks up the n-grams ending at each token of a `build_token_sequence` result, one order at a time.

    The model is not pruned, so it contains an n-gram only if it also contains its (n-1)-gram prefix and suffix.
    Lookups are skipped for n-grams that the first `n_mapped` orders rule out this way.
    """

    def __init__(self, model: LanguageModel, tokens: np.ndarray, n_mapped: int) -> None:
        self.n_shards = model.n_shards
        self.tokens = tokens
        self.n_mapped = n_mapped
        self.order = 0
        self.keys = np.zeros_like(tokens)
        self.is_possible = np.ones(len(tokens), bool)

    def next_keys(self) -> np.ndarray:
        """Advance to the next order and return the keys of the remaining candidate n-grams."""
        self.order, self.keys = self.order + 1, extended(
            np.roll(self.keys, 1), self.tokens
        )
        self.is_possible &= np.roll(self.is_possible, 1)
        return self.keys[self.is_possible]

    def next_counts(self, open_shard: ShardOpener) -> tuple[NgramCounts, np.ndarray]:
        """Advance to the next order. Return a table of counts and the index of the n-gram ending at each token."""
        keys = self.next_keys()
        key_idx = slice(None)
        record_idx = np.zeros(len(self.tokens), np.int32)
        if self.order == 1:
            # Only unigrams repeat often enough to be worth deduplicating before the lookup.
            encoded = pc.dictionary_encode(keys)
            keys = encoded.dictionary.to_numpy()
            key_idx = encoded.indices.to_numpy()
        table, row_idx = _look_up(keys, self.n_shards, partial(open_shard, self.order))
        record_idx[self.is_possible] = row_idx[key_idx]
        if self.order <= self.n_mapped:
            self.is_possible = table.any(axis=1).take(record_idx)
        return NgramCounts(*table.T.astype(float)), record_idx


def _score_batch(
    model: LanguageModel,
    n_mapped: int,
    open_shard: ShardOpener,
    doc_ids: pa.Array,
    tokens: np.ndarray,
) -> pa.RecordBatch:
    """Compute the `_SCORES_SCHEMA` columns for each text in a `build_token_sequence` result."""
    is_scored = tokens != BEGIN
    text_starts = np.append(0, np.flatnonzero(tokens == END)[:-1] + 1)

    def sum_per_text(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(values * is_scored, text_starts)

    # Unigrams have an empty context, so every token counts as a continuation of it.
    unigrams = model.tallies[0]
    scores = {"doc_id": doc_ids, "n_tokens": sum_per_text(1)}
    continuations = (
        unigrams.adjusted,
        unigrams.n1,
        unigrams.n2,
        unigrams.n_grams - unigrams.n1 - unigrams.n2,
    )
    contexts, context_idx, probability = (
        NgramCounts(*np.array([[0, 0, *continuations]], float).T),
        0,
        1 / (model.n_distinct + 1),
    )
    lookups = _NgramLookups(model, tokens, n_mapped)
    for stats in model.tallies:
        counts, record_idx = lookups.next_counts(open_shard)
        if "n_known" not in scores:
            unigram_probs = (counts.occurrences + UNIGRAM_PRIOR) / (
                model.n_tokens + UNIGRAM_PRIOR * (model.n_distinct + 1)
            )
            scores["n_known"] = sum_per_text((counts.occurrences > 0)[record_idx])
            scores["unigram_score"] = sum_per_text(np.log10(unigram_probs)[record_idx])
        d1, d2, d3_plus = stats.discounts
        discounted_counts = counts.adjusted - np.choose(
            counts.adjusted.clip(max=3).astype(int), (0, d1, d2, d3_plus)
        )
        discount_mass = (
            d1 * contexts.after_once
            + d2 * contexts.after_twice
            + d3_plus * contexts.after_more
        )
        # Back off entirely to the lower order when a context has no observed continuations.
        discount_mass, total = (
            np.where(contexts.after > 0, values, 1)
            for values in (discount_mass, contexts.after)
        )
        probability = probability * discount_mass[context_idx]
        probability += discounted_counts[record_idx]
        probability /= total[context_idx]
        contexts, context_idx = counts, np.roll(record_idx, 1)
    return pa.record_batch(scores | {"score": sum_per_text(np.log10(probability))})


def _make_local_folder_resolver(spark: SparkSession, path: str) -> Callable[[], str]:
    """Return a function that resolves a shared shard folder to a path the worker can memory-map."""
    if is_mounted(spark, path):
        return partial(str, absolute_path(spark, path))
    spark.sparkContext.addFile(qualified_path(spark, path), recursive=True)
    return partial(SparkFiles.get, posixpath.basename(path))


def _mmap_shard(folders: LocalFolders, order: int, number: int) -> Shard:
    return (
        Shard.mapped(f"{folders[order]()}/shard={number}")
        if order in folders
        else Shard()
    )


def _score_mapped(
    texts: DataFrame, model: LanguageModel, folders: LocalFolders, schema: str
) -> DataFrame:
    open_mapped_shard = partial(_mmap_shard, folders)

    def score_partition(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, _MAPPED_CHUNK_BYTES):
            yield _score_batch(
                model,
                model.order,
                open_mapped_shard,
                chunk["doc_id"],
                build_token_sequence(chunk["text"], model.order),
            )

    return texts.mapInArrow(score_partition, schema)


def _compress_chunk(chunk: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(chunk)
    return sink.getvalue().to_pybytes()


def _resolve_shard_lookups(
    mapped: ShardOpener, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Replace each chunk's keys with their lookup result. A shard that cannot be mapped arrives just before its keys."""
    for shard_key, shard_rows in groupby(rows, lambda row: row[:2]):
        shard = mapped(*shard_key)
        for order, number, chunk_id, content in shard_rows:
            if chunk_id is None:
                shard = Shard.parse(content)
            else:
                result = ShardLookupResult.from_shard(
                    shard, np.frombuffer(content, np.uint64)
                )
                yield order, number, chunk_id, zstandard.compress(result.to_bytes(), 1)


def _score_routed(
    texts: DataFrame,
    model: LanguageModel,
    n_mapped: int,
    folders: LocalFolders,
    schema: str,
) -> DataFrame:
    """Score texts by routing lookups to shards. Keys are deduplicated per chunk to avoid skew from frequent n-grams.

    Chunks awaiting responses are stored as compressed text, which is much smaller than their tokens. A mounted shard
    is memory-mapped by the one task that serves its lookups; only remote shards are shuffled.
    """
    routed_orders = range(n_mapped + 1, model.order + 1)
    open_mapped_shard = partial(_mmap_shard, folders)

    def compress_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch({"texts": [_compress_chunk(chunk)]})
            for chunk in chunk_batches(batches)
        )

    def tokenize_chunk(compressed: bytes) -> tuple[pa.Array, np.ndarray]:
        chunk = pa.ipc.open_stream(compressed).read_next_batch()
        return chunk["doc_id"], build_token_sequence(chunk["text"], model.order)

    def build_requests(chunk_id: int, compressed: bytes) -> Iterator[tuple]:
        lookups = _NgramLookups(model, tokenize_chunk(compressed)[1], n_mapped)
        for _ in range(n_mapped):
            lookups.next_counts(open_mapped_shard)
        for order in routed_orders:
            for number, keys in _group_keys_by_shard(
                lookups.next_keys(), model.n_shards
            )[1]:
                yield order, number, chunk_id, np.unique(keys).tobytes()

    def score_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        results_by_shard = {
            (row["order"], row["shard"]): row["content"]
            for row in chunk_responses.to_pylist()
        }

        def open_shard(order: int, number: int) -> Shard:
            if order not in routed_orders:
                return open_mapped_shard(order, number)
            return ShardLookupResult.parse(
                zstandard.decompress(results_by_shard[order, number])
            )

        return pa.table(
            _score_batch(
                model, n_mapped, open_shard, *tokenize_chunk(chunk["texts"][0].as_py())
            )
        )

    def read_shards(order: int) -> DataFrame:
        files = texts.sparkSession.read.load(model.path_of(order), "binaryFile")
        return files.select(
            F.lit(order).alias("order"),
            "shard",
            F.lit(None).cast("long").alias("chunk"),
            "content",
        )

    chunks = checkpoint(
        texts.mapInArrow(compress_batches, "texts binary").withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )
    remote_shards = (
        read_shards(order) for order in routed_orders if order not in folders
    )
    requests = reduce(
        DataFrame.union,
        remote_shards,
        flat_map(chunks.select("chunk", "texts"), build_requests, _ROUTED_SCHEMA),
    )
    sorted_requests = requests.repartition("order", "shard").sortWithinPartitions(
        "order", "shard", F.asc_nulls_first("chunk")
    )
    responses = map_rows(
        sorted_requests,
        partial(_resolve_shard_lookups, open_mapped_shard),
        _ROUTED_SCHEMA,
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, schema)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Score each row of `docs` (doc_id, text), returning `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens),
    `score` (the log10 probability of the full text) and per-token `perplexity`. `unigram_score` is the same log
    probability under a unigram model, as a baseline.

    Models up to `max_mapped_bytes` are scored without a shuffle; the limit does not affect the result. A null or empty
    text counts as a single end token, and a very long text needs memory proportional to its length. Null ids are
    passed through, and every row is scored independently, including duplicates. Other columns are ignored, and empty
    input produces empty output. A model with an empty vocabulary assigns probability 1 to every text.
    """
    texts = docs.select("doc_id", utf8_bytes(F.col("text")).alias("text"))
    spark = docs.sparkSession
    schema = f"doc_id {texts.dtypes[0][1]}, {_SCORES_SCHEMA}"
    paths = {
        order: path
        for order in range(1, model.order + 1)
        if exists(spark, path := model.path_of(order))
    }
    n_mapped = sum(
        size <= max_mapped_bytes
        for size in accumulate(get_size_bytes(spark, path) for path in paths.values())
    )
    local_orders = paths if is_mounted(spark, model.path) else list(paths)[:n_mapped]
    folders = {
        order: _make_local_folder_resolver(spark, paths[order])
        for order in local_orders
    }
    if n_mapped == len(paths):
        scored = _score_mapped(texts, model, folders, schema)
    else:
        scored = _score_routed(texts, model, n_mapped, folders, schema)
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
