"""Cross-tokenizer alignment: map the tokens of one vocabulary to those of another, per text and corpus-wide.

Each text is prefixed with a space and encoded by a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B),
without special tokens. *Cuts* are the byte offsets where both have a token boundary. The tokens between two cuts form
a *group*, in which every A token is *linked* to every B token. `lockstep` computes the alignment, and Spark counts
the linked id pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.frames import ROW, top_n_count_threshold, pack_rows, unpack_rows
from fluxloom.llm.lockstep import Alignment, Tokens, id_labels, merge
from fluxloom.llm.texts import sizes_to_offsets, slice_by_size, utf8_bytes
from fluxloom.llm.tokenizer_pair import Vocabulary, read_definitions, split_into_words
from fluxloom.session import checkpoint, new_scratch_path

RESULT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "cuts": "array<struct<n_a:int, n_b:int, n_bytes:int>>",
    "links": "array<struct<a_id:int, b_id:int, n:long>>",
    "groups": "string",
}

# Row limit for broadcasting the most frequent pairs. Each row holds four small numbers.
MAX_BROADCAST_PAIRS = 1_000_000

# Batch sizes, in bytes of text, for encoding (each distinct word once per batch) and for alignment.
_ENCODED_BYTES = 32 * 2**20
_ALIGNED_BYTES = 2**19


class _Aligner:
    """Worker-side aligner that holds both loaded tokenizers."""

    def __init__(self, definition_a: bytes, definition_b: bytes) -> None:
        self.sides = Vocabulary.byte_level(definition_a), Vocabulary.sentence_piece(
            definition_b
        )
        self.labels = id_labels(max(len(vocab.token_bytes) for vocab in self.sides))

    def align(self, texts: pa.BinaryArray) -> Iterator[Alignment]:
        words, offsets = split_into_words(
            texts, all(vocab.breaks_at_spaces for vocab in self.sides)
        )
        ids_per_word, is_lossless = zip(
            *(vocab.tokens_of(words.dictionary) for vocab in self.sides)
        )
        is_lossless = np.logical_and(*is_lossless)
        indices = words.indices.to_numpy()
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy() + 1, _ALIGNED_BYTES
        ):
            batch_offsets = offsets[batch_slice.start : batch_slice.stop + 1]
            batch_indices = indices[batch_offsets[0] : batch_offsets[-1]]
            n_words = np.diff(batch_offsets)
            has_tokens = np.logical_and.reduceat(
                is_lossless[batch_indices], batch_offsets[:-1] - batch_offsets[0]
            )
            valid_indices, valid_offsets = batch_indices[
                np.repeat(has_tokens, n_words)
            ], sizes_to_offsets(n_words * has_tokens)
            a, b = (
                _tokenize_words(vocab, ids.take(valid_indices), valid_offsets)
                for vocab, ids in zip(self.sides, ids_per_word)
            )
            yield Alignment(a, b, merge(a, b), self.labels)


def _tokenize_words(
    vocabulary: Vocabulary, ids_per_word: pa.ListArray, word_offsets: np.ndarray
) -> Tokens:
    ids = ids_per_word.values.to_numpy()
    return Tokens(
        ids,
        vocabulary.ends(ids),
        ids_per_word.offsets.to_numpy()[word_offsets].astype(np.int64),
    )


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
    results: Sequence[str] = tuple(RESULT_TYPES),
) -> DataFrame:
    """Align each row's full `text` and add the columns listed in `results`, without a shuffle.

    - `n_a`, `n_b`, `n_groups`, `n_links`: the token, group and link counts.
    - `a_ids`, `b_ids`: the token ids.
    - `cuts`: the end offset of each group in A tokens, B tokens and bytes (including the prepended space).
    - `links`: the distinct linked id pairs, sorted, each with its link count `n`.
    - `groups`: the ids of each group as a string, such as `a1,a2|b1;a3|b2,b3`.

    The tokenizer arguments are paths to a `tokenizers` definition and a SentencePiece model (see `read_definitions`).
    A text has no tokens if it is null or empty, or does not round-trip through both tokenizers (for example, if it
    contains U+2581). Its counts are then 0, and its arrays and strings are empty. Memory use is proportional to text
    length, even for a single group. Rows are processed independently, including duplicates. Other columns are
    preserved unless they share a name with a result column. Empty input produces empty output.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definitions": read_definitions(tokenizer_a, tokenizer_b)}
    )

    @F.arrow_udf(", ".join(f"{name} {RESULT_TYPES[name]}" for name in results))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, so cache the loaded tokenizers there.
        if "aligner" not in broadcast_state.value:
            broadcast_state.value["aligner"] = _Aligner(
                *broadcast_state.value["definitions"]
            )
        for texts in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), _ENCODED_BYTES
            ):
                for alignment in broadcast_state.value["aligner"].align(
                    texts[batch_slice].cast(pa.binary())
                ):
                    yield pa.StructArray.from_arrays(
                        [getattr(alignment, name)() for name in results], list(results)
                    )

    return unpack_rows(
        pack_rows(docs, aligned=align(utf8_bytes(F.col("text")))).select(
            ROW, "aligned.*"
        ),
        *results,
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each linked (`a_id`, `b_id`) pair as `n_documents`, and add an `is_best` flag.

    `is_best` marks the pairs with the highest count for their A id, including ties. Duplicate rows count separately.
    """
    pairs = aligned.select(F.inline("links")).groupBy("a_id", "b_id")
    counts = checkpoint(pairs.agg(F.count("*").alias("n_documents")))
    # Small enough to broadcast: one narrow row per id in vocabulary A.
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    )
    return counts.join(max_counts, "a_id").select(
        *counts.columns, F.expr("n_documents = highest").alias("is_best")
    )


def score_links(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's `links` with scores from the corpus-wide `pair_counts`: `n_best`, the number of links whose
    pair is flagged `is_best`, and `count_sum`, the sum of `n_documents` over its links. Both are 0 without links.

    The rows are materialized in the shared scratch folder, so `aligned` is computed only once. The most frequent
    pairs are broadcast and only the remaining links are shuffled, which avoids join skew. Other columns are preserved
    unless they share a name with a result column. Empty input produces empty output.
    """
    spark = aligned.sparkSession
    scratch_path = new_scratch_path(aligned.sparkSession, "token-links")
    numbered = pack_rows(
        aligned, links=F.col("links"), row_no=F.monotonically_increasing_id()
    )
    numbered.withColumn(ROW, F.col(ROW).withField("links", F.lit(0))).write.parquet(
        scratch_path, compression="zstd"
    )
    materialized = spark.read.parquet(scratch_path)

    counts = pair_counts(materialized)
    links = materialized.select("row_no", F.inline("links"))
    join_keys = ["a_id", "b_id"]
    threshold = top_n_count_threshold(counts, "n_documents", max_broadcast_pairs)
    frequent_pairs = F.broadcast(counts.filter(F.col("n_documents") >= threshold))
    joined = links.join(frequent_pairs, join_keys)
    if threshold:
        rare_links = links.join(frequent_pairs, join_keys, "left_anti")
        joined = joined.union(
            rare_links.join(
                counts.filter(F.col("n_documents") < threshold).hint("merge"), join_keys
            )
        )
    n_best, count_sum = (
        F.sum(F.col("n") * F.col(weight).cast("long"))
        for weight in ("is_best", "n_documents")
    )
    row_scores = joined.groupBy("row_no").agg(
        n_best.alias("n_best"), count_sum.alias("count_sum")
    )
    scored = (
        materialized.drop("links")
        .join(row_scores, "row_no", "left")
        .fillna(0, ["n_best", "count_sum"])
    )
    return unpack_rows(scored, "n_best", "count_sum").drop("links")
