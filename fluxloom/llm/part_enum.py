"""Find words one edit apart using PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Each word is encoded as a binary vector with one dimension per (letter, occurrence number). An insertion or deletion
changes one dimension and a substitution changes two. The dimensions are partitioned into *groups*, at least one of
which has no more than its share of the differences, and each group into *parts*. Omitting every combination of that
many parts gives a word's signatures, and words within Hamming distance two always share one. An equi-join on
signatures produces candidate pairs, which are verified by edit distance.

Anagrams share all signatures, so bucket sizes are unbounded. Oversized buckets are split without losing any pairs:
an edit leaves either the first or the second half of a word unchanged, and the other half can be split recursively.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.frames import fits_broadcast, salted_join
from fluxloom.operators.rows import with_parsed
from fluxloom.session import checkpoint, repartition_across_cores

MAX_HAMMING = 2


@dataclass(frozen=True)
class PartEnumConfig:
    """Tuning parameters for candidate generation. They do not affect the result."""

    n_groups: int = 1
    n_parts: int = 4
    """Parts per group. More parts produce more signatures, each of them more selective."""
    max_bucket: int = 32
    """Buckets with more words than this are split."""

    def __post_init__(self) -> None:
        if (
            min(self.n_groups, self.max_bucket) < 1
            or self.n_parts <= MAX_HAMMING // self.n_groups
        ):
            raise ValueError(
                "need a group, room in a bucket, and more parts than a group may have differences"
            )

    def choices(self) -> list[tuple[int, ...]]:
        """Return the part indices covered by each signature, numbered across all groups."""
        groups = (
            range(group * self.n_parts, (group + 1) * self.n_parts)
            for group in range(self.n_groups)
        )
        return [
            combo
            for parts in groups
            for combo in combinations(
                parts, self.n_parts - MAX_HAMMING // self.n_groups
            )
        ]


def _dimension_hashes(word: Column) -> Column:
    """Return a hash for each nonzero dimension of the word's vector."""

    def hash_occurrences(letter: Column) -> Column:
        n_occurrences = F.length(word) - F.length(F.replace(word, letter))
        return F.transform(
            F.sequence(F.lit(1), n_occurrences),
            lambda occurrence: F.xxhash64(letter, occurrence),
        )

    return F.flatten(F.transform(F.array_distinct(F.split(word, "")), hash_occurrences))


def compute_signatures(
    words_df: DataFrame, config: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Return each `word` with its array of `signatures`."""
    n_parts = config.n_groups * config.n_parts

    def hash_part(part: Column) -> Column:
        part_dimensions = F.filter(
            "dimensions", lambda dimension: F.pmod(dimension, F.lit(n_parts)) == part
        )
        return F.aggregate(
            part_dimensions,
            part.cast("long"),
            lambda acc, dimension: acc.bitwiseXOR(dimension),
        )

    hashed_df = with_parsed(
        words_df.select("word"), "dimensions", _dimension_hashes(F.col("word"))
    )
    hashed_df = with_parsed(
        hashed_df, "parts", F.transform(F.lit(list(range(n_parts))), hash_part)
    )
    signature_cols = (
        F.xxhash64(*(F.col("parts")[part] for part in combo))
        for combo in config.choices()
    )
    return hashed_df.select("word", F.array(*signature_cols).alias("signatures"))


def _bucket_assignment(
    bucket: Column, is_longer: Column, n_before: Column, n_open: Column
) -> Column:
    """Build a bucket assignment struct. A bucket's words match except for `n_open` letters at offset `n_before`.

    A word marked `is_longer` is treated as having one inserted letter, so its unmatched range is one letter longer.
    """
    fields = {
        "bucket": bucket,
        "is_longer": is_longer,
        "n_before": n_before,
        "n_open": n_open,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _split_bucket(is_longer: Column, n_open: Column) -> list[Column]:
    """Return a word's two sub-bucket assignments, keyed on the first and second half of its unmatched range."""
    n_before = F.col("n_before")
    n_first = F.shiftright(n_open, 1)
    first = F.substr("word", n_before + 1, n_first)
    second = F.substr(
        "word", n_before + n_first + is_longer.cast("int") + 1, n_open - n_first
    )
    return [
        _bucket_assignment(
            F.xxhash64("bucket", n_open, F.lit(0), first),
            is_longer,
            n_before + n_first,
            n_open - n_first,
        ),
        _bucket_assignment(
            F.xxhash64("bucket", n_open, F.lit(1), second), is_longer, n_before, n_first
        ),
    ]


def assign_buckets(
    words_df: DataFrame, config: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Assign each `word` to every `bucket` in which it may match a word one edit away.

    A bucket has at most `max_bucket` words, unless they differ at only one position; then the alphabet bounds its size.
    """
    n_open = F.col("n_open")
    signatures_df = checkpoint(
        compute_signatures(repartition_across_cores(words_df.select("word")), config)
    )
    initial_buckets = F.transform(
        "signatures",
        lambda signature: _bucket_assignment(
            signature, F.lit(False), F.lit(0), F.length("word")
        ),
    )
    bucketed_df = signatures_df.select(
        "word", F.lit(True).alias("is_new"), F.inline(initial_buckets)
    )
    # Initial buckets mix all word lengths. From the first split on, a word is the shorter or longer side of its pairs.
    sub_buckets = [
        *_split_bucket(F.lit(False), n_open),
        *_split_bucket(F.lit(True), n_open - 1),
    ]
    can_split = F.col("is_new")
    while True:
        sizes_df = bucketed_df.filter(can_split).groupBy("bucket").count()
        oversized_df = checkpoint(sizes_df.filter(F.col("count") > config.max_bucket))
        if oversized_df.isEmpty():
            return bucketed_df.select("bucket", "word", "is_longer")
        if fits_broadcast(oversized_df):
            flagged_df = bucketed_df.join(F.broadcast(oversized_df), "bucket", "left")
        else:
            flagged_df = checkpoint(
                salted_join(bucketed_df, oversized_df, "bucket", salt_by="word")
            )
        is_oversized = F.isnotnull("count")
        current_bucket = F.struct("bucket", "is_longer", "n_before", "n_open")
        assignments = F.when(is_oversized, F.array(*sub_buckets)).otherwise(
            F.array(current_bucket)
        )
        bucketed_df = flagged_df.select(
            "word", is_oversized.alias("is_new"), F.inline(assignments)
        )
        sub_buckets = _split_bucket(F.col("is_longer"), n_open)
        can_split = F.col("is_new") & (n_open > 1)


def find_near_pairs(
    words_df: DataFrame, config: PartEnumConfig = PartEnumConfig()
) -> DataFrame:
    """Return all pairs (`word`, `other`) of distinct, non-empty words that differ by one inserted, deleted or
    substituted code point. Each pair appears once in each direction.
    """
    bucketed_df = assign_buckets(words_df, config)
    shorter_df = (
        bucketed_df.filter("NOT is_longer")
        .selectExpr("bucket", "word AS other")
        .hint("merge")
    )
    # Check edit distance last, as it is the most expensive predicate. It also implies the Hamming distance bound.
    candidates_df = bucketed_df.join(shorter_df, "bucket").filter(
        "is_longer OR word < other"
    )
    verified_df = candidates_df.filter(F.levenshtein("word", "other", 1) == 1)
    pairs_df = verified_df.selectExpr(
        "least(word, other) AS word", "greatest(word, other) AS other"
    ).distinct()
    return pairs_df.selectExpr("stack(2, word, other, other, word) AS (word, other)")
