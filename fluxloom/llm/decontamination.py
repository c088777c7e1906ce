"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A seed is a hash of a short word n-gram that skips the positions its mask ignores, so it tolerates substitutions
there. Benchmark seeds are joined to corpus seeds, and every hit is verified against its surrounding context.
A Bloom filter of the benchmark seeds prunes nearly all corpus seeds before the join, with no false negatives.
An item too short for any mask is hashed as a single seed. A skewed seed shared by many items, such as a common
question prefix, is extended by one word before the join.

Matching is case-insensitive, and punctuation in any script is treated as whitespace. In scripts written without
spaces, such as Chinese, Japanese and Thai, each character and its combining marks count as one word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from string import punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.frames import (
    broadcast_or_salted_join,
    document_key,
    fits_broadcast,
    pack_rows,
    unpack_rows,
)
from fluxloom.llm.texts import flat_map, elementwise_udf, utf8_bytes, word_hashes
from fluxloom.operators.rows import with_parsed
from fluxloom.session import checkpoint

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# UTF-8 text made up of only these bytes contains only ASCII and the Latin characters from U+00C0 to U+027F.
_LATIN_BYTES = bytes([*range(0xC0), *range(0xC3, 0xCA)])
_UNSPACED_SCRIPTS = (
    r"\u0e00-\u109f\u1780-\u17ff"  # Thai, Lao, Tibetan, Myanmar, Khmer
    r"\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\ua000-\ua4cf\ua980-\ua9df"  # Tai, Balinese, Yi, Javanese
    r"\u3040-\u312f\u31a0-\u31ff\uff66-\uff9f"  # kana, Bopomofo
    r"\u2e80-\u2fdf\u3005-\u3007\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # Han
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Seeds with more than this many distinct contexts in the benchmark are treated as skewed and extended.
_CROWDED_SEED = 8

_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 2**28
_PROBE_SHIFTS = (36, 18, 0)

SeedFinder = Callable[[np.ndarray], Iterator[tuple[int, int]]]


def _can_break_all_seeds(seeds: list[set[int]], substitutions: int) -> bool:
    """Return whether this many substitutions can invalidate every seed, each given as the positions it hashes."""
    if not seeds:
        return True
    intact_subsets = (
        [seed for seed in seeds if position not in seed] for position in seeds[0]
    )
    return substitutions > 0 and any(
        _can_break_all_seeds(subset, substitutions - 1) for subset in intact_subsets
    )


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: at least `min_equal` of `window` consecutive words must match a benchmark item.

    Raises ValueError if the masks could miss such an overlap.
    """

    window: int = 16
    min_equal: int = 13
    masks: tuple[str, ...] = ("1110111", "110100000111")
    """0 marks an ignored position. For any three substitutions in 16 words, one of these two masks still matches."""
    min_item_words: int = 5
    """Items under `min_equal` words must match in full. Items under this length are reported but not flagged."""

    def __post_init__(self) -> None:
        if not 2 <= self.min_equal <= self.window <= 32:
            raise ValueError("need 2 <= min_equal <= window <= 32")
        # An item shorter than the window must be detectable by seeds that fit within its own length.
        for length in range(self.min_equal, self.window + 1):
            substitutions = length - self.min_equal
            if _can_break_all_seeds(self._seeds_within(length), substitutions):
                raise ValueError(
                    f"the masks can miss {length} words of which {substitutions} are replaced"
                )

    def _seeds_within(self, length: int) -> list[set[int]]:
        placements = (
            (mask, start)
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        )
        return [
            {pos for pos, bit in enumerate(mask, start) if bit == "1"}
            for mask, start in placements
        ]


def _character_ranges(categories: str) -> str:
    """Build regex ranges for the non-ASCII characters whose Unicode category starts with a letter in `categories`."""
    runs = groupby(
        map(chr, range(0x80, 0x20000)),
        lambda char: unicodedata.category(char)[0] in categories,
    )
    matching_runs = (list(run) for is_match, run in runs if is_match)
    return "".join(f"{run[0]}-{run[-1]}" for run in matching_runs)


# Matches non-ASCII punctuation or whitespace, or captures a character from a script written without spaces.
_WORD_BREAKS = re.compile(
    rf"[\x85{_character_ranges('PZ')}]|([{_UNSPACED_SCRIPTS}][{_character_ranges('M')}]*)"
)


def _words(data: bytes) -> list[bytes]:
    text = data.decode(errors="replace").lower()
    if data.translate(None, _LATIN_BYTES):
        text = _WORD_BREAKS.sub(r" \1 ", text)
    return text.encode().translate(_PUNCTUATION_TO_SPACE).split()


def spaced_seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Slide `mask` over the word hashes and, at each position, hash the words selected by its 1 bits."""
    seeds = np.zeros(max(0, len(words) - len(mask) + 1), np.uint64)
    for offset, bit in enumerate(mask):
        seeds *= _MULTIPLIER
        if bit == "1":
            seeds += words[offset : offset + len(seeds)]
    return seeds.view(np.int64)


def _extract_seeds(
    texts: DataFrame, rule: OverlapConfig, find_seeds: SeedFinder, padding: int
) -> DataFrame:
    """Expand (id, text) rows into one row per seed that `find_seeds` selects from the word hashes, with its context.

    Context words are truncated, non-negative hashes; `padding` fills positions beyond either end of the text.
    """
    radius = rule.window - 1

    def extract_from_text(text_id: object, data: bytes) -> Iterator[tuple]:
        words = word_hashes(_words(data))
        if seeds := list(find_seeds(words)):
            padded = np.pad(
                (words >> 33).astype(np.int32), radius, constant_values=padding
            )
            yield from (
                (text_id, len(words), pos, seed, padded[pos : pos + 2 * radius + 1])
                for pos, seed in seeds
            )

    id_col, id_type = texts.dtypes[0]
    return flat_map(
        texts,
        extract_from_text,
        f"{id_col} {id_type}, n_words int, at long, seed long, around array<int>",
    )


def _find_item_seeds(
    rule: OverlapConfig, words: np.ndarray
) -> Iterator[tuple[int, int]]:
    is_unmasked = 0 < len(words) < min(map(len, rule.masks))
    for mask in ["1" * len(words)] if is_unmasked else rule.masks:
        yield from enumerate(spaced_seeds(words, mask))


def _find_text_seeds(
    rule: OverlapConfig,
    lengths: Sequence[int],
    select: Callable[[np.ndarray], np.ndarray],
    words: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield the spaced seeds that pass `select`, plus the distinct n-grams that do for each unmasked item length."""
    for mask in (*rule.masks, *("1" * length for length in lengths)):
        seeds = spaced_seeds(words, mask)
        positions = select(seeds)
        if mask not in rule.masks:
            positions = positions[np.unique(seeds[positions], return_index=True)[1]]
        yield from zip(positions, seeds[positions])


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapConfig) -> DataFrame:
    """Return each distinct `seed` and context, with the required match count (`needed`) and the smallest item id."""
    items_df = benchmark.select("item_id", utf8_bytes(F.col("text")).alias("text"))
    min_matches = F.least("n_words", F.lit(rule.min_equal))
    is_short = F.col("n_words") < rule.min_item_words
    return (
        _extract_seeds(items_df, rule, partial(_find_item_seeds, rule), padding=-1)
        .groupBy(
            "seed",
            F.col("around").alias("in_item"),
            min_matches.alias("needed"),
            is_short.alias("is_short"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )


def _most_selective_offsets(window: int, entry: dict) -> list[int]:
    """Select context offsets such that any overlap matches at least one of them (prefix filtering).

    Each window contributes one more offset than the mismatches it allows, preferring words shared by the fewest items.
    """
    offsets_by_rarity = [word["offset"] for word in entry["words"]]
    selected = set()
    for start in range(window):
        window_offsets = [
            offset for offset in offsets_by_rarity if start <= offset < start + window
        ]
        selected.update(
            window_offsets[: max(0, len(window_offsets) - entry["needed"] + 1)]
        )
    return sorted(selected)


def _extend_skewed_seeds(
    item_seeds_df: DataFrame, candidates_df: DataFrame, rule: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Extend skewed seeds by one word on both sides of the join: every context word in texts, selective ones in items."""
    skewed_df = checkpoint(
        item_seeds_df.groupBy("seed").count().filter(F.col("count") > _CROWDED_SEED)
    )
    if skewed_df.isEmpty():
        return item_seeds_df, candidates_df
    flagged_df = broadcast_or_salted_join(
        item_seeds_df, skewed_df, "seed", salt_by="in_item"
    )
    words_df = flagged_df.filter("count IS NOT NULL").select(
        *item_seeds_df.columns, F.posexplode("in_item").alias("offset", "word")
    )
    words_df = words_df.filter("word >= 0").withColumn(
        "longer", F.xxhash64("seed", "offset", "word")
    )
    offsets = elementwise_udf(
        partial(_most_selective_offsets, rule.window), "array<int>"
    )(F.struct("words", "needed"))
    extended_df = (
        broadcast_or_salted_join(
            words_df,
            checkpoint(words_df.groupBy("longer").count()),
            "longer",
            salt_by="in_item",
        )
        .groupBy(item_seeds_df.columns)
        .agg(F.sort_array(F.collect_list(F.struct("count", "offset"))).alias("words"))
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "seed", F.xxhash64("seed", "offset", F.col("in_item")[F.col("offset")])
        )
    )
    all_extensions = F.transform(
        "around", lambda word, offset: F.xxhash64("seed", offset, word)
    )
    candidate_seeds = F.explode(
        F.when(F.isnull("count"), F.array("seed")).otherwise(all_extensions)
    )
    return (
        checkpoint(
            flagged_df.filter("count IS NULL")
            .select(item_seeds_df.columns)
            .union(extended_df.select(item_seeds_df.columns))
        ),
        broadcast_or_salted_join(candidates_df, skewed_df, "seed", salt_by="key")
        .withColumn("seed", candidate_seeds)
        .drop("count"),
    )


def _build_bloom_filter(item_seeds_df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter and return a function that gives the indices of seeds that may be in `item_seeds_df`.

    The broadcast is capped at 32 MiB, so benchmarks that would need more get a higher false positive rate.
    """
    n_bits = min(
        2 ** (_FILTER_BITS_PER_SEED * max(item_seeds_df.count(), 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = (
        F.shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS
    )
    nonzero_blocks = (
        item_seeds_df.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_blocks["at"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    broadcast_bitset = item_seeds_df.sparkSession.sparkContext.broadcast(bitset)

    def find_candidates(seeds: np.ndarray) -> np.ndarray:
        positions = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit = (seeds[positions] >> shift) & (n_bits - 1)
            positions = positions[
                (broadcast_bitset.value[bit >> 6] >> (bit & 63)) & 1 == 1
            ]
        return positions

    return find_candidates


def _match_bitmask(length: int) -> Column:
    """Build a bitmask of the positions where `around` and `in_item` have the same word."""
    bits = (
        F.when(F.col("around")[pos] == F.col("in_item")[pos], 1 << pos).otherwise(0)
        for pos in range(length)
    )
    return reduce(Column.bitwiseOR, (bit.cast("long") for bit in bits))


def find_seed_hits(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Join document seeds to benchmark seeds and return the unverified hits."""
    item_seeds_df = checkpoint(_build_benchmark_seeds(benchmark, rule))
    unmasked_lengths_df = (
        item_seeds_df.select("needed")
        .filter(F.col("needed") < min(map(len, rule.masks)))
        .distinct()
    )
    find_seeds = partial(
        _find_text_seeds,
        rule,
        [length for (length,) in unmasked_lengths_df.collect()],
        _build_bloom_filter(item_seeds_df),
    )
    texts = docs.select(
        document_key().alias("key"), utf8_bytes(F.col("text")).alias("text")
    )
    item_seeds_df, candidates_df = _extend_skewed_seeds(
        item_seeds_df,
        checkpoint(_extract_seeds(texts, rule, find_seeds, padding=-2)),
        rule,
    )
    return broadcast_or_salted_join(
        candidates_df, item_seeds_df, "seed", salt_by="key", how="inner"
    )


def _find_verified_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig
) -> DataFrame:
    """Return one row per document `key` with a verified hit."""

    def null_if_short(col_name: str) -> Column:
        return F.when(~F.col("is_short"), F.col(col_name))

    window_masks = (((1 << rule.window) - 1) << start for start in range(rule.window))
    return (
        with_parsed(
            find_seed_hits(docs, benchmark, rule),
            "equal",
            _match_bitmask(2 * rule.window - 1),
        )
        .withColumn(
            "n_equal",
            F.greatest(
                *(F.bit_count(F.col("equal").bitwiseAND(mask)) for mask in window_masks)
            ),
        )
        .filter("n_equal >= needed")
        .groupBy("key")
        .agg(
            F.min(null_if_short("item_id")).alias("item_id"),
            F.min(null_if_short("at")).alias("first_word"),
            F.max(null_if_short("n_equal")).alias("n_equal"),
            F.min(F.when(F.col("is_short"), F.col("item_id"))).alias("short_item_id"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each row of `docs` (doc_id, text) for overlap with `benchmark` (item_id, text).

    Returns `doc_id` and a `contaminated` flag. For contaminated rows, `item_id` is the smallest matching item id,
    `first_word` the position of the first hit and `n_equal` the maximum number of matching words in one window;
    otherwise these are null. `short_item_id` is the smallest id among items under `min_item_words` words that the
    text contains in full.

    Every item with at least one word is searched for, and texts are never truncated. Null and empty texts on either
    side match nothing, as does an empty benchmark. Null ids are passed through. Duplicate documents each keep their
    row, and duplicate items count once. Other columns are ignored, and empty input returns an empty result.
    """
    overlaps_df = _find_verified_overlaps(docs, benchmark, rule)
    joined_df = docs.select("doc_id", document_key().alias("key")).join(
        overlaps_df, "key", "left"
    )
    return joined_df.select(
        "doc_id",
        F.isnotnull("n_equal").alias("contaminated"),
        *overlaps_df.drop("key").columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    keys_df = checkpoint(
        _find_verified_overlaps(docs, benchmark, rule)
        .filter("n_equal IS NOT NULL")
        .select("key")
    )
    keys_df = F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(keys_df, "key", "left_anti")
    )
