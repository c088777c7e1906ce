"""Quality rules with adaptive thresholds per language and source.

An outlier in one source can be normal in another: code has many symbols, and German words are long. Each document
is therefore compared with its peer group, the documents of the same language and source. Mergeable quantile sketches
estimate each signal's quartiles per group, and a document is rejected if a signal lies far outside the interquartile
range (IQR). Unlike a percentile cutoff, this rejects nothing from a uniformly clean source.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.frames import broadcast_or_salted_join, pack_rows, unpack_rows
from fluxloom.llm.texts import elementwise_udf, utf8_bytes
from fluxloom.session import checkpoint

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

# Ratio between consecutive sketch buckets, which bounds the relative error of quantiles at 0.5%.
_BUCKET_RATIO = 1.01
_LEVELS = ("signal", "language", "peers")

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = ascii_uppercase.encode()
# UTF-8 encodes a non-ASCII character as a lead byte plus continuation bytes. Each such character counts as a letter.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTERS = ascii_letters.encode() + bytes(range(0xC0, 0x100))


class Signal(NamedTuple):
    """A quality signal, defined as the ratio of two `COUNTS` fields."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    """Lower bound on the IQR, which is zero for most of these signals in prose."""
    rejects_low: bool = False
    rejects_high: bool = True

    def value(self) -> Column:
        """Compute the ratio from the `counts` struct column, or 0 if the denominator is 0."""
        counts = F.col("counts")
        return F.coalesce(
            F.try_divide(counts[self.numerator], counts[self.denominator]), F.lit(0.0)
        )


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the adaptive thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: tuple[Signal, ...] = (
        Signal("word_length", "word_chars", "n_words", 0.4, rejects_low=True),
        Signal("symbols", "n_symbols", "n_words", 0.03),
        Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
        Signal("repeated_words", "n_repeat_words", "n_words", 0.15),
        Signal("capitals", "n_capitals", "n_letters", 0.08),
        Signal(
            "letters",
            "n_letters",
            "word_chars",
            0.08,
            rejects_low=True,
            rejects_high=False,
        ),
    )
    fence_spreads: float = 3.0
    """Distance from a quartile to its outlier threshold, as a multiple of the IQR."""
    trusted_documents: int = 100
    """Below this size, quartiles shrink proportionally toward the parent level: group to language to corpus."""


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int32, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _compute_text_counts(data: bytes) -> tuple[int, ...]:
    """Compute the `COUNTS` fields for one text."""

    def count_bytes(byte_set: bytes) -> int:
        return len(data) - len(data.translate(None, byte_set))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)) - count_bytes(_CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        len(lines),
        count_bytes(_LETTERS),
        count_bytes(_CAPITALS),
    )


def _measure_documents(docs: DataFrame) -> DataFrame:
    counts = elementwise_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNTS)
    )(utf8_bytes(F.col("text")))
    return pack_rows(
        docs, doc_id=F.col("doc_id"), peers=F.struct("lang", "source"), counts=counts
    )


def _build_sketches(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Build a DDSketch (Masson et al., 2019) per `peers` and `signal`, as rows of `bucket` and `count`.

    Sketches merge by adding counts, so the result is independent of partitioning and the buckets of a large source
    are distributed across many tasks.
    """
    values = F.posexplode(F.array(*(signal.value() for signal in rules.signals))).alias(
        "signal", "value"
    )
    bucket = F.coalesce(
        F.pow(_BUCKET_RATIO, F.rint(F.log(_BUCKET_RATIO, "value"))), F.lit(0.0)
    )
    return (
        metrics.select("peers", values)
        .groupBy("peers", "signal", bucket.alias("bucket"))
        .count()
    )


def _peer_quartiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute `quartiles` per `peers` group, as a flat array of each signal's lower and upper quartile.

    Peer group sketches are also rolled up to the language and corpus levels.
    """
    rollup = checkpoint(
        _build_sketches(metrics, rules)
        .withColumn("language", F.struct("peers.lang"))
        .groupingSets([_LEVELS[:depth] for depth in (1, 2, 3)], *_LEVELS)
        .agg(
            F.sum("count").alias("n"),
            F.percentile("bucket", [0.25, 0.75], F.col("count")).alias("own"),
        )
        .groupBy("language", "peers", "n")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("signal", "own")))["own"]
            ).alias("own")
        )
    )

    def shrink_toward(parent_quartiles: Column) -> Column:
        weight = F.least(F.col("n") / rules.trusted_documents, F.lit(1.0))
        return F.zip_with(
            "own",
            parent_quartiles,
            lambda value, prior: weight * value + (1 - weight) * prior,
        )

    corpus = rollup.filter("language IS NULL").first()
    corpus_quartiles = F.lit(corpus.own if corpus else None).cast("array<double>")
    languages = rollup.filter("language IS NOT NULL AND peers IS NULL")
    languages = languages.select(
        "language", shrink_toward(corpus_quartiles).alias("of_language")
    )
    groups = broadcast_or_salted_join(
        rollup.filter("peers IS NOT NULL"), languages, "language", salt_by="peers"
    )
    return groups.select(
        "peers", shrink_toward(F.col("of_language")).alias("quartiles")
    )


def _is_outlier(signal: Signal, signal_index: int, rules: QualityRules) -> Column:
    q1 = F.col("quartiles")[2 * signal_index]
    q3 = F.col("quartiles")[2 * signal_index + 1]
    margin = rules.fence_spreads * F.greatest(q3 - q1, F.lit(signal.min_spread))
    too_low = signal.value() < q1 - margin
    too_high = signal.value() > q3 + margin
    return (too_low & signal.rejects_low) | (too_high & signal.rejects_high)


def _apply_quality_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add `base_failed`, `outliers` and `kept`. Documents that fail a base rule do not affect the thresholds."""
    n_words = F.col("counts.n_words")
    n_repeats = F.col("counts.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    metrics = checkpoint(metrics).withColumn("base_failed", base_failed)
    quartiles = _peer_quartiles(metrics.filter("NOT base_failed"), rules)
    outlier_names = (
        F.when(_is_outlier(signal, i, rules), signal.name)
        for i, signal in enumerate(rules.signals)
    )
    return (
        broadcast_or_salted_join(
            metrics, quartiles, "peers", salt_by=F.struct("doc_id", "counts")
        )
        .withColumn("outliers", F.concat_ws(",", *outlier_names))
        .withColumn("kept", ~F.col("base_failed") & (F.col("outliers") == ""))
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of `docs` (doc_id, text, lang, source) against the quality rules.

    Returns `doc_id`, the `COUNTS` columns, `base_failed`, `kept` and `outliers`, which lists the signals outside
    their thresholds. A value exactly on a threshold passes.

    Null text is treated as empty and fails the base rules. A null language or source forms its own group. Duplicate
    rows are counted and preserved, other columns are ignored, and empty input produces empty output.
    """
    metrics = _measure_documents(docs).select("doc_id", "peers", "counts")
    return _apply_quality_rules(metrics, rules).select(
        "doc_id", "counts.*", "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all their original columns."""
    return unpack_rows(
        _apply_quality_rules(_measure_documents(docs), rules).filter("kept")
    )
