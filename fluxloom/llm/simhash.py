"""Near-duplicate detection with SimHash: similar fingerprints are linked, and connected components form the groups.

Fingerprints are deduplicated before the search (`hamming_trie`), so any number of exact duplicates costs one entry.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fluxloom.llm.components import connected_components
from fluxloom.llm.frames import (
    ROW,
    document_key,
    fits_broadcast,
    salted_join,
    pack_rows,
    unpack_rows,
)
from fluxloom.llm.hamming_trie import MAX_FINGERPRINTS_PER_TASK, build_fingerprint_edges
from fluxloom.llm.texts import elementwise_udf, utf8_bytes
from fluxloom.session import checkpoint

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash fingerprinting and matching."""

    shingle_words: int = 3
    max_distance: int = 2
    """Maximum Hamming distance at which two fingerprints are linked."""
    task_fingerprints: int = MAX_FINGERPRINTS_PER_TASK
    """Maximum number of fingerprints per task. Does not affect the result."""


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the text's shingles, with A-Z lowercased.

    A text shorter than a shingle is treated as one shingle. Null text or text without words has fingerprint 0.
    """

    def compute_simhash(data: bytes) -> int:
        words = data.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
        )

    return elementwise_udf(compute_simhash, "long")(utf8_bytes(text))


def _assign_groups(
    docs: DataFrame, config: SimHashConfig, *extra_cols: Column
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `root` (the smallest fingerprint in its group)."""
    fingerprint_col = fingerprint(F.col("text"), config.shingle_words).alias(
        "fingerprint"
    )
    fingerprints = checkpoint(docs.select("doc_id", fingerprint_col, *extra_cols))
    distinct = checkpoint(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        build_fingerprint_edges(distinct, config.max_distance, config.task_fingerprints)
    )
    grouped = salted_join(
        fingerprints, roots.toDF("fingerprint", "root"), "fingerprint", salt_by="doc_id"
    )
    return grouped.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) to a near-duplicate group.

    Returns `doc_id`, `fingerprint` and `component_id`, the smallest id in the group.

    Null and empty texts share fingerprint 0, which is matched like any other. Duplicate rows and ids are preserved.
    Rows with null ids are matched too, and a group with only null ids has a null `component_id`. Other columns are
    ignored, and empty input produces empty output. Long texts are not truncated.
    """
    grouped = checkpoint(_assign_groups(docs, config))
    component_ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(grouped, component_ids, "root", salt_by="doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(
        F.min_by(ROW, F.to_json(F.col(ROW).dropFields("text"))).alias(ROW)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on the id are broken by content, so the result is deterministic. Rows to drop and
    duplicate keys are identified from the fingerprint table. If their keys are small enough to broadcast, only rows
    with duplicate keys are shuffled.
    """
    keys = checkpoint(
        _assign_groups(docs, config, document_key().alias("key"))
        .groupBy("root", "doc_id", "key")
        .count()
    )
    canonical = keys.groupBy("root").agg(
        F.min_by("key", F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("winner")
    )
    flagged = salted_join(keys, canonical, "root", salt_by="key").withColumn(
        "stays", F.col("key") == F.col("winner")
    )
    duplicate_keys = checkpoint(
        flagged.filter("count > 1 OR NOT stays").select("key", "stays")
    )

    rows = pack_rows(docs, key=document_key())
    keys_to_dedup = duplicate_keys.filter("stays")
    if not fits_broadcast(duplicate_keys):
        return unpack_rows(
            _deduplicate_by_key(rows).join(
                duplicate_keys.filter("NOT stays"), "key", "left_anti"
            )
        )
    deduped = rows.join(F.broadcast(duplicate_keys), "key", "left_anti")
    if not keys_to_dedup.isEmpty():
        deduped = deduped.unionByName(
            _deduplicate_by_key(
                rows.join(F.broadcast(keys_to_dedup), "key", "left_semi")
            )
        )
    return unpack_rows(deduped)
