"""Test SimHash fingerprints, the trie join and connected components against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fluxloom.llm import components, hamming_trie, queries, simhash
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
    split_words,
    write_tables,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(values, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def make_clustered_values(seed):
    """Generate random 64-bit values plus dense clusters around zero, all ones and two random centers."""
    rng = Random(seed)
    values = {rng.getrandbits(64) for _ in range(100)}
    for center in (0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)):
        bits = [63, 0, *rng.sample(range(1, 63), 14)]
        values |= {
            center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            for _ in range(60)
        }
    return values


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_traversal_matches_brute_force_pairs(monkeypatch, distance):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 100)
    values = make_clustered_values(distance)
    trie = hamming_trie.build_trie(np.array(sorted(values), np.uint64))
    batches = hamming_trie.find_near_leaf_pairs(
        trie, np.flatnonzero(trie.open_bits), distance
    )
    actual = [tuple(sorted(pair)) for batch in batches for pair in batch.T.tolist()]
    assert sorted(actual) == sorted(find_close_pairs(values, distance))


@pytest.mark.parametrize("task_fingerprints", [70, 10_000])
def test_groups_are_independent_of_trie_split_depth(spark, task_fingerprints):
    values = np.array(list(make_clustered_values(1)), np.uint64).view(np.int64).tolist()
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    roots = components.connected_components(
        hamming_trie.build_fingerprint_edges(fingerprints, 2, task_fingerprints)
    )
    groups = reference_connected_components(values, find_close_pairs(values, 2))
    assert sorted(roots.collect()) == sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_edges_for_any_split_of_differing_bits_across_halves(spark, distance):
    rng, values = Random(distance), set()
    for n_upper, n_lower, _ in product(range(5), range(5), range(20)):
        value, bits = rng.getrandbits(64), rng.sample(
            range(32, 64), n_upper
        ) + rng.sample(range(32), n_lower)
        values |= {value - 2**63, (value ^ sum(1 << bit for bit in bits)) - 2**63}
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = hamming_trie.build_fingerprint_edges(fingerprints, distance).collect()
    assert {(edge.parent, edge.node) for edge in edges} == find_close_pairs(
        values, distance
    )


def test_long_chains_and_large_stars_each_form_one_component(spark):
    shuffled = Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled),
        *((999, leaf) for leaf in range(200, 400)),
        (7, 7),
        (500, 500),
    ]
    Random(1).shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        roots = components.connected_components(
            spark.createDataFrame(edges * 2, "a long, b long")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(row.root for row in roots) == {0: 59, 100: 59, 200: 200}


@pytest.fixture(scope="module")
def corpus():
    words, versions = prose(0, 1500).split(" "), []
    for step in range(25):
        words[step * 50] = "changed"
        versions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *versions,
        *map(prose, range(1, 20)),
        prose(1).upper(),
        *[prose(2)] * 30,
        prose(99, 20_000),
    ]
    docs = [make_document(1000 - index, text) for index, text in enumerate(texts)]
    return [
        *docs,
        docs[40],
        make_document(None, prose(3)),
        make_document(None, prose(77)),
        make_document(docs[41][0], prose(78)),
    ]


def expected_groups(corpus):
    fingerprints = [reference_fingerprint(row[1]) for row in corpus]
    groups = reference_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 2)
    )
    id_fingerprint_pairs = [
        (row[0], value)
        for row, value in zip(corpus, fingerprints)
        if row[0] is not None
    ]
    return [
        (
            row[0],
            f"{value:016x}",
            min(
                (
                    doc_id
                    for doc_id, other in id_fingerprint_pairs
                    if other in groups[value]
                ),
                default=None,
            ),
        )
        for row, value in zip(corpus, fingerprints)
    ], groups


def test_assigns_fingerprint_and_min_doc_id_in_component(spark, tmp_path, corpus):
    expected, groups = expected_groups(corpus)
    actual = queries.simhash_groups(
        spark, write_tables(tmp_path, documents=corpus)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert any(
        (a ^ b).bit_count() > 2
        for group in groups.values()
        for a, b in combinations(group, 2)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    actual = simhash.fingerprint(F.lit(" Één\tTWEE  drie "), 3)
    expected = F.xxhash64(F.lit("Één twee drie"))
    assert spark.range(1).select(actual == expected).first()[0]


@pytest.mark.parametrize("are_losers_few", [True, False])
def test_deduplication_keeps_one_row_per_group(
    spark, corpus, monkeypatch, are_losers_few
):
    monkeypatch.setattr(simhash, "fits_broadcast", lambda _: are_losers_few)
    expected, groups = expected_groups(corpus)
    rows = simhash.drop_near_duplicates(
        add_colliding_columns(make_dataframe(spark, corpus))
    ).collect()
    assert Counter(
        (min(groups[reference_fingerprint(row.text)]), row.doc_id) for row in rows
    ) == Counter(
        {(min(groups[int(value, 16)]), min_doc_id) for _, value, min_doc_id in expected}
    )
    assert preserves_colliding_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(
            add_colliding_columns(make_dataframe(spark, []))
        ).collect()
        == []
    )
