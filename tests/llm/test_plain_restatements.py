"""Compare four corpus jobs with in-memory reference implementations that share no logic with the operators."""

import base64
import hashlib
from collections import Counter
from itertools import cycle, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxloom.llm import queries
from fluxloom.llm.quality_classifier import (
    KnnConfig,
    fit_quality_model,
    score_quality,
    term_weights,
)
from fluxloom.llm.quality_rules import QualityRules, Signal, evaluate_documents
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    prose,
    split_words,
    write_tables,
)


def test_quality_scores_match_exact_svd_and_brute_force_knn(spark):
    # The low-quality texts are synthetic test data.
    texts = [
        prose(n, 30 + n).replace(" ", " #$ ", n % 40 if n % 3 else 0) for n in range(90)
    ]
    labels = np.array([int(n % 3 == 0) for n in range(60)])
    config = KnnConfig(dimensions=10, voters=7)
    docs = make_dataframe(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )
    labels_df = spark.createDataFrame(
        list(enumerate(labels.tolist())), "doc_id long, label int"
    )
    scored = (
        score_quality(docs, fit_quality_model(docs, labels_df, config))
        .orderBy("doc_id")
        .collect()
    )

    term_matrix = np.array([term_weights(text.encode()) for text in texts], float)
    term_matrix *= 1 + np.log(61 / (1 + (term_matrix[:60] > 0).sum(axis=0)))
    vectors = (
        term_matrix @ np.linalg.svd(term_matrix[:60], full_matrices=False).Vh[:10].T
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row, similarities in zip(scored, vectors @ vectors[:60].T, strict=True):
        neighbors = np.argsort(-similarities)[:7]
        assert row.score == pytest.approx(
            np.average(labels[neighbors], weights=similarities[neighbors] ** 8),
            abs=1e-9,
        )


def test_page_index_matches_reference_payload_deduplication(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        *(prose(n % 7, 40 * 9 ** (n % 7 % 4)) for n in range(30)),
    ]
    payloads = [(html or "").encode() for html in htmls]
    response_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    tables = write_tables(
        tmp_path,
        pages=[(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)],
    )
    for row, payload in zip(
        sorted(queries.archive_pages(spark, tables).collect()), payloads, strict=True
    ):
        record = (
            ("response", None)
            if response_ids[payload] == row.page_id
            else ("revisit", response_ids[payload])
        )
        assert row[1:5] == (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record,
        )


def test_source_mix_matches_sequential_sampling_up_to_budget(spark, tmp_path):
    rng = Random(4)
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    sources = rng.choices(list(weights), [60, 25, 3, 12], k=400)
    docs = [
        make_document(n, "word " * rng.randint(0, 50), source=source)
        for n, source in enumerate(sources)
    ]
    sizes = Counter(source for _, text, _, source, _ in docs for _ in split_words(text))
    # Only the smallest source cannot reach its weighted target within three epochs.
    targets = {
        source: (sizes.total() - 3 * sizes["c"]) * weight / 4
        for source, weight in weights.items()
    }
    targets["c"] = 3 * sizes["c"]
    mix_df = queries.source_mix(spark, write_tables(tmp_path, documents=docs))
    shuffled = mix_df.orderBy(
        "source", F.xxhash64(F.lit(42), "doc_id", "size")
    ).collect()
    for source, source_rows in groupby(shuffled, lambda row: row.source):
        rows, sampled_sizes, remaining_budget = (
            list(source_rows),
            Counter(),
            int(targets[source] + 0.5),
        )
        for row in cycle(rows):
            sampled_sizes[row.doc_id] += min(row.size, remaining_budget)
            if (remaining_budget := remaining_budget - row.size) <= 0:
                break
        assert [(row.taken, row.target) for row in rows] == [
            (sampled_sizes[row.doc_id], targets[source]) for row in rows
        ]


def test_quality_filter_matches_exact_iqr_fences(spark):
    rng = Random(5)
    rules = QualityRules(
        signals=(Signal("symbols", "n_symbols", "n_words", 0.0, rejects_low=True),)
    )
    baselines = {("en", "code"): 400, ("en", "forum"): 100, ("de", "forum"): 200}
    stddevs = [0.1] * 270 + [0.8] * 30
    cases = [
        (group, int(rng.gauss(1, stddev) ** 2 * baselines[group]))
        for group in baselines
        for stddev in stddevs
    ]
    docs = [
        make_document(n, prose(n, 100) + "#" * n_symbols, *group)
        for n, (group, n_symbols) in enumerate(cases)
    ]
    outcomes = Counter()
    for row, (group, n_symbols) in zip(
        sorted(evaluate_documents(make_dataframe(spark, docs), rules).collect()), cases
    ):
        q1, q3 = np.quantile(
            [n for case_group, n in cases if case_group == group], [0.25, 0.75]
        )
        fence_distance = max(q1 - n_symbols, n_symbols - q3) - 3 * (q3 - q1)
        # Each approximate quartile has up to 0.5% error, and a fence (e.g. 4 * Q3 - 3 * Q1) accumulates it seven times.
        outcomes[
            row.kept,
            fence_distance <= 0 if abs(fence_distance) > 7 * 0.005 * q3 else None,
        ] += 1
    assert (
        outcomes[True, False] == outcomes[False, True] == 0
        and outcomes[False, False] > 10
    )
    assert outcomes[True, None] + outcomes[False, None] < 10
