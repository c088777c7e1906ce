"""Test held-out accuracy and compare k-NN scores with a brute-force search."""

from zlib import crc32

import numpy as np
import pytest

from fluxloom.llm import queries
from fluxloom.llm.quality_classifier import (
    KnnConfig,
    QualityModel,
    fit_quality_model,
    score_quality,
    term_weights,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    preserves_colliding_columns,
    prose,
    add_colliding_columns,
    write_tables,
)


def quality_label(number):
    return int(number % 12 > 2)


def text_of(number):
    """Return synthetic prose for positive labels, or one of three corrupted variants for negative labels."""
    text = prose(number)
    return (
        text
        if quality_label(number)
        else (text.replace(" ", " | "), text.upper(), text[:60] * 12)[number % 12]
    )


def is_held_out(number):
    return crc32(str(number).encode()) % 5 == 0


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = [make_document(n, text_of(n)) for n in range(300)]
    # Flip the held-out labels: if they leaked into training, each document would vote for its own wrong label.
    labels = [(n, quality_label(n) ^ is_held_out(n)) for n in range(300)]
    rows = queries.quality_scores(
        spark, write_tables(tmp_path, documents=docs, labels=labels)
    ).collect()
    held_out = [row for row in rows if row.held_out]
    assert sorted(row.doc_id for row in held_out) == list(
        filter(is_held_out, range(300))
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean([row.predicted == quality_label(row.doc_id) for row in held_out]) > 0.95
    )
    assert {row.score for row in held_out if quality_label(row.doc_id)} == {1.0}


def test_detects_low_quality_pattern_from_two_examples(spark):
    docs = make_dataframe(
        spark,
        [
            make_document(n, prose(n) if n > 2 else prose(n).replace(" ", " | "))
            for n in range(60)
        ],
    )
    labels = make_dataframe(
        spark, [(n, int(n > 2)) for n in range(1, 60)], "labels"
    ).toDF("doc_id", "label")
    assert (
        score_quality(docs.filter("doc_id = 0"), fit_quality_model(docs, labels))
        .first()
        .score
        < 0.3
    )


def test_vote_weights_neighbors_by_similarity_and_includes_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [0.28, 0.96], [-1, 0]])
    model = QualityModel(
        np.eye(2), examples, np.array([1.0, 0, 1, 0, 0]), voters=2, sharpness=1
    )
    assert model.vote(np.array([[1.0, 0], [-1, 0], [0, 0]])) == pytest.approx(
        [1.6 / 2.2, 0, 0.4]
    )


def test_edge_case_scores_match_brute_force_knn(spark):
    texts = [*map(text_of, range(150)), *EDGE_CASE_TEXTS, prose(0, 40_000)]
    rows = [make_document(n, text, None, None) for n, text in enumerate(texts)]
    docs = add_colliding_columns(
        make_dataframe(spark, [*rows, rows[5], make_document(None, texts[5])])
    )
    labels = [
        *((n, n % 2) for n in range(155)),
        (5, 0),
        (6, None),
        (None, 1),
        (9999, 1),
    ]
    labels = make_dataframe(spark, labels, "labels").toDF("doc_id", "label")
    model = fit_quality_model(docs, labels, KnnConfig(max_examples=100, voters=5))
    scored = score_quality(docs, model).collect()
    assert (
        model.examples.shape == (100, 48)
        and len(scored) == len(rows) + 2
        and preserves_colliding_columns(scored, but=("score",))
    )
    for row in scored:
        vector = model.embed(term_weights((row.text or "").encode())[None])[0]
        ranked = sorted(zip(model.examples @ vector, model.labels), reverse=True)
        neighbors = [
            (similarity**8, label)
            for similarity, label in ranked
            if similarity > max(ranked[4][0] - 1e-9, 1e-9)
        ]
        weights, votes = zip(*neighbors) if neighbors else (None, model.labels)
        assert row.score == pytest.approx(np.average(votes, weights=weights))


def test_score_defaults_to_half_without_labels_and_empty_input_returns_no_rows(spark):
    docs = make_dataframe(spark, [make_document(1, prose(1))])
    model = fit_quality_model(
        docs, make_dataframe(spark, [], "labels").toDF("doc_id", "label")
    )
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5]
    assert score_quality(make_dataframe(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast():
    with pytest.raises(ValueError, match="too large"):
        fit_quality_model(None, None, KnnConfig(max_examples=10**7))
