"""A k-nearest-neighbour (kNN) quality classifier over latent semantic analysis (LSA) embeddings.

Each text is represented as a bag of terms. LSA (TF-IDF followed by a truncated SVD), fitted on a bounded sample of
labelled texts, maps it to a low-dimensional unit vector. The labelled vectors are broadcast, documents are compared
with all of them in batches, and each score is a similarity-weighted vote of the nearest neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.texts import elementwise_udf, utf8_bytes, word_hashes

MAX_MODEL_BYTES = 64 * 2**20

# Byte classes for the trigram features. All unlisted bytes share one additional class.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t\r",
    b"\n",
    b".,;:'\"-",
    b"!?",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
        _N_CLASSES - 1,
    )
    for byte in range(256)
)
_WORD_TERMS = 1024
_RECURRENCE_TERMS = 6
N_TERMS = _WORD_TERMS + _N_CLASSES**3 + _RECURRENCE_TERMS

_BLOCK_DOCUMENTS = 64
_EPSILON = 1e-9


@dataclass(frozen=True)
class KnnConfig:
    """Model size and voting parameters for the kNN classifier."""

    max_examples: int = 8000
    """Maximum number of labelled documents in the model, sampled by a hash of their id."""
    dimensions: int = 48
    voters: int = 25
    sharpness: float = 8.0
    """Exponent applied to cosine similarity to weight votes, so a few close examples outweigh many distant ones."""


def term_weights(data: bytes) -> np.ndarray:
    """Return the square roots of a text's relative term frequencies for three equally weighted feature groups:
    hashed words, byte-class trigrams, and word bigram counts bucketed by powers of two.
    """
    hashes = word_hashes(data.split())
    classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8).astype(np.int16)
    _, bigram_counts = np.unique(3 * hashes[:-1] + hashes[1:], return_counts=True)
    log2_buckets = np.minimum(np.log2(bigram_counts).astype(int), _RECURRENCE_TERMS - 1)
    histograms = (
        np.bincount((hashes % _WORD_TERMS).astype(int), minlength=_WORD_TERMS),
        np.bincount(
            (classes[:-2] * _N_CLASSES + classes[1:-1]) * _N_CLASSES + classes[2:],
            minlength=_N_CLASSES**3,
        ),
        np.bincount(log2_buckets, weights=bigram_counts, minlength=_RECURRENCE_TERMS),
    )
    return np.sqrt(
        np.concatenate([counts / max(counts.sum(), 1) for counts in histograms]),
        dtype=np.float32,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


@dataclass(frozen=True)
class QualityModel:
    """Labelled unit vectors and the projection matrix that maps `term_weights` into their embedding space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    voters: int
    sharpness: float

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project each row of term weights to an L2-normalized embedding."""
        return _l2_normalize(terms @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each vector's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth_index = -min(self.voters, len(self.labels))
        threshold = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        rows, neighbours = np.nonzero(
            similarities >= np.maximum(threshold - _EPSILON, _EPSILON)
        )
        weights = similarities[rows, neighbours] ** self.sharpness
        label_sum, total = (
            np.bincount(rows, w, len(vectors))
            for w in (weights * self.labels[neighbours], weights)
        )
        return np.divide(
            label_sum,
            total,
            out=np.full(len(vectors), self.labels.mean()),
            where=total > 0,
        ).round(12)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> pa.Table:
    """Collect `terms` and `label` for at most `max_examples` documents. Only the sampled texts are shuffled."""
    sampled_labels = (
        labels.filter(F.col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    terms = elementwise_udf(lambda data: term_weights(data).tobytes(), "binary")(
        utf8_bytes(F.col("text"))
    )
    return (
        texts.select("doc_id", "label", terms.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> QualityModel:
    """Fit a quality model on `docs` (doc_id, text) and `labels` (doc_id, label from 0 to 1).

    Labels that are null, have a null id or match no document are ignored. Multiple labels for an id are averaged.
    If documents share an id, the first text in sort order is used.
    """
    if 8 * config.dimensions * (config.max_examples + N_TERMS) > MAX_MODEL_BYTES:
        raise ValueError(
            "so many examples and dimensions make a model that is too large to broadcast"
        )
    sample = _sample_training_data(docs, labels, config.max_examples)
    terms = (
        np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32)
        .reshape(-1, N_TERMS)
        .astype(float)
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    terms *= idf
    # The right singular vectors of a matrix are the eigenvectors of its Gram matrix, which is much smaller.
    eigenvalues, eigenvectors = np.linalg.eigh(terms.T @ terms)
    components = eigenvectors[:, eigenvalues > _EPSILON][:, -config.dimensions :]
    examples = _l2_normalize(terms @ components)
    example_labels = sample["label"].to_numpy()
    return QualityModel(
        idf[:, None] * components,
        examples,
        example_labels,
        config.voters,
        config.sharpness,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column from 0 to 1, computed from each row's full `text` without a shuffle.

    A text with no similar example, such as an empty or null text, gets the mean label. If the model has no examples,
    every score is 0.5. Identical texts get identical scores. Other columns are preserved and do not affect the score.
    Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        knn = QualityModel(**broadcast_model.value)
        batches = (
            [term_weights(text.as_py()) for text in batch]
            for batch in batched(texts, _BLOCK_DOCUMENTS)
        )
        return pa.array(
            np.concatenate(
                [[], *(knn.vote(knn.embed(np.stack(terms))) for terms in batches)]
            )
        )

    return docs.withColumn(
        "score", F.arrow_udf(score, "double")(utf8_bytes(F.col("text")))
    )
