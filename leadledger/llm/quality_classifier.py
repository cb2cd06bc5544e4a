"""Score document quality with a weighted k-nearest-neighbours (k-NN) classifier.

Texts are compared using latent semantic analysis (LSA): their hashed TF-IDF vectors are projected
onto the top singular vectors of the labelled examples. The example embeddings are broadcast and
each batch of texts is compared against all of them, so scoring requires no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from leadledger.llm.expressions import valid_utf8_or_empty
from leadledger.llm.labelled import labelled_sample

# Formatting is a quality signal, so terms are case-sensitive words, single punctuation marks and
# line breaks.
_TERM_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^ \t\r]")
_TERM_BUCKETS = 2_048
_TEXT_BATCH_SIZE = 256
_POWER_ITERATIONS = 6


class NeighbourModel(NamedTuple):
    """The LSA projection matrix, with the unit vectors and labels of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_neighbour_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6_000,
    dimensions: int = 64,
) -> NeighbourModel:
    """Fit the LSA projection on up to ``max_examples`` labelled documents and embed them.

    See ``labelled_sample`` for how null, duplicate and conflicting labels are handled. Executors
    reduce each text to an 8 kB vector, so ``max_examples`` bounds both the data collected to the
    driver and the broadcast size.
    """

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [
                row.tobytes()
                for block in _iter_term_vector_batches(batch["text"])
                for row in block
            ]
            yield pa.record_batch([batch["label"], vectors], ["label", "terms"])

    examples = sorted(
        labelled_sample(documents, labels, label_col, max_examples)
        .mapInArrow(vectorize, "label double, terms binary")
        .collect()
    )
    term_matrix = np.frombuffer(b"".join(row.terms for row in examples), np.float32)
    example_labels = np.array([row.label for row in examples])
    term_matrix = term_matrix.reshape(len(examples), _TERM_BUCKETS + 1)
    idf = (
        np.log(
            (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0)),
            dtype=np.float32,
        )
        + 1
    )
    projection = idf[:, None] * _top_singular_vectors(
        _l2_normalise(term_matrix * idf), dimensions
    )
    return NeighbourModel(
        projection, _l2_normalise(term_matrix @ projection), example_labels
    )


def neighbour_score(
    text: Column | str, model: NeighbourModel, neighbours: int = 10
) -> Column:
    """Return the fraction of nearest neighbours with label 1, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included. The score is 0 if the text is null or empty,
    if no example has a positive similarity to it, or if the model has no examples.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def vote_on_quality(texts: pa.Array) -> pa.Array:
        projection, vectors, labels = (
            field.astype(np.float64) for field in broadcast_model.value
        )
        similarities = (
            _l2_normalise(block @ projection) @ vectors.T
            for block in _iter_term_vector_batches(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        weighted_knn_vote(block, labels, neighbours)
                        for block in similarities
                    ),
                ]
            )
        )

    return vote_on_quality(valid_utf8_or_empty(text))


def weighted_knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of each row's top-k neighbours, clipping weights at 0."""
    weights = np.maximum(similarities, 0)
    if len(labels) > neighbours:
        weights *= (
            similarities
            >= np.partition(similarities, -neighbours, axis=1)[:, [-neighbours]]
        )
    pos_votes = weights @ labels
    neg_votes = weights @ (1 - labels)
    return np.divide(
        pos_votes,
        pos_votes + neg_votes,
        out=np.zeros(len(similarities)),
        where=pos_votes > 0,
    )


def term_vector(text: str) -> np.ndarray:
    """Return the square roots of a text's hashed term counts.

    A bag of words does not capture repeated phrases, so one extra feature counts repeated trigrams.
    """
    hashes = np.fromiter(
        map(zlib.crc32, _TERM_PATTERN.findall(text.encode())), np.int64
    )
    trigrams = np.sort(hashes[:-2] << 30 ^ hashes[1:-1] << 15 ^ hashes[2:])
    counts = np.bincount(hashes % _TERM_BUCKETS, minlength=_TERM_BUCKETS + 1)
    counts[_TERM_BUCKETS] = np.count_nonzero(trigrams[1:] == trigrams[:-1])
    return np.sqrt(counts, dtype=np.float32)


def _iter_term_vector_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        yield np.stack(
            [term_vector(text.as_py()) for text in texts.slice(start, _TEXT_BATCH_SIZE)]
        )


def _top_singular_vectors(matrix: np.ndarray, num_vectors: int) -> np.ndarray:
    """Compute an orthonormal basis for the top right singular vectors by subspace iteration."""
    shape = matrix.shape[1], min(num_vectors, len(matrix))
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    return basis


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
