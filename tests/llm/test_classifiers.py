"""Tests for the toxicity and quality classifiers. Toxic examples use synthetic nonsense words."""

import random
from collections import Counter

import numpy as np
import pytest

from leadledger.llm import queries
from leadledger.llm.labelled import labelled_sample
from leadledger.llm.quality_classifier import (
    fit_neighbour_model,
    neighbour_score,
    term_vector,
    weighted_knn_vote,
)
from leadledger.llm.toxicity import fit_toxicity_model, hashed_terms, toxicity_score
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    read_input_rows,
    generate_text,
)
from tests.support import table, collect_tuples


def make_labels(spark, pairs):
    return table(spark, "doc_id long, toxic int", pairs).selectExpr(
        "*", "toxic AS quality"
    )


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    corpus = make_documents(
        spark, [(n, f"text {n}") for n in range(50)] + [(1, "twin"), (60, None)]
    )
    dirty_labels = make_labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (60, 0), (99, 1), (None, 1)]
    )
    assert sorted(
        collect_tuples(labelled_sample(corpus, dirty_labels, "toxic", 2))
    ) == [("", 0), ("text 1", 1)]
    labels = make_labels(spark, [(n, n % 2) for n in range(50)])
    sample_a, sample_b = (
        labelled_sample(corpus.repartition(n), labels, "toxic", 9) for n in (2, 5)
    )
    assert (
        sorted(collect_tuples(sample_a)) == sorted(collect_tuples(sample_b))
        and sample_a.count() == 9
    )


def test_toxicity_model_learns_pairwise_word_interactions(spark):
    # Each word is equally frequent in both classes, so linear weights alone cannot separate them.
    rng = random.Random(1)
    cases = [(n, rng.randrange(2), rng.randrange(2)) for n in range(100, 2_100)]
    rows = [
        (n, f"{('zib', 'zob')[a]} {generate_text(n, 4)} {('wugs', 'daxes')[b]}")
        for n, a, b in cases
    ]
    true_labels = {n: int(a == b) for n, a, b in cases}
    corpus = make_documents(spark, rows + EDGE_CASE_ROWS)
    model = fit_toxicity_model(
        corpus, make_labels(spark, [*true_labels.items(), (1, 0), (7, 0)][400:])
    )
    scores = collect_tuples(corpus, "doc_id", toxicity_score("text", model))
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        row[0] for row in rows + EDGE_CASE_ROWS
    )
    assert all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert (
        np.mean([(score_by_id[n] > 0.5) == true_labels[n] for n in range(100, 500)])
        > 0.97
    )
    assert (
        score_by_id[1] == score_by_id[2] == score_by_id[3]
        and score_by_id[7] == score_by_id[-8]
    )
    assert (
        collect_tuples(make_documents(spark, []), toxicity_score("text", model)) == []
    )

    for doc_id, terms in collect_tuples(
        corpus.filter("doc_id < 120"), "doc_id", hashed_terms("text")
    ):
        term_mask = np.isin(model.terms, terms)
        features = model.scales[term_mask] / np.sqrt(len(terms))
        vectors = model.factors[term_mask] * features[:, None]
        interactions = np.triu(vectors @ vectors.T, 1).sum()
        log_odds = model.intercept + model.weights[term_mask] @ features + interactions
        assert score_by_id[doc_id] == pytest.approx(1 / (1 + np.exp(-log_odds)))


@pytest.mark.parametrize(
    ("pairs", "score"), [([], 0), ([(4, 1), (7, 1)], 1), ([(4, 0)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, pairs, score):
    corpus = make_documents(spark, [(4, "one word"), (7, "two word")])
    labels = make_labels(spark, pairs)
    assert (
        collect_tuples(
            corpus, toxicity_score("text", fit_toxicity_model(corpus, labels))
        )
        == [(score,)] * 2
    )
    assert (
        collect_tuples(
            corpus, neighbour_score("text", fit_neighbour_model(corpus, labels))
        )
        == [(score,)] * 2
    )


def test_knn_vote_is_weighted_and_includes_ties():
    cosines = np.array(
        [[0.9, 0.3, 0.1, 0.0], [0.8, 0.4, 0.4, 0.1], [-0.5, -0.1, 0.0, 0.0]]
    )
    assert weighted_knn_vote(cosines, np.array([1, 0, 0, 1]), 2) == pytest.approx(
        [0.75, 0.5, 0]
    )


def test_batched_scores_match_brute_force_knn(spark):
    rows = [
        (n, generate_text(n).replace(" ", "## " if n % 3 else " ", n % 50))
        for n in range(100, 900)
    ]
    corpus = make_documents(spark, rows + EDGE_CASE_ROWS).coalesce(1)
    labels = make_labels(spark, [(n, int(n % 3 == 0)) for n in range(400)])
    model = fit_neighbour_model(corpus, labels, dimensions=16)
    actual = collect_tuples(
        corpus, "text", neighbour_score("text", model, neighbours=5)
    )
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    for text, score in actual:
        cosines = model.vectors @ (
            term_vector(text or "") @ model.projection.astype(float)
        )
        nearest = [n for n in np.argsort(-cosines)[:5] if cosines[n] > 0]
        expected = (
            np.average(model.labels[nearest], weights=cosines[nearest])
            if nearest
            else 0
        )
        assert score == pytest.approx(expected)
    assert (
        collect_tuples(make_documents(spark, []), neighbour_score("text", model)) == []
    )


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [(queries.toxicity, "toxic", 0.85), (queries.quality_scores, "quality", 0.95)],
)
def test_held_out_recall_per_class(spark, large_dir, query, label, least_recall):
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_rows(large_dir, "labels")
    }
    held_out = query(spark, large_dir).filter("held_out").collect()
    for value in (0, 1):
        correct = [
            row.predicted == value
            for row in held_out
            if true_labels.get(row.doc_id) == value
        ]
        assert np.mean(correct) >= least_recall
