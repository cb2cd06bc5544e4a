from collections import Counter

import numpy as np
import pytest

from leadledger.llm.quality_rules import evaluate_quality
from leadledger.llm.queries import quality_verdicts
from leadledger.llm.robust_distance import (
    chi_square_quantile,
    robust_estimates,
    squared_distance,
)
from leadledger.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    read_input_rows,
    generate_text,
    uses_python_worker,
    split_words,
)
from tests.support import table, collect_tuples


def reference_statistics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        len({(i // 64, word) for i, word in enumerate(words)}),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        sum(map(str.isupper, text)),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
    )


def test_text_statistics_match_reference_implementation(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "a " * count for count in (7, 8, 9, 30)
    ]
    texts += [
        "x\n\n \nx\nx\r\n<#>\n \n",
        f"{generate_text(1, 11)} | {generate_text(2, 9)} {generate_text(1, 10)} end",
    ]
    texts += [" ".join(generate_text(n, 12, "ab")) for n in range(20)]
    corpus = make_documents(spark, list(enumerate(texts))).select(
        "text", text_statistics("text")
    )
    assert not uses_python_worker(corpus)
    for text, counts in collect_tuples(corpus):
        assert counts == reference_statistics(text)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_robust_estimates_tolerate_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    centres = {"near": [0, 0, 0], "far": [3, 3, -2]}
    rows = [
        (group, point.tolist())
        for group, centre in centres.items()
        for shift, count in ((0, 2_000), ([6, -6, 0], 1_000))
        for point in rng.multivariate_normal(np.add(centre, shift), covariance, count)
    ]
    points = table(spark, "group string, point array<double>", rows)
    estimates = robust_estimates(points, [0.01] * 3, prior_points=1)
    for row in estimates.collect():
        assert row.centre == pytest.approx(centres[row.group], abs=0.15)
        assert np.linalg.inv(row.precision) == pytest.approx(
            covariance, rel=0.15, abs=0.15
        )
    row = (
        points.join(estimates, "group")
        .withColumn("distance", squared_distance(3))
        .first()
    )
    offset = np.subtract(row.point, row.centre)
    assert row.distance == pytest.approx(offset @ row.precision @ offset)


def test_quality_baseline_is_per_source_and_not_skewed_by_duplicates(spark):
    # The tabular and low-quality documents are synthetic prose, deliberately corrupted.
    def make_tabular_text(seed):
        return generate_text(seed, 150).replace(" ", " | ")

    rows = [(n, generate_text(n, 60 + n % 200), "en", "web") for n in range(100, 1_100)]
    rows += [(n, make_tabular_text(n), "en", "tables") for n in range(2_000, 2_400)]
    low_quality_rows = [
        (n, make_tabular_text(0), "en", "web") for n in range(3_000, 4_500)
    ]
    low_quality_rows += [
        (5_000, generate_text(1).upper(), None, "alone"),
        (5_001, "again " * 50, "en", "web"),
    ]
    results = evaluate_quality(
        make_documents(spark, [*rows, *low_quality_rows, *EDGE_CASE_ROWS])
    ).collect()
    too_short_ids = {1, 2, 3, 4, 5, 10}
    assert Counter(row.doc_id for row in results) == Counter(
        r[0] for r in rows + low_quality_rows + EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in results if row.base_failed} == too_short_ids | {5_001}
    rejected_ids = {row.doc_id for row in results if not row.kept}
    assert rejected_ids == too_short_ids | {row[0] for row in low_quality_rows}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS[:3], []], ids=["blank", "empty"])
def test_evaluate_quality_handles_blank_or_empty_corpus(spark, rows):
    result_df = evaluate_quality(make_documents(spark, rows))
    assert collect_tuples(result_df, "distance", "kept") == [(None, False)] * len(rows)


def test_quality_verdicts_match_ground_truth_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_dir, "labels")
    }
    scored_rows = (
        quality_verdicts(spark, medium_dir).filter("NOT base_failed").collect()
    )
    good_accepted, bad_accepted = (
        [row.kept for row in scored_rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(good_accepted) > 0.99 and np.mean(bad_accepted) < 0.05
