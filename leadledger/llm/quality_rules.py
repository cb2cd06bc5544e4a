"""Reject documents whose text statistics are outliers for their language and source.

Fixed thresholds do not transfer between corpora: symbols are common in code, and long words are
common in German. Apart from two base rules, documents are therefore evaluated by the robust
distance of their statistics from their own group's. Everything runs as native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, sqrt

from leadledger.llm.robust_distance import (
    chi_square_quantile,
    robust_estimates,
    squared_distance,
)
from leadledger.llm.text_statistics import text_statistics
from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.skew import group_key_struct

# Feature expressions, normalised to be nearly independent of text length. Each maps to a standard
# deviation floor: the variation tolerated even if all documents in a group have the same value.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_fresh_words / n_words)": 0.10,
    "ln(1 + n_symbols / n_words)": 0.03,
    "n_capitals / word_chars": 0.05,
    "n_dup_lines / n_lines": 0.12,
    "n_repeat_words / n_words": 0.10,
}


def evaluate_quality(
    documents: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 20,
    max_repeat_percent: int = 30,
    confidence: float = 0.9999,
    prior_documents: float = 50,
) -> DataFrame:
    """Evaluate each document against the base rules and its group's outlier threshold.

    Returns ``doc_id``, the ``text_statistics`` fields, ``base_failed``, ``distance`` and ``kept``
    for each input row.

    A document fails the base rules if it has fewer than ``min_words`` words (including null or
    empty text) or if more than ``max_repeat_percent`` of its words are repeats. Such documents get
    a null distance and are excluded from the estimates. The rest are kept if their Mahalanobis
    distance is within the ``confidence`` quantile expected for normally distributed features.

    A null language or source is a regular grouping value. Feature vectors are deduplicated within
    each group so that duplicates cannot dominate the estimates. Each group's estimate is shrunk
    towards a corpus-wide prior with the weight of ``prior_documents`` documents. Texts are scanned
    once; later passes read only the counts.
    """
    if min_words < 1 or prior_documents <= 0:
        raise ValueError("min_words and prior_documents must be positive")
    is_too_short = col("n_words") < min_words
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    doc_stats = materialize_columns(
        documents.select(
            "doc_id",
            group_key_struct(group_cols).alias("group"),
            text_statistics("text").alias("counts"),
        )
    )
    base_results = doc_stats.select("doc_id", "group", "counts.*").withColumn(
        "base_failed", is_too_short | is_repetitive
    )
    passed = base_results.filter("NOT base_failed").withColumn(
        "point", array(*map(expr, FEATURES))
    )
    points = materialize_columns(passed.select("group", "point").distinct())
    estimates = robust_estimates(points, list(FEATURES.values()), prior_documents)
    distance_sq = squared_distance(len(FEATURES))
    scored = passed.join(estimates, "group").select(
        *base_results.columns,
        sqrt(distance_sq).alias("distance"),
        (distance_sq <= chi_square_quantile(confidence, len(FEATURES))).alias("kept"),
    )
    failed = base_results.filter("base_failed").withColumn("kept", lit(False))
    return scored.unionByName(failed, allowMissingColumns=True).drop("group")
