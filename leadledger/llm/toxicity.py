"""Score toxicity with a factorization machine over hashed terms.

Each term has a linear weight and a small latent vector, and each pair of terms in a text adds the
dot product of their vectors to the score (Rendle, "Factorization Machines", 2010). This captures
interactions that a linear model cannot, such as a word that is toxic only alongside the name of a
group. MLlib trains the model on the executors; scoring is row-wise and requires no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Interaction
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    substring,
    transform,
    when,
)

from leadledger.llm.expressions import let, valid_utf8_or_empty
from leadledger.llm.labelled import labelled_sample
from leadledger.operators.checkpoints import materialize_columns

# Terms are lowercased words plus their prefix stems, so that inflected forms share a feature.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 5

# G-test critical value for independence of term and label at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# At this document frequency, a term is too common to overfit individual examples.
_COMMON_TERM_THRESHOLD = 1_000
_EXAMPLES_PER_TASK = 2_500
_STEP_SIZE = 0.2
_WEIGHT_DECAY = 0.005


class ToxicityModel(NamedTuple):
    """The intercept (log-odds with no known terms) and per-term parameters sorted by term hash."""

    intercept: float
    terms: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 4_096,
    n_factors: int = 8,
    max_iter: int = 60,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_examples`` labelled documents.

    See ``labelled_sample`` for the handling of null, duplicate and conflicting labels. Up to
    ``max_terms`` terms are selected: those significantly associated with the label, then the most
    frequent others, which may matter in interactions. If either class is missing or no term occurs
    in two examples, the model always predicts the toxic fraction (0 if there are no examples).
    """
    sample = labelled_sample(documents, labels, label, max_examples)
    examples = materialize_columns(
        sample.select("label", hashed_terms("text").alias("terms"))
    )
    total, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    scales = (
        _term_scales(examples, n_toxic, total - n_toxic, max_terms)
        if 0 < n_toxic < total
        else {}
    )
    if not scales:
        return _constant_model(n_toxic / max(total, 1))
    training = _feature_vectors(
        examples.repartition(1 + total // _EXAMPLES_PER_TASK), scales
    )
    fm_model = FMClassifier(
        factorSize=n_factors,
        maxIter=max_iter,
        stepSize=_STEP_SIZE,
        regParam=_WEIGHT_DECAY,
        seed=0,
    ).fit(training)
    return ToxicityModel(
        fm_model.intercept,
        np.array(list(scales), np.int32),
        np.array(list(scales.values())),
        fm_model.linear.toArray(),
        fm_model.factors.toArray(),
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1. Null or empty text is scored on the intercept alone.

    Pairwise interactions are computed in a single pass: each factor contributes
    ``(sum(x) ** 2 - sum(x ** 2)) / 2``, where ``x`` is the features weighted by that factor.
    """

    @arrow_udf("double")
    def score_toxicity(doc_terms: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(doc_terms.flatten(), pa.array(model.terms))
        row_ids = (
            doc_terms.value_parent_indices().filter(vocab_indices.is_valid()).to_numpy()
        )
        term_ids = vocab_indices.drop_null().to_numpy()
        features = (
            model.scales[term_ids]
            / np.sqrt(doc_terms.value_lengths().to_numpy())[row_ids]
        )

        def sum_by_row(values: np.ndarray) -> np.ndarray:
            return np.bincount(row_ids, values, len(doc_terms))

        log_odds = model.intercept + sum_by_row(model.weights[term_ids] * features)
        for factor in model.factors.T:
            weighted = factor[term_ids] * features
            log_odds += (sum_by_row(weighted) ** 2 - sum_by_row(weighted**2)) / 2
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return score_toxicity(hashed_terms(text))


def hashed_terms(text: Column | str) -> Column:
    """Return the distinct 32-bit hashes of a text's words and stems."""

    def hash_words_and_stems(words: Column) -> Column:
        stems = transform(words, lambda word: F.hash(substring(word, 1, _STEM_LENGTH)))
        return concat(transform(words, lambda word: F.hash(word)), stems)

    words = regexp_extract_all(lower(valid_utf8_or_empty(text)), lit(_WORD_PATTERN), 0)
    return array_distinct(let(words, hash_words_and_stems))


def _constant_model(base_rate: float) -> ToxicityModel:
    with np.errstate(divide="ignore"):
        log_odds = float(np.log(base_rate) - np.log1p(-base_rate))
    empty = np.empty(0)
    return ToxicityModel(
        log_odds, empty.astype(np.int32), empty, empty, np.empty((0, 0))
    )


def _feature_vectors(examples: DataFrame, scales: dict[int, float]) -> DataFrame:
    """Build feature vectors, encoding each known term as ``scale / sqrt(terms in the text)``."""
    vocabulary = list(map(str, scales))
    scaling_vector = Vectors.dense(list(scales.values()))
    stages = [
        CountVectorizerModel.from_vocabulary(vocabulary, "terms", "present"),
        Interaction(inputCols=["norm", "present"], outputCol="normed"),
        ElementwiseProduct(
            inputCol="normed", outputCol="features", scalingVec=scaling_vector
        ),
    ]
    pipeline_input = examples.selectExpr(
        "label",
        "CAST(terms AS array<string>) AS terms",
        "1 / sqrt(greatest(size(terms), 1)) AS norm",
    )
    return PipelineModel(stages).transform(pipeline_input).select("label", "features")


def _term_scales(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> dict[int, float]:
    """Select the vocabulary and return each term's feature scale, sorted by term hash.

    The optimizer uses one learning rate for all weights. A term's scale grows with its document
    frequency and, if significant, its absolute log odds ratio. Predictive terms are thus learned
    faster than the noise in thousands of rare ones, and common terms can still form interactions.
    """
    term_counts = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("texts"), F.sum("label").alias("in_toxic"))
        .filter("texts > 1")
    )
    total = n_toxic + n_clean
    doc_freq = col("texts")
    toxic_freq = col("in_toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_freq, total - doc_freq)
        - _log_likelihood(lit(n_toxic), lit(total))
    )
    odds_ratio = (toxic_freq / n_toxic + 1 / total) / (
        (doc_freq - toxic_freq) / n_clean + 1 / total
    )
    significant_g = when(g_statistic > _SIGNIFICANCE_THRESHOLD, g_statistic)
    confidence = 1 / (1 + exp((_SIGNIFICANCE_THRESHOLD - g_statistic) / 2))
    scale = doc_freq / (doc_freq + _COMMON_TERM_THRESHOLD) + 2 * confidence * F.abs(
        log(odds_ratio)
    )
    top_terms = term_counts.orderBy(
        significant_g.desc_nulls_last(), doc_freq.desc(), "term"
    ).limit(max_terms)
    return dict(sorted(top_terms.select("term", scale).collect()))


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of the trials at their observed success rate."""
    success_ll, failure_ll = (
        when(n > 0, n * log(n / trials)).otherwise(0)
        for n in (successes, trials - successes)
    )
    return success_ll + failure_ll
