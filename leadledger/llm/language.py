"""Span-level language identification.

A word's script determines its candidate languages, which are scored by character n-grams. The
Viterbi algorithm then finds the best label sequence for a text's words, with a penalty for each
language switch, so a quoted paragraph gets its own span but a loanword does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from leadledger.llm.batches import slice_by_size
from leadledger.llm.expressions import valid_utf8_or_empty
from leadledger.llm.scripts import (
    NGRAM_BUCKETS,
    NGRAM_LENGTHS,
    NO_NGRAM,
    SCRIPT_COUNT,
    Words,
    alphabet,
)

UNDETERMINED = "und"

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.05
# Interpolation weight of the background n-gram distribution (the mean over all languages).
_SMOOTHING = 0.01
# Maximum penalty, in nats, that a single word can contribute against a candidate language.
_MAX_WORD_EVIDENCE = 8.0
# Maximum size of a labelling batch, measured as text bytes times number of languages.
_MAX_BATCH_CELLS = 16 << 20
_MAX_BATCH_BYTES = 2 << 20

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class LanguageModel(NamedTuple):
    """Language names, with n-gram bucket log-probabilities and a script mask for each."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_model(documents: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model on the ``text`` of all rows with a non-null ``lang``, including duplicates.

    N-grams are hashed into a fixed number of buckets, so the model takes 0.5 MB per language
    regardless of corpus size. Languages whose texts contain no letters are dropped. Raises
    ``ValueError`` if there are more than ``max_languages`` distinct languages.
    """
    examples = documents.select(
        "lang", valid_utf8_or_empty("text").alias("text")
    ).where("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")
    counts = _feature_counts(examples, languages)
    nonempty_ids = np.flatnonzero(counts[:, :NGRAM_BUCKETS].any(axis=1))
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[nonempty_ids], [NGRAM_BUCKETS])
    )
    background = (ngram_freqs.sum(axis=0) + 1 / NGRAM_BUCKETS) / (len(nonempty_ids) + 1)
    log_probabilities = np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING * background)
    log_probabilities[:, NO_NGRAM] = 0
    return LanguageModel(
        [languages[language_id] for language_id in nonempty_ids],
        log_probabilities.astype(np.float32),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify(
    text: Column | str, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return a struct of the text's primary ``lang``, a ``score`` in [0, 1] and its ``spans``.

    Spans cover the whole text and have ``lang``, ``start`` and ``end``, with offsets in code
    points. The primary language is the one with the most letters, with ties broken by name. The
    score is its fraction of the letters times the model's confidence in those words.

    Words in a script that no language uses count towards no language, so a text with only such
    words scores 0. The result is ``und`` with score 0 and no spans if the text is null or has no
    letters, or if the model has no languages.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(
        (tuple(model), alphabet())
    )
    batch_bytes = min(
        _MAX_BATCH_BYTES, _MAX_BATCH_CELLS // max(len(model.languages), 1)
    )

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def identify_language(texts: pa.Array) -> pa.Array:
        model_fields, alphabet_tables = broadcast_model.value
        results = []
        for row_slice in slice_by_size(texts, batch_bytes):
            batch = texts[row_slice].to_pylist()
            results += _label_texts(
                batch,
                Words(batch, alphabet_tables),
                LanguageModel(*model_fields),
                switch_penalty,
            )
        return pa.array(results, _RESULT_TYPE)

    return identify_language(valid_utf8_or_empty(text))


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the state path that maximises the total score minus ``penalty`` per state change.

    ``scores`` holds the concatenated rows of sequences with the given ``lengths``. Decoding is
    vectorised across sequences, so the number of steps depends only on the longest one.
    """
    longest_first = np.argsort(-lengths)
    start_rows = (np.cumsum(lengths) - lengths)[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[longest_first], -steps)
    path_scores = scores.copy()
    for step, count in zip(steps, active_counts, strict=True):
        rows = start_rows[:count] + step
        previous = path_scores[rows - 1]
        path_scores[rows] += np.maximum(
            previous - previous.max(axis=1, keepdims=True), -penalty
        )
    path = path_scores.argmax(axis=1)
    within_penalty = path_scores >= path_scores.max(axis=1, keepdims=True) - penalty
    for step, count in zip(steps[::-1], active_counts[::-1], strict=True):
        rows = start_rows[:count] + (step - 1)
        rows = rows[within_penalty[rows, path[rows + 1]]]
        path[rows] = path[rows + 1]
    return path


def _feature_counts(examples: DataFrame, languages: list[str]) -> np.ndarray:
    """Return one row per language: n-gram bucket counts followed by word counts per script."""
    broadcast_alphabet = examples.sparkSession.sparkContext.broadcast(alphabet())

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                counts = _count_batch_features(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    broadcast_alphabet.value,
                )
                feature_ids = np.flatnonzero(counts)
                language_ids = np.full(len(feature_ids), languages.index(lang.as_py()))
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "feature": feature_ids,
                        "n": counts[feature_ids],
                    }
                )

    totals = (
        examples.mapInArrow(count_features, "language long, feature long, n long")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), NGRAM_BUCKETS + SCRIPT_COUNT))
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return counts


def _count_batch_features(
    texts: pa.Array, alphabet_tables: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    counts = np.zeros(NGRAM_BUCKETS + SCRIPT_COUNT, np.int64)
    for row_slice in slice_by_size(texts, _MAX_BATCH_BYTES):
        words = Words(texts[row_slice].to_pylist(), alphabet_tables)
        counts[NGRAM_BUCKETS:] += np.bincount(words.script, minlength=SCRIPT_COUNT)
        for _, _, buckets in words.ngram_blocks():
            counts[:NGRAM_BUCKETS] += np.bincount(
                np.concatenate(buckets), minlength=NGRAM_BUCKETS
            )
    counts[NO_NGRAM] = 0
    return counts


def _word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods per word and language, relative to each word's best candidate."""
    scores = np.empty((len(model.languages), len(words.script)), np.float32)
    for block, starts, buckets in words.ngram_blocks():
        for language_id, log_probs in enumerate(model.log_probabilities):
            scores[language_id, block] = np.add.reduceat(
                sum(log_probs[b] for b in buckets), starts
            )
    is_candidate = model.uses_script[:, words.script]
    is_unknown_script = ~is_candidate.any(axis=0)
    is_candidate[:, is_unknown_script], scores[:, is_unknown_script] = True, 0
    relative_scores = (
        scores - np.where(is_candidate, scores, -np.inf).max(axis=0)
    ) / len(NGRAM_LENGTHS)
    return np.where(
        is_candidate, np.maximum(relative_scores, -_MAX_WORD_EVIDENCE), -np.inf
    ).T


def _label_texts(
    texts: Sequence[str], words: Words, model: LanguageModel, penalty: float
) -> list[tuple]:
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages:
        return results
    scores = _word_scores(words, model)
    labels = viterbi(scores, words.counts, penalty)
    known_letters = words.length * model.uses_script.any(axis=0)[words.script]
    word_ends = np.cumsum(words.counts)
    for text_idx in np.flatnonzero(words.counts):
        word_slice = slice(
            word_ends[text_idx] - words.counts[text_idx], word_ends[text_idx]
        )
        letter_counts = np.bincount(labels[word_slice], known_letters[word_slice])
        primary = letter_counts.argmax()
        evidence = scores[word_slice][labels[word_slice] == primary].sum(
            axis=0, dtype=np.float64
        )
        odds = np.exp(evidence - evidence.max())
        score = (
            letter_counts[primary]
            / words.length[word_slice].sum()
            * odds[primary]
            / odds.sum()
        )
        spans = _build_spans(
            labels[word_slice],
            words.offset[word_slice],
            len(texts[text_idx]),
            model.languages,
        )
        results[text_idx] = (model.languages[primary], score, spans)
    return results


def _build_spans(
    labels: np.ndarray, offsets: np.ndarray, text_length: int, languages: list[str]
) -> list[tuple]:
    change_points = np.flatnonzero(np.diff(labels)) + 1
    boundaries = offsets[change_points].tolist()
    span_languages = (languages[labels[word_idx]] for word_idx in [0, *change_points])
    return list(
        zip(span_languages, [0, *boundaries], [*boundaries, text_length], strict=True)
    )
