"""Tests for language identification, using synthetic languages defined by their alphabets."""

from itertools import pairwise, product

import numpy as np
import pytest

from leadledger.llm.language import fit_language_model, identify, viterbi
from leadledger.llm.queries import languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    read_input_rows,
    generate_text,
)
from tests.support import collect_tuples

ALPHABETS = {"aa": "aeioulmnrst", "bb": "aeiybdgkpzw", "cy": "абвгдежзикл"}


def generate_language_text(lang, num_words, seed=-1):
    return generate_text(f"{lang}{seed}", num_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    return fit_language_model(
        make_documents(spark, [*rows, (98, "123", "digits"), (99, "qqq", None)])
    )


def identify_languages(spark, model, *texts):
    corpus = make_documents(spark, list(enumerate(texts)))
    return [
        result
        for _, result in sorted(
            collect_tuples(corpus, "doc_id", identify("text", model))
        )
    ]


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
def test_viterbi_finds_optimal_path(penalty):
    def score_path(emissions, path):
        return emissions[range(len(path)), path].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    lengths = np.array([3, 0, 6, 1, 6, 2, 0, 5] * 3)
    scores = np.random.default_rng(1).integers(-4, 1, (lengths.sum(), 3)).astype(float)
    scores[::4, 1] = -np.inf
    split_indices = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi(scores, lengths, penalty), split_indices)
    for emissions, path in zip(np.split(scores, split_indices), paths, strict=True):
        all_paths = product(range(3), repeat=len(emissions))
        assert score_path(emissions, path) == max(
            score_path(emissions, np.array(p, int)) for p in all_paths
        )


def test_spans_split_on_passages_but_not_loanwords(spark, model):
    first = generate_language_text("aa", 60)
    second = generate_language_text("bb", 20)
    third = generate_language_text("cy", 1)
    mixed_text = f"😀 {first} {second} {third}!"
    mixed_result, loanword_result = identify_languages(
        spark, model, mixed_text, f"{first} zkbdgpw {first}"
    )
    assert mixed_result.spans == [
        ("aa", 0, mixed_text.index(second)),
        ("bb", mixed_text.index(second), mixed_text.index(third)),
        ("cy", mixed_text.index(third), len(mixed_text)),
    ]
    letter_fraction = sum(map(str.isalpha, first)) / sum(map(str.isalpha, mixed_text))
    assert (mixed_result.lang, mixed_result.score) == (
        "aa",
        pytest.approx(letter_fraction),
    )
    assert [span.lang for span in loanword_result.spans] == ["aa"]


def test_unseen_letters_fall_back_to_unicode_script(spark, model):
    cyrillic, unknown = identify_languages(spark, model, "ЮЯЩ", "语言")
    assert model.languages == ["aa", "bb", "cy"]
    assert (cyrillic.lang, cyrillic.score, unknown.lang, unknown.score) == (
        "cy",
        1,
        "aa",
        0,
    )


def test_handles_edge_case_rows(spark):
    corpus = make_documents(spark, EDGE_CASE_ROWS)
    actual = collect_tuples(
        corpus, "text", identify("text", fit_language_model(corpus))
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    for text, result in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert result == (
            ("en", 1, [("en", 0, len(text))]) if has_letter else ("und", 0, [])
        )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_corpus = make_documents(spark, [])
    model = fit_language_model(empty_corpus)
    assert identify_languages(spark, model, "word") == [("und", 0, [])]
    assert collect_tuples(empty_corpus, identify("text", model)) == []


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            make_documents(spark, [(n, "word", str(n)) for n in range(3)]),
            max_languages=2,
        )


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_input_rows(medium_dir)}
    predictions = languages(spark, medium_dir).collect()
    correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert np.mean(correct) > 0.97
