import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from leadledger.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    weighted_signatures,
    word_frequencies,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    uses_python_worker,
    split_words,
)
from tests.support import table, collect_tuples

NUM_SAMPLES = 16


def compute_signatures(spark, bags):
    df = table(
        spark,
        "id int, bag array<struct<term:long,weight:double>>",
        [(bag_id, list(bag.items())) for bag_id, bag in enumerate(bags)],
    )
    signatures = weighted_signatures(df, ["id"], col("bag"), NUM_SAMPLES)
    return [signature for _, signature in sorted(collect_tuples(signatures))]


def reference_sample(bag, salt):
    """Return the (term, step) selected by unoptimised consistent weighted sampling."""

    def hash64(value):
        return xxh64_intdigest(value.to_bytes(8, "little"), 42)

    def draw_candidate(term):
        bits, uniforms = hash64(hash64(term) ^ salt), []
        for width in (14, 24, 13, 13):
            bits, low_bits = divmod(bits, 2**width)
            uniforms.append((low_bits + 0.5) / 2**width)
        r = -math.log(uniforms[0] * uniforms[1])
        c = -math.log(uniforms[2] * uniforms[3])
        beta = -math.log(uniforms[0]) / r
        step = math.floor(math.log(bag[term]) / r + beta)
        return c / (math.exp(r * (step - beta)) * math.exp(r)), term, step

    return min(map(draw_candidate, bag))[1:]


def test_signature_collisions_match_reference_implementation(spark):
    rng = random.Random(1)
    weights = [0.01, 0.4, 1, 1, 1, 2, 3, 50]
    bags = [
        {term: rng.choice(weights) for term in rng.sample(range(120), size)}
        for size in [1, 2, 5, 30, 100, 120] * 5
    ]
    salt_rng = random.Random(0)
    for actual in zip(*compute_signatures(spark, bags), strict=True):
        salt = salt_rng.getrandbits(63)
        expected = [reference_sample(bag, salt) for bag in bags]
        assert (
            len(set(zip(actual, expected, strict=True)))
            == len(set(actual))
            == len(set(expected))
        )


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    cases = [
        ([1, 1, 0], [0, 1, 1]),
        ([9, 1], [1, 9]),
        ([0.2, 5], [0.6, 4]),
        ([1] * 90, [2] * 90),
    ]
    num_trials = 400
    bags = [
        {1_000 * trial + term: weight for term, weight in enumerate(weights)}
        for case in cases
        for trial in range(num_trials)
        for weights in case
    ]
    signatures = iter(compute_signatures(spark, bags))
    for left, right in cases:
        collision_rate = np.mean(
            [np.equal(next(signatures), next(signatures)) for _ in range(num_trials)]
        )
        similarity = sum(map(min, left, right)) / sum(map(max, left, right))
        assert collision_rate == pytest.approx(similarity, abs=0.02)


def test_word_frequencies_count_every_word(spark):
    actual = collect_tuples(
        make_documents(spark, EDGE_CASE_ROWS), "text", word_frequencies("text")
    )
    for text, terms in actual:
        assert sorted(term.weight for term in terms) == sorted(
            Counter(split_words(text)).values()
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    def build_signatures(rows):
        return weighted_signatures(
            make_documents(spark, rows), ["doc_id"], word_frequencies("text"), 8
        )

    actual = dict(collect_tuples(build_signatures(EDGE_CASE_ROWS)))
    assert set(actual) == {row[0] for row in EDGE_CASE_ROWS}
    assert actual[1] == actual[2] == actual[3] and actual[7] == actual[-8]
    assert all(set(actual[1]).isdisjoint(actual[doc_id]) for doc_id in (4, 5, 6, None))
    assert build_signatures([]).collect() == []
    assert not uses_python_worker(build_signatures(EDGE_CASE_ROWS))


def test_signature_similarity_and_hex_encoding(spark):
    df = table(spark, "a array<int>, b array<int>", [([1, -1, 3, 255], [1, 2, 3, 255])])
    assert collect_tuples(
        df, signature_similarity("a", "b"), signature_to_hex("a")
    ) == [(0.75, "00000001FFFFFFFF00000003000000FF")]
