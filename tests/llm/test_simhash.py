import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from leadledger.llm.hamming import find_pairs_within_distance
from leadledger.llm.queries import simhash_groups
from leadledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    read_input_rows,
    get_executed_plan,
    split_words,
)
from tests.support import count_broadcast_rows, table, collect_tuples


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 999), (1, 999), (2, 999), (2, 5), (3, 999), (5, 999)],
)
def test_pairs_within_distance_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    centres = [0, 2**63, 2**64 - 1, rng.getrandbits(64)]
    bits = [0, 1, 5, 20, 21, 31, 32, 33, 42, 50, 62, 63]
    values = [
        (rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(bits, n % 5))) - 2**63
        for n in range(300)
    ]
    fingerprints_df = table(spark, "fingerprint long", [(value,) for value in values])
    actual = collect_tuples(
        find_pairs_within_distance(fingerprints_df, max_distance, max_bucket)
    )
    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        pair
        for pair in combinations(sorted(set(values)), 2)
        if distance(*pair) <= max_distance
    ]


def test_fingerprint_variants_are_not_broadcast(spark):
    fingerprints_df = spark.range(1_000).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    pairs_df = find_pairs_within_distance(fingerprints_df, 2)
    assert count_broadcast_rows(pairs_df) == 0
    assert [distance(*pair) for pair in collect_tuples(pairs_df)] == [1] * 500


def test_simhash_groups_match_brute_force(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_input_rows(medium_dir)
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if distance(fingerprints[left_id], fingerprints[right_id]) <= 2:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    assert sorted(collect_tuples(simhash_groups(spark, medium_dir))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]


def test_groups_edge_case_rows(spark):
    actual = collect_tuples(
        near_duplicate_groups(make_documents(spark, EDGE_CASE_ROWS))
    )
    canonical_ids = {2: 1, 3: 1, 7: -8}
    assert Counter(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == Counter(
        (doc_id, reference_simhash(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_complete_row_per_group(
    spark, as_if_large, without_broadcasts
):
    duplicates = [(100 + n, "WORD") for n in range(200)]
    near_duplicate = (50, f"{LONG_TEXT} and a little more")
    corpus = make_documents(
        spark, [*EDGE_CASE_ROWS, *EDGE_CASE_ROWS[3:5], *duplicates, near_duplicate]
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert len(re.findall("Exchange .*member", get_executed_plan(deduplicated_df))) == 2
    assert Counter(row[:4] for row in collect_tuples(deduplicated_df)) == Counter(
        row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 7)
    )


def test_retained_document_ids_are_not_broadcast(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, [(n, f"word {n % 100}") for n in range(200)])
    )
    assert count_broadcast_rows(deduplicated_df) == 0
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(100))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
