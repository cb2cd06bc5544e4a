from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from leadledger.llm.mixing import MixConfig, mix, plan_mix, round_robin_weights
from leadledger.operators.checkpoints import materialize_columns
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support import count_broadcast_rows, table, collect_tuples

SOURCES = ["big"] * 12 + ["Z", "a", "ä", "ä", "😀", "￮", None, None]
ROWS = [
    (n, generate_text(n, n % 37), "en", SOURCES[n % len(SOURCES)]) for n in range(600)
]


def make_weights(spark, **weights):
    return table(spark, "source string, weight double", list(weights.items()))


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - 2 * sum(
            sizes[name] for name in capped
        )
        per_weight = remaining / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {
            n: 2 * sizes[n] if n in capped else per_weight * weights[n] for n in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 2 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def test_plan_matches_reference_implementation(spark):
    corpus = make_documents(spark, ROWS)
    sort_keys = dict(
        collect_tuples(corpus, "doc_id", xxhash64(lit(0), "doc_id", "text"))
    )
    docs_by_source = defaultdict(list)
    for doc_id, text, _, source in sorted(ROWS, key=lambda row: sort_keys[row[0]]):
        docs_by_source[source].append((doc_id, len(split_words(text))))
    sizes = {
        source: sum(size for _, size in docs) for source, docs in docs_by_source.items()
    }
    sources = [*sorted(filter(None, sizes)), None]
    targets = reference_targets(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)}
    )
    expected = Counter()
    for source, docs in docs_by_source.items():
        budget = int(targets[source] + Fraction(1, 2))
        for doc_id, size in docs * 2:
            expected[doc_id] += min(size, budget)
            budget -= min(size, budget)

    plan = plan_mix(
        corpus.repartition(5), round_robin_weights(corpus, (5, 2, 1))
    ).collect()
    assert {row.doc_id: row.taken for row in plan} == expected and len(plan) == len(
        ROWS
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))


def test_mix_matches_budgets_and_truncates_at_most_one_text_per_source(spark):
    corpus = make_documents(spark, ROWS)
    mixed = mix(
        corpus,
        make_weights(spark, big=3, a=1, Z=0, absent=9),
        MixConfig(0.5, max_epochs=4),
    )
    assert mixed.columns == corpus.columns
    word_counts = Counter()
    truncations = Counter()
    total_words = sum(len(split_words(row[1])) for row in ROWS)
    for doc_id, text, source in collect_tuples(mixed, "doc_id", "text", "source"):
        assert ROWS[doc_id][1].startswith(text)
        word_counts[source] += len(split_words(text))
        truncations[source] += text != ROWS[doc_id][1]
    assert word_counts == {
        "big": int(total_words * 3 / 8 + 0.5),
        "a": int(total_words / 8 + 0.5),
    }
    assert max(truncations.values()) == 1


def test_mix_does_not_broadcast_document_level_rows(spark, monkeypatch):
    broadcast_counts = []

    def materialize_spy(df):
        broadcast_counts.append(count_broadcast_rows(df))
        return materialize_columns(df)

    monkeypatch.setattr("leadledger.llm.mixing.materialize_columns", materialize_spy)
    corpus = make_documents(spark, [(n, "two words") for n in range(2_000)])
    assert materialize_spy(mix(corpus, make_weights(spark, web=1))).count() == 3_000
    assert max(broadcast_counts) < 20


def test_budget_is_split_evenly_across_duplicate_rows(spark):
    corpus = make_documents(spark, [(1, "a b c d e")] * 3)
    assert (
        collect_tuples(plan_mix(corpus, make_weights(spark, web=1)), "target", "taken")
        == [(22.5, 7)] * 3
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "blank", "empty"]
)
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    corpus = make_documents(spark, rows)
    plan = plan_mix(corpus, round_robin_weights(corpus, (5, 2, 1))).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    assert Counter((row.doc_id, row["size"]) for row in plan) == expected_sizes
    assert all(0 <= row.taken <= 2 * row["size"] for row in plan)
    assert sum(row.taken - 1.5 * row["size"] for row in plan) == pytest.approx(0, abs=2)
