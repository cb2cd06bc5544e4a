"""Tests for chat transcript formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from leadledger.llm.chat import format_conversations, parse_turns, extract_loss_texts
from tests.llm.corpus import LONG_TEXT, uses_python_worker, with_clashing_columns
from tests.support import table, collect_tuples

FRAGMENTS = [
    *"<|>\\\nn😀 ",
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<\\|",
    "assistant",
]


def make_turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(table(spark, schema, rows))


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 30, "assistant", "😀"),
        (1, 10, "user", "Hi"),
        (1, 40, "assistant", "a<|b"),
        (1, 20, "user", None),
    ]
    formatted = format_conversations(make_turns(spark, rows))
    transcript = (
        "<|im_start|>user\nHi<|im_sep|><|im_end|>\n"
        "<|im_start|>assistant\n😀<|im_sep|>a<\\|b<|im_end|>\n"
    )
    assert collect_tuples(formatted) == [(1, 0, transcript, [(62, 1), (73, 5)])]
    assert not uses_python_worker(formatted)


def test_random_turns_round_trip(spark, either_size):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(200)]),
            rng.choice([None, *range(30)]),
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            rng.choice([None, random_text(), random_text()]),
        )
        for _ in range(600)
    ]
    rows += [*rows[:30], (500, 0, "assistant", LONG_TEXT)]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    formatted = format_conversations(make_turns(spark, rows), turns_per_part=50)
    parsed_cols = [
        parse_turns("transcript"),
        extract_loss_texts("transcript", "loss_spans"),
    ]
    actual = defaultdict(list)
    for conv_id, turns, loss_texts in collect_tuples(
        formatted.orderBy("part"), "conv_id", *parsed_cols
    ):
        assert len(turns) <= 50
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        actual[conv_id] += map(tuple, turns)
    assert actual == expected


def test_empty_input_returns_no_transcripts(spark):
    assert format_conversations(make_turns(spark, [])).collect() == []
