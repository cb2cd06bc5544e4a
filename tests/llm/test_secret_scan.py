"""Secret scanning tests. All credentials are fake and grant no access."""

import base64
import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm.checksums import is_bech32
from leadledger.llm.queries import secret_findings
from leadledger.llm.secret_scan import (
    RULES,
    SHAPE_RULES,
    Scanner,
    redact_text,
    find_secret_spans,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents, read_input_rows
from tests.support import collect_tuples

FRAGMENTS = [
    *"""="':  \n😀KſA""",
    *"token TOKEN= passwd: Secret api_key apiKey= to en ecret AKIA akia B2B2B2 short".split(),
    "0123456789abcdef",
    "f" * 15,
]


def reference_scan(text):
    """Apply the shape rules by running each pattern over the full text, without a prefilter."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def with_checksum(body):
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    crc = zlib.crc32(body)
    return body.decode() + "".join(
        digits[crc // 62**power % 62] for power in range(5, -1, -1)
    )


def make_jwt(header):
    return f"{base64.urlsafe_b64encode(header).decode().rstrip('=')}.e30.{'x' * 20}"


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert Scanner(SHAPE_RULES).spans(text) == reference_scan(text)


@pytest.mark.parametrize(
    ("kind", "real", "lookalike"),
    [
        ("github", "ghp_" + with_checksum(b"MadeUp" * 5), "ghp_" + "MadeUp" * 6),
        ("npm", "npm_" + with_checksum(b"Sample" * 5), "npm_" + "Sample" * 6),
        ("jwt", make_jwt(b'{"alg":"HS256"}'), make_jwt(b'{"alg" broken')),
        (
            "private_key",
            "-----BEGIN EC PRIVATE KEY-----\nmade-up\n-----END EC PRIVATE KEY-----",
            "-----BEGIN PUBLIC KEY-----\nmade-up\n-----END PUBLIC KEY-----",
        ),
    ],
)
def test_detects_only_tokens_that_pass_validation(kind, real, lookalike):
    assert Scanner(RULES).spans(f"😀 {real} and {lookalike}") == [
        (kind, 2, 2 + len(real), 2)
    ]


def test_bech32_checksums():
    assert is_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw") and is_bech32(
        "A12UEL5L"
    )
    assert not is_bech32("A12UEL5Q")
    assert Scanner(RULES).spans("AGE-SECRET-KEY-1" + "Q" * 58) == []


def test_scan_and_redaction_handle_edge_cases_and_secret_at_end_of_long_text(spark):
    text_with_secret = f'{LONG_TEXT} token = "{"ab" * 20}";'
    corpus = make_documents(spark, [*EDGE_CASE_ROWS, (20, text_with_secret)])
    actual = collect_tuples(
        corpus, "text", find_secret_spans("text"), redact_text("text")
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    for text, spans, redacted in actual:
        assert spans == reference_scan(text or "")
        assert redacted == (
            f'{LONG_TEXT} token = "[REDACTED]";' if text == text_with_secret else text
        )
    assert (
        collect_tuples(
            make_documents(spark, []), find_secret_spans("text"), redact_text("text")
        )
        == []
    )


def test_secret_findings_match_reference_scan(spark, medium_dir):
    expected = []
    for row in read_input_rows(medium_dir):
        spans = reference_scan(row["text"])
        serialized_spans = ",".join(":".join(map(str, span[:3])) for span in spans)
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert sorted(collect_tuples(secret_findings(spark, medium_dir))) == sorted(
        expected
    )
