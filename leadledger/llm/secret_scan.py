"""Detect and redact credentials in text.

A single Aho-Corasick automaton finds the keywords of all rules. Each rule's regex runs only at the
offsets where one of its keywords starts. Matches must then pass the rule's validator, which
verifies the checksum of tokens that embed one. Scanning is row-wise and requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from leadledger.llm.checksums import ends_in_base62_crc32, has_signing_header, is_bech32
from leadledger.llm.expressions import valid_utf8_or_empty

# Hex keys have no prefix, so this placeholder keyword matches any 32 lowercase hex digits.
HEX_DIGITS = "0" * 32


class Rule(NamedTuple):
    """A secret detection rule. Every match of ``pattern`` must start with one of the ``keywords``.

    Keywords are ASCII and case-insensitive. The secret is the pattern's trailing ``value`` group,
    or the whole match if there is none, and is reported only if ``is_valid`` accepts it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


class Span(NamedTuple):
    """Zero-based code point offsets of a match and the secret within it. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    secret_start: int


# Heuristic, pattern-only rules: credential assignments, access key ids and hex keys.
SHAPE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 8,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda key: len(key) >= 16),
    Rule("hex", (HEX_DIGITS,), r"[0-9a-f]{32,}"),
)

# Rules for the published formats of widely used credentials.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        ends_in_base62_crc32,
    ),
    Rule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", ends_in_base62_crc32),
    Rule(
        "age", ("AGE-SECRET-KEY-1",), r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}", is_bech32
    ),
    Rule(
        "jwt", ("eyJ",), r"(?<![\w-])eyJ[\w-]+\.[\w-]+\.[\w-]{16,}", has_signing_header
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----[^-]+(?:-[^-]+)*-----END \1-----",
    ),
)
RULES = SHAPE_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(Span._fields, pa.int64()) | {"kind": pa.string()})
)
_HEX_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)


def find_secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return detected secrets as an array of ``Span`` structs, ordered by start and then by rule.

    Each rule's matches are leftmost and non-overlapping, including those that fail validation.
    Spans from different rules may overlap. Null or empty text returns an empty array.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        scanner = Scanner(rules)
        return pa.array([scanner.spans(value.as_py()) for value in texts], _SPANS_TYPE)

    return find_secrets(valid_utf8_or_empty(text))


def redact_text(
    text: Column | str, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> Column:
    """Replace each secret with ``mask``, merging overlapping secrets. Nulls are preserved."""

    @arrow_udf("string")
    def redact_secrets(texts: pa.Array) -> pa.Array:
        scanner = Scanner(rules)
        masked = (
            scanner.redact(value.as_py(), mask) if value.is_valid else None
            for value in texts
        )
        return pa.array(masked, texts.type)

    return redact_secrets(make_valid_utf8(text))


class Scanner:
    """A secret scanner that holds the compiled rules for one task."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for keyword in {keyword.lower() for rule in rules for keyword in rule.keywords}:
            self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        hits = self._keyword_starts(text)
        spans = []
        for rule, pattern in self._rules if hits else ():
            cursor = 0
            for start in sorted(
                pos for keyword in rule.keywords for pos in hits[keyword.lower()]
            ):
                if start >= cursor and (match := pattern.match(text, start)):
                    cursor = match.end()
                    group = pattern.groupindex.get("value", 0)
                    if rule.is_valid(match[group]):
                        spans.append(Span(rule.kind, start, cursor, match.start(group)))
        return sorted(spans, key=lambda span: span.start)

    def redact(self, text: str, mask: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (span.secret_start, span.end) for span in self.spans(text)
        ):
            if start >= cursor:
                parts += text[cursor:start], mask
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _keyword_starts(self, text: str) -> dict[str, list[int]]:
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        starts = defaultdict(list)
        for normalized in (ascii_bytes.lower(), ascii_bytes.translate(_HEX_AS_ZERO)):
            for end_index, keyword in self._automaton.iter(normalized.decode()):
                starts[keyword].append(end_index + 1 - len(keyword))
        return starts
