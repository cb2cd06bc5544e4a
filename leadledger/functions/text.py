"""Unicode-aware string column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    regexp_like,
    sha2,
    struct,
    to_json,
    try_element_at,
    unhex,
)

from leadledger.functions.quoting import quote_identifiers, sql_literal_list

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(value: Column | str) -> Column:
    """Strip surrounding whitespace. Unlike ``trim``, this includes tabs and no-break spaces."""
    return btrim(value, lit(WHITE_SPACE))


def contains_any(value: Column | str, words: Iterable[str]) -> Column:
    """Return whether the text contains any of the words, ignoring case. Never returns null."""
    pattern = "|".join(re.escape(word) for word in words)
    if not pattern:
        return lit(False)
    return coalesce(regexp_like(value, lit(f"(?iu){pattern}")), lit(False))


def equals_ignoring_case(value: Column | str, word: str) -> Column:
    return regexp_like(value, lit(rf"(?iu)^{re.escape(word)}\z"))


def map_values(value: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Look up a value in a small mapping, returning ``default`` for null or unmapped values."""
    entries = sql_literal_list(text for entry in mapping.items() for text in entry)
    return coalesce(try_element_at(expr(f"map({entries})"), value), lit(default))


def label(name: str, if_null: str) -> Column:
    """Cast a grouping key to a display string, using ``if_null`` for the null group."""
    return coalesce(col(name).cast("string"), lit(if_null))


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, to shuffle or store in place of their values.

    Nulls match each other and differ from every string. The hash ignores column order and null
    columns, so it is stable across schema changes between exports.
    """
    row_json = to_json(
        struct(*quote_identifiers(sorted(columns))), {"ignoreNullFields": "true"}
    )
    return unhex(sha2(row_json, 256))
