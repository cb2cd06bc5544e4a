"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    split,
    transform,
)

# Words are delimited by ASCII whitespace.
_SPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_SPACE}]+"
_WORD_END_PATTERN = f"(?<=[^{_SPACE}])(?=[{_SPACE}])"


def valid_utf8_or_empty(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(valid_utf8_or_empty(text), lit(_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def has_word(text: Column | str) -> Column:
    return valid_utf8_or_empty(text).rlike(_WORD_PATTERN)


def truncate_words(text: Column | str, max_words: Column) -> Column:
    """Truncate the text after ``max_words`` words, preserving whitespace."""
    return array_join(
        F.slice(split(text, _WORD_END_PATTERN), 1, max_words.cast("int")), ""
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression used inside a higher-order function's lambda is re-evaluated for every element.
    Binding it to a lambda variable prevents this, even if the optimizer collapses projections.
    """
    return transform(array(value), lambda bound: body(bound))[0]
