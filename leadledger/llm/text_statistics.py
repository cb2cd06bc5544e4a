"""Text statistics computed with native Spark expressions, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from leadledger.llm.expressions import has_word, let, valid_utf8_or_empty, words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_BLOCK_SIZE_BITS = 6


def text_statistics(text: Column | str, ngram_size: int = 8) -> Column:
    """Return a struct of word, character and line counts, all 0 for null or empty text.

    - ``n_words``: total words.
    - ``n_fresh_words``: distinct words per 64-word block, summed over blocks.
    - ``word_chars``: code points in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_capitals``: uppercase letters.
    - ``n_lines``: lines containing a word.
    - ``n_dup_lines``: lines containing a word that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any repeated n-gram of ``ngram_size`` words.

    Words and n-grams are compared by their 64-bit hashes.
    """

    def compute_stats(parsed: Column) -> Column:
        text = parsed["text"]
        tokens = parsed["words"]
        lines = parsed["lines"]

        def build_struct(hashes: Column) -> Column:
            counts = {
                "n_words": size(tokens),
                "n_fresh_words": size(
                    array_distinct(transform(hashes, _salt_with_block_index))
                ),
                "word_chars": F.length(array_join(tokens, "")),
                "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
                "n_capitals": regexp_count(text, lit(_UPPERCASE_PATTERN)),
                "n_lines": size(lines),
                "n_dup_lines": size(lines) - size(array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(hashes, ngram_size),
            }
            return struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )

        return let(transform(tokens, lambda word: xxhash64(word)), build_struct)

    valid_text = valid_utf8_or_empty(text)
    lines = F.filter(split(valid_text, "\n"), has_word)
    return let(
        struct(
            valid_text.alias("text"), words(text).alias("words"), lines.alias("lines")
        ),
        compute_stats,
    )


def _salt_with_block_index(word: Column, place: Column) -> Column:
    return word.bitwiseXOR(shiftright(place, _BLOCK_SIZE_BITS))


def _count_repeated_words(hashes: Column, ngram_size: int) -> Column:
    def count_covered_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("run"), i.alias("start"))
        )
        starts = let(sort_array(indexed), _repeated_ngram_starts)
        all_unique = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_unique, 0).otherwise(
            let(starts, lambda s: _union_length(s, ngram_size))
        )

    positions = sequence(lit(1), size(hashes) - (ngram_size - 1))
    ngrams = transform(
        positions, lambda pos: xxhash64(F.slice(hashes, pos, ngram_size))
    )
    return when(size(hashes) > ngram_size, let(ngrams, count_covered_words)).otherwise(
        0
    )


def _repeated_ngram_starts(by_run: Column) -> Column:
    """Return the start offsets of repeated n-grams in ascending order.

    ``by_run`` must be sorted by n-gram hash so that duplicates are adjacent.
    """

    def is_repeated(entry: Column, index: Column) -> Column:
        return entry.run.isin(get(by_run, index - 1).run, get(by_run, index + 1).run)

    return sort_array(F.filter(by_run, is_repeated).start)


def _union_length(starts: Column, width: int) -> Column:
    """Return the length of the union of fixed-width intervals, given their sorted start offsets."""
    lengths = transform(
        starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(width))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
