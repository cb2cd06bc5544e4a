"""Unicode script lookup, word segmentation and hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

# Unicode ranges of the major scripts. Letters outside these ranges share a fallback script id.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_NO_LETTER, _OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

NGRAM_LENGTHS = (1, 3, 5)
_BUCKET_BITS = 17
NGRAM_BUCKETS = 1 << _BUCKET_BITS
NO_NGRAM = 0

_HASH_FACTOR = np.uint32(0x9E3779B1)
_WORD_BATCH_SIZE = 1 << 15


@cache
def alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build the lowercase and script lookup tables, both indexed by code point.

    The first covers letters and marks, the second only letters. All other entries are 0.
    """
    lowercase_table = np.zeros(sys.maxunicode + 1, np.uint32)
    script_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for code_point in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
            script_table[code_point] = _OTHER_SCRIPT if category == "L" else _NO_LETTER
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=_OTHER_SCRIPT + 1):
        for first, last in ranges:
            block = script_table[first : last + 1]
            block[block != _NO_LETTER] = script_id
    return lowercase_table, script_table


class Words:
    """Word segmentation of a batch of texts. A word is a run of letters in the same script.

    ``text`` (text index), ``offset`` (code point offset within that text), ``length`` and
    ``script`` have one entry per word. ``counts`` holds the word count of each text.
    """

    def __init__(
        self, texts: Sequence[str], lookup_tables: tuple[np.ndarray, np.ndarray]
    ) -> None:
        self._symbols, script_table = lookup_tables
        padding = " " * max(NGRAM_LENGTHS)
        self._codes = np.frombuffer(
            padding.join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self._scripts = script_table[self._codes]
        boundaries = np.flatnonzero(self._scripts[1:] != self._scripts[:-1]) + 1
        start_indices = np.flatnonzero(self._scripts[boundaries])
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]
        text_starts = np.cumsum([len(text) + len(padding) for text in ["", *texts]])
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.offset = self._starts - text_starts[self.text]
        self.length = self._ends - self._starts
        self.script = self._scripts[self._starts]

    def ngram_blocks(self) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """Yield the word slice, relative start offsets and n-gram buckets for each batch of words.

        There is one array per n-gram length, holding the hash bucket of the n-gram that ends at
        each position. N-grams include word boundaries but do not cross them.
        """
        context_size = max(NGRAM_LENGTHS)
        for batch_start in range(0, len(self._starts), _WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
            starts = self._starts[batch]
            span = slice(starts[0] - context_size, self._ends[batch][-1] + 1)
            buckets = _ngram_buckets(
                self._symbols[self._codes[span]], self._scripts[span]
            )
            yield batch, starts - starts[0], [
                bucket_ids[context_size:] for bucket_ids in buckets
            ]


def _ngram_buckets(symbols: np.ndarray, scripts: np.ndarray) -> Iterator[np.ndarray]:
    is_ngram_end = scripts != _NO_LETTER
    is_ngram_end[1:] |= scripts[:-1] != _NO_LETTER
    # A letter in the last position starts a word that belongs to the next batch.
    is_ngram_end[-1] = scripts[-1] == _NO_LETTER
    prefix_hashes = np.zeros_like(symbols)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (prefix_hashes + symbols + np.uint32(1)) * _HASH_FACTOR
        if length in NGRAM_LENGTHS:
            yield np.where(
                is_ngram_end, hashes >> (32 - _BUCKET_BITS), NO_NGRAM
            ).astype(np.intp)
        prefix_hashes[1:] = np.where(
            symbols[:-1], hashes[:-1] ^ (hashes[:-1] >> 15), _HASH_FACTOR
        )
