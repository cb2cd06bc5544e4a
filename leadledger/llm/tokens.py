"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from leadledger.functions.text import WHITE_SPACE
from leadledger.llm.batches import slice_by_size
from leadledger.llm.expressions import valid_utf8_or_empty

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_MAX_BATCH_BYTES = 4 << 20
_WORD_BATCH_SIZE = 128
_MAX_CACHE_BYTES = 48 << 20
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256), [space.encode()[-1] for space in WHITE_SPACE]
)


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only documents exceeding ``max_length`` are split, and only
    the first piece may be short. Null or empty text yields just the EOS token. Duplicate rows yield
    duplicate pieces. The tokenizer is loaded on the driver and broadcast to the executors.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        tokenizer.to_str()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], _MAX_BATCH_BYTES):
                doc_ids, texts = batch[row_slice].columns
                pieces = [
                    piece
                    for doc_id, ids in zip(
                        doc_ids.to_pylist(), encoder.encode(texts), strict=True
                    )
                    for piece in _pieces(doc_id, np.append(ids, eos_id), max_length)
                ]
                yield pa.record_batch(list(zip(*pieces, strict=True)), _PIECE_SCHEMA)

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_or_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


class TextEncoder:
    """A tokenizer wrapper that caches token ids to avoid re-encoding repeated words.

    A byte-level tokenizer never merges a non-whitespace character with a following space, so texts
    are split into chunks at those boundaries. For other tokenizers, each text is a single chunk.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._chunks = self._ids = pa.array([], pa.large_binary())
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode non-null texts as token ids without adding special tokens."""
        if not _splits_before_spaces(self._tokenizer):
            return [self._tokenize(text.as_py()) for text in texts]
        text_offsets, data = _to_buffers(texts)
        space_offsets = np.flatnonzero(data[1:] == ord(" ")) + 1
        split_offsets = space_offsets[~_MAY_END_WHITE_SPACE[data[space_offsets - 1]]]
        chunk_offsets = np.sort(
            np.concatenate([text_offsets, split_offsets]), kind="stable"
        )
        chunks = _from_buffers(chunk_offsets, data).dictionary_encode()
        id_offsets, ids = _to_buffers(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        ends = id_offsets[np.searchsorted(chunk_offsets, text_offsets[1:-1])]
        return np.split(ids.view(ID_TYPE), ends // ID_TYPE.itemsize)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return token ids for distinct chunks, caching new ones if they fit (no eviction)."""
        merged = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        n_cached = len(self._chunks)
        ids = pa.concat_arrays(
            [self._ids, self._tokenize_chunks(merged.dictionary[n_cached:])]
        )
        if merged.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._chunks, self._ids = merged.dictionary, ids
        return ids.take(merged.indices[n_cached:])

    def _tokenize_chunks(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks in batches joined at word boundaries, then split the ids by chunk."""
        offsets, data = _to_buffers(chunks)
        boundaries = offsets[(0 < offsets) & (offsets < len(data))]
        must_split = (data[boundaries] != ord(" ")) | _MAY_END_WHITE_SPACE[
            data[boundaries - 1]
        ]
        must_split[::_WORD_BATCH_SIZE] = True
        batches = np.split(data, boundaries[must_split])
        ids = np.concatenate(
            [self._tokenize(batch.tobytes().decode()) for batch in batches]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return _from_buffers(token_offsets * ID_TYPE.itemsize, ids)

    def _tokenize(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(re.fullmatch("[!-~]+", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of an Arrow array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _pieces(doc_id: int | None, ids: np.ndarray, max_length: int) -> Iterator[tuple]:
    ends = range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
    for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
        yield doc_id, piece_index, start, end - start, ids[start:end].astype(
            ID_TYPE
        ).tobytes()
