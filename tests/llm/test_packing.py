import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from leadledger.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from leadledger.llm.queries import packed_pieces
from leadledger.llm.tokens import (
    ID_TYPE,
    TextEncoder,
    tokenize_into_pieces,
    tokenizer_file,
)
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_input_rows
from tests.support import table, collect_tuples

FRAGMENTS = [
    *" \n\t\r\xa0\x85 　\x1c'.1àé😀语",
    "  ",
    "the",
    " the",
    "s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    base_tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return base_tokenizer, TextEncoder(base_tokenizer)


def reference_pieces(tokenizer, doc_id, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    end_offsets = range(len(ids), 0, -capacity)[::-1]
    for piece_index, end in enumerate(end_offsets):
        start = max(end - capacity, 0)
        yield doc_id, piece_index, start, end - start, np.array(
            ids[start:end], ID_TYPE
        ).tobytes()


def checked_sequence_lengths(packed, capacity):
    """Return sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_cached_encoding_matches_base_tokenizer(encoders, texts):
    base_tokenizer, encoder = encoders
    actual = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = base_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@given(st.lists(st.integers(1, 30)))
def test_every_piece_is_in_one_bin_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(i for indices in bins for i in indices) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in indices) <= 30 for indices in bins)


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    lengths = [4, 4, 3, 3, 3, 3]
    bins = [[lengths[i] for i in indices] for indices in best_two_fit(lengths, 10)]
    assert bins == [[4, 3, 3], [4, 3, 3]]


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(best_two_fit([3, length], 10))


def test_packing_preserves_token_ids_for_edge_case_rows(spark, tokenizer):
    pieces = tokenize_into_pieces(
        make_documents(spark, EDGE_CASE_ROWS), tokenizer_file(), max_length=256
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "7 AS offset", "8 AS lot"), 256, pool_size=100
    ).cache()
    expected = [
        piece
        for row in EDGE_CASE_ROWS
        for piece in reference_pieces(tokenizer, *row[:2], 256)
    ]
    assert Counter(collect_tuples(packed, *pieces.columns)) == Counter(expected)
    sequences = dict(collect_tuples(assemble_sequences(packed), "sequence_id", "ids"))
    assert sorted(checked_sequence_lengths(packed.collect(), 256)) == sorted(
        len(s) // 4 for s in sequences.values()
    )
    assert all(
        sequences[r.sequence_id].startswith(r.ids, 4 * r.offset)
        for r in packed.collect()
    )
    packed.unpersist()


@pytest.mark.parametrize(("epochs", "most_together"), [(1, 3), (3, 1)])
def test_copies_from_different_epochs_are_packed_separately(
    spark, epochs, most_together
):
    rows = [
        (doc_id, 1 + doc_id % 40)
        for doc_id in range(200)
        for _ in range(1 + doc_id % 3)
    ]
    pieces = table(spark, "doc_id long, length long", rows)
    packed = pack_pieces(pieces, 100, pool_size=101, epochs=epochs).collect()
    assert Counter(row[:2] for row in packed) == Counter(rows)
    assert sum(checked_sequence_lengths(packed, 100)) == sum(
        length for _, length in rows
    )
    assert (
        max(Counter((row.doc_id, row.sequence_id) for row in packed).values())
        == most_together
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, as_if_large):
    duplicates = spark.range(0, 6_400, numPartitions=64).selectExpr(
        "7L AS doc_id", "10L AS length"
    )
    partition_sizes = dict(
        collect_tuples(pack_pieces(duplicates).groupBy(spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 6_400 and max(partition_sizes) < 6_400 / 3


def test_input_sorted_by_length_is_packed_efficiently(spark):
    pieces = spark.range(0, 8_000, numPartitions=8).selectExpr(
        "id", "if(id < 4000, 7, 3) length"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        assert (
            len(checked_sequence_lengths(pack_pieces(pieces, 10).collect(), 10)) < 4_100
        )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), tokenizer_file())
        ).collect()
        == []
    )


def test_packed_pieces_match_reference_and_fill_sequences(spark, medium_dir, tokenizer):
    packed = packed_pieces(spark, medium_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece, zlib.crc32(ids))
        for row in read_input_rows(medium_dir)
        for *piece, ids in reference_pieces(tokenizer, row["doc_id"], row["text"], 2048)
    )
    lengths = checked_sequence_lengths(packed, 2048)
    assert len(lengths) <= sum(lengths) / 2048 + 2
