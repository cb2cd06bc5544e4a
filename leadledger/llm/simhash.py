"""Detect and drop near-duplicate documents using SimHash.

Each fingerprint bit is a majority vote over the text's word shingle hashes, so similar texts have
a small Hamming distance (Charikar, 2002; Manku et al., 2007). Documents within the distance
threshold are linked, and each connected component forms a group. Clustering uses only fingerprints
and ids. Identical fingerprints share a node, so exact duplicates generate no extra pairs.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from leadledger.functions.quoting import quote_identifiers
from leadledger.llm.expressions import valid_utf8_or_empty
from leadledger.llm.hamming import FINGERPRINT_BITS, find_pairs_within_distance
from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.components import find_component_roots
from leadledger.operators.joins import left_join_lookup, with_group_aggregates

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle, including duplicates,
    votes with the XXH64 of its space-joined words; ties resolve to 0. Text with fewer than
    ``shingle_words`` words forms one shingle. Null text or text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary())
        return pa.array(
            (_compute_simhash(value.as_py(), shingle_words) for value in contents),
            pa.int64(),
        )

    return simhash_texts(valid_utf8_or_empty(text))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints within Hamming distance ``max_distance`` are linked. Texts without words get no
    special treatment, and duplicate rows fall into the same group.
    """
    grouped = _assign_groups(documents, col("doc_id"), shingle_words, max_distance)
    labelled = with_group_aggregates(
        grouped, ["group"], {"component_id": F.min("member")}
    )
    return labelled.selectExpr("member AS doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Hashes break ties, so exactly one
    of several duplicate rows remains. The text column is shuffled once, by id.
    """
    member_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )
    grouped = _assign_groups(documents, member_key, shingle_words, max_distance)
    canonical_keys = grouped.groupBy("group").agg(F.min("member").alias("member"))
    # Materialized fields are nullable. Match the join key's type to avoid reshuffling the text.
    member_key = member_key.cast(canonical_keys.schema["member"].dataType)
    dedup_window = Window.partitionBy("member").orderBy(
        xxhash64(col("row").cast("string"))
    )
    # Sort-merge join: too many keys remain to broadcast, and the window already sorted the rows.
    return (
        documents.select(
            member_key.alias("member"), struct(*quote_identifiers(documents.columns))
        )
        .toDF("member", "row")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(canonical_keys.hint("merge"), "member")
        .select("row.*")
    )


def _assign_groups(
    documents: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``member``, ``fingerprint`` and ``group`` (minimum connected fingerprint) per row."""
    hashed = materialize_columns(
        documents.select(member_key, simhash("text", shingle_words)).toDF(
            "member", "fingerprint"
        )
    )
    roots = find_component_roots(
        find_pairs_within_distance(hashed, max_distance), "one", "other"
    )
    joined = left_join_lookup(
        hashed, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return joined.selectExpr(
        "member", "fingerprint", "coalesce(root, fingerprint) AS group"
    )


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )
