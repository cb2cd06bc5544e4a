"""Find all pairs of 64-bit fingerprints within a Hamming distance, using deletion variants.

Fingerprints are split into ``k // 2 + 1`` segments. If two differ in at most k bits, some segment
differs in at most one: it matches exactly, or matches once that bit is made a wildcard. Each
segment is therefore indexed as is and once per wildcard, matching entries are joined, and the full
fingerprints are compared. Segments are about twice as long as exact matching would allow, which
yields far fewer false-positive candidates (Zhang et al., "HmSearch", 2013).
"""

from __future__ import annotations

from itertools import pairwise
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, coalesce, col, explode, expr, inline, when

from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.skew import get_shuffle_partitions

FINGERPRINT_BITS = 64


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int | None = None
) -> DataFrame:
    """Return each pair of distinct fingerprints within the distance once, as ``one`` and ``other``.

    The ``fingerprint`` column is deduplicated first. When more than ``max_bucket_size`` values
    share a segment, as with near-duplicate texts, pairwise comparison would be quadratic. These
    look up every value within the distance instead, which is also exact and has a fixed cost per
    fingerprint. The default threshold is the break-even point between the two strategies.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    max_bucket_size = (
        max_bucket_size
        or sum(comb(FINGERPRINT_BITS, flips) for flips in range(max_distance + 1)) // 2
    )
    segments = _segment_bit_ranges(max_distance)
    deduplicated = materialize_columns(fingerprints.select("fingerprint").distinct())
    skewed = materialize_columns(
        _fingerprints_in_oversized_buckets(deduplicated, segments, max_bucket_size)
    )
    non_skewed = deduplicated.join(skewed, "fingerprint", "left_anti")
    return _find_pairs_by_join(non_skewed, segments, max_distance).union(
        _find_pairs_by_lookup(skewed, non_skewed, max_distance)
    )


def _find_pairs_by_join(
    df: DataFrame, segments: list[range], max_distance: int
) -> DataFrame:
    """Self-join on deletion variants. A wildcard only matches pairs that differ at that bit."""
    variants = [
        (index, _bit_mask(segment), _bit_mask(wildcard))
        for index, segment in enumerate(segments)
        for wildcard in [(), *zip(segment)]
    ]
    entries = df.select(
        "fingerprint", _explode_constants(variants, "number", "segment", "wildcard")
    ).select(
        "fingerprint",
        "number",
        "wildcard",
        expr("fingerprint & segment & ~wildcard AS rest"),
    )
    with_bit_set = entries.filter("fingerprint & wildcard = wildcard")
    with_bit_unset = entries.filter("fingerprint & wildcard = 0")
    diff_bits = expr("one ^ other")
    first_matching_segment = coalesce(
        *(
            when(bit_count(diff_bits.bitwiseAND(_bit_mask(segment))) <= 1, index)
            for index, segment in enumerate(segments)
        )
    )
    # Force a sort-merge join: Spark estimates one row per fingerprint, not dozens, and would broadcast.
    return (
        with_bit_set.withColumnRenamed("fingerprint", "one")
        .hint("merge")
        .join(
            with_bit_unset.withColumnRenamed("fingerprint", "other"),
            ["rest", "number", "wildcard"],
        )
        .filter(bit_count(diff_bits) <= max_distance)
        .filter(
            (col("number") == first_matching_segment)
            & expr("wildcard <> 0 OR one > other")
        )
        .select("one", "other")
    )


def _find_pairs_by_lookup(
    skewed: DataFrame, non_skewed: DataFrame, max_distance: int
) -> DataFrame:
    # A few rows fan out widely here, so repartition by fingerprint first to distribute the work.
    repartitioned = skewed.repartition(
        get_shuffle_partitions(skewed.sparkSession), "fingerprint"
    )
    candidates = repartitioned.selectExpr(
        "fingerprint AS one", "fingerprint AS other", "-1 AS bit"
    )
    # Bits are flipped in ascending order; index FINGERPRINT_BITS is a sentinel for no further flip.
    next_bit = explode(
        expr(f"sequence(least(bit + 1, {FINGERPRINT_BITS}), {FINGERPRINT_BITS})")
    )
    flipped = expr(f"if(bit < {FINGERPRINT_BITS}, other ^ shiftleft(1L, bit), other)")
    for _ in range(max_distance):
        candidates = candidates.withColumn("bit", next_bit).withColumn("other", flipped)
    all_fingerprints = non_skewed.selectExpr(
        "fingerprint AS other", "false AS looks_up"
    ).union(skewed.selectExpr("fingerprint", "true"))
    return (
        candidates.hint("merge")
        .join(all_fingerprints, "other")
        .filter("NOT looks_up OR one > other")
        .select("one", "other")
    )


def _fingerprints_in_oversized_buckets(
    deduplicated: DataFrame, segments: list[range], max_bucket_size: int
) -> DataFrame:
    masks = [(_bit_mask(segment),) for segment in segments]
    entries = deduplicated.select(
        "fingerprint", _explode_constants(masks, "segment")
    ).withColumn("bits", expr("fingerprint & segment"))
    bucket_sizes = entries.groupBy("segment", "bits").count()
    oversized_buckets = materialize_columns(
        bucket_sizes.filter(col("count") > max_bucket_size)
    )
    return (
        entries.join(oversized_buckets, ["segment", "bits"], "left_semi")
        .select("fingerprint")
        .distinct()
    )


def _segment_bit_ranges(max_distance: int) -> list[range]:
    num_segments = max_distance // 2 + 1
    return [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * n // num_segments for n in range(num_segments + 1)
        )
    ]


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    unsigned = sum(1 << bit for bit in bits)
    return unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _explode_constants(rows: list[tuple[int, ...]], *columns: str) -> Column:
    """Explode each input row into one row per tuple of constants, with the given column names."""
    structs = (f"struct({', '.join(f'{value}L' for value in row)})" for row in rows)
    return inline(expr(f"array({', '.join(structs)})")).alias(*columns)
