"""Fingerprint documents with consistent weighted sampling, using only Spark expressions.

The method is from Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
The probability that two signatures match at a given sample equals the generalised Jaccard
similarity of their term weights: the sum of the per-term minima divided by the sum of the maxima.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    floor,
    get,
    inline_outer,
    lit,
    log,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leadledger.llm.expressions import let, words

# Bit widths for splitting one 64-bit hash into the four uniform variates that each draw needs.
_UNIFORM_BITS = (14, 24, 13, 13)

# A document's minimum rank times its total weight is exponentially distributed, so it exceeds this
# value once in 10^13 samples. Draws certain to exceed it are pruned without computing logarithms.
_RANK_PRUNING_THRESHOLD = 30.0


def word_frequencies(text: Column | str) -> Column:
    """Return term frequencies as structs of a hashed ``term`` and its count as ``weight``."""

    def run_length_encode(terms: Column) -> Column:
        indices = transform(terms, lambda _, i: i)
        run_ends = F.filter(indices, lambda i: ~terms[i].eqNullSafe(get(terms, i + 1)))
        return let(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, run_index: struct(
                    terms[end].alias("term"),
                    (end - coalesce(get(ends, run_index - 1), lit(-1))).alias("weight"),
                ),
            ),
        )

    return let(
        sort_array(transform(words(text), lambda word: xxhash64(word))),
        run_length_encode,
    )


def weighted_signatures(
    df: DataFrame,
    keys: Sequence[str],
    terms: Column,
    num_samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and a ``signature`` of ``num_samples`` integers for each distinct key.

    ``terms`` is an array of ``term`` and ``weight`` structs, as returned by ``word_frequencies``.
    Weights may be fractional; non-positive weights are ignored. All rows without terms get the same
    signature, which matches no other. Rows that share a key, including a null key, are treated as
    one document with each term's maximum weight, so duplicate rows have no effect.

    Terms are aggregated map-side, so only signatures are shuffled. No shuffle is needed if the
    input is already partitioned by a subset of the keys.
    """
    key_aliases = {f"key_{index}": key for index, key in enumerate(keys)}
    entries = (
        df.select(
            *(col(key).alias(name) for name, key in key_aliases.items()),
            F.filter(terms, lambda entry: entry.weight > 0).alias("terms"),
        )
        .withColumn(
            "total", aggregate("terms", lit(0.0), lambda acc, entry: acc + entry.weight)
        )
        .select(*key_aliases, "total", inline_outer("terms"))
        .withColumns({"term": xxhash64("term"), "weight": col("weight").cast("double")})
    )
    rng = random.Random(seed)
    min_ranks = [F.min(_sample_rank(rng.getrandbits(63))) for _ in range(num_samples)]
    # A rank depends only on the term and its step, so the minimum's hash identifies the sample.
    return (
        entries.groupBy(*key_aliases)
        .agg(array(*map(F.hash, min_ranks)))
        .toDF(*keys, "signature")
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of samples that match between two signatures."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return size(F.filter(matches, lambda is_match: is_match)) / size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per sample."""
    digits = transform(
        signature, lambda sample: F.right(F.hex(sample + (3 << 32)), lit(8))
    )
    return array_join(digits, "")


def _sample_rank(salt: int) -> Column:
    """Draw a rank for the row's term and weight. The term with the minimum rank is sampled.

    The log weight is quantized on a grid with spacing r ~ Gamma(2, 1). The grid points around
    weight 1 are ``lower`` and ``1 / inv_upper``, which makes the grid offset uniform. The rank is
    c ~ Gamma(2, 1) divided by the first grid point above the weight, so it is constant per step.
    """
    lower, inv_upper, u1, u2 = _uniforms_from_hash(
        xxhash64(col("term").bitwiseXOR(salt))
    )
    weight = col("weight")
    step_ratio = lower * inv_upper
    gamma_r = -log(step_ratio)
    gamma_c = -log(u1 * u2)
    step = floor(log(weight / lower) / gamma_r)
    in_step_zero = (lower <= weight) & (weight * inv_upper < 1)
    rank = gamma_c * when(in_step_zero, inv_upper).otherwise(
        inv_upper * F.pow(step_ratio, step)
    )
    rank_lower_bound = (1 - u1 * u2) * when(in_step_zero, inv_upper).otherwise(
        step_ratio / weight
    )
    return when(rank_lower_bound * col("total") < _RANK_PRUNING_THRESHOLD, rank)


def _uniforms_from_hash(hash_value: Column) -> list[Column]:
    shifts = accumulate(_UNIFORM_BITS, initial=0)
    return [
        (shiftrightunsigned(hash_value, shift).bitwiseAND((1 << bits) - 1) + 0.5)
        * 2.0**-bits
        for bits, shift in zip(_UNIFORM_BITS, shifts, strict=False)
    ]
