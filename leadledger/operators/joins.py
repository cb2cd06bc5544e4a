"""Join aggregates to each other, and join group aggregates back to their rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.reshape import union_all
from leadledger.operators.skew import GROUP_KEY_COLUMN, group_key_struct, split_hot_keys

_GRID_TILES = 64
_BLOOM_FILTER_WORDS = 1 << 21


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two aggregates on their non-null keys, filling missing measures with zero."""
    measures = [name for name in (*left.columns, *right.columns) if name not in keys]
    return left.join(right, list(keys), "full").fillna(0, measures)


def combine_scalar_aggregates(*dfs: DataFrame) -> DataFrame:
    """Combine several single-row aggregates into one row. Spark computes them concurrently."""
    combined = union_all(dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used with any DataFrame."""
    return df.agg(aggregate).scalar()


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    min_size: int = 1,
) -> DataFrame:
    """Add group-level aggregates to every row, handling skewed keys.

    Regular groups use a window. Hot-key rows are never shuffled: they are aggregated map-side and
    the small result is broadcast back. Groups with fewer than ``min_size`` rows are dropped.
    """
    measures = {"_size": count("*"), **aggregates}
    hot, rest = split_hot_keys(df, keys)
    parts = [] if hot is None else [_broadcast_join_aggregates(hot, keys, measures)]
    if rest is not None:
        window = Window.partitionBy(*keys)
        parts.append(
            rest.withColumns(
                {name: expr.over(window) for name, expr in measures.items()}
            )
        )
    return (
        union_all(parts)
        .filter(col("_size") >= min_size)
        .select(*df.columns, *aggregates)
    )


def left_join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a possibly skewed DataFrame to a lookup table with one row per join key.

    Lookup rows are unioned with the input and propagated to matching rows as a group aggregate.
    """
    values = struct(*(name for name in lookup.columns if name != key))
    entries = lookup.filter(isnotnull(key)).select(key, values.alias("_entry"))
    return (
        with_group_aggregates(
            union_all([df, entries]), [key], {"_found": F.max("_entry")}
        )
        .filter("_entry IS NULL")
        .select(*df.columns, "_found.*")
    )


def build_key_prefilter(
    build_side: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters a large table map-side before a join with ``build_side``.

    It uses a Bloom filter, which keeps every matching row and a few false positives. The filter has
    at most 2^27 bits, so it can be broadcast regardless of key cardinality.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(_BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = broadcast(
        build_side.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return lambda df: df.join(bloom_filter, is_set, "left_semi")


def build_contingency_grid(
    row_totals: DataFrame, column_totals: DataFrame
) -> DataFrame:
    """Cross join marginal totals to build every cell of a contingency table, including empty ones.

    The join is salted: each row total gets one salt, and column totals are replicated to all salts.
    Work is evenly distributed and proportional to the output, and neither side must fit in memory.
    """
    salt = pmod(F.hash(*row_totals.columns), lit(_GRID_TILES))
    all_salts = explode(sequence(lit(0), lit(_GRID_TILES - 1)))
    return (
        row_totals.withColumn("_tile", salt)
        .join(column_totals.withColumn("_tile", all_salts), "_tile")
        .drop("_tile")
    )


def _broadcast_join_aggregates(
    hot: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    # Write Parquet to get accurate size statistics. A checkpoint would keep the planner's estimate,
    # which each join multiplies until, in an iterative job, the huge number stalls planning.
    aggregated = materialize_columns(
        hot.groupBy(*keys).agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    lookup = aggregated.select(
        group_key_struct(keys).alias(GROUP_KEY_COLUMN), *measures
    )
    return (
        hot.withColumn(GROUP_KEY_COLUMN, group_key_struct(keys))
        .join(broadcast(lookup), GROUP_KEY_COLUMN)
        .drop(GROUP_KEY_COLUMN)
    )
