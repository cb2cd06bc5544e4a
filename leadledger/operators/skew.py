"""Detect and isolate hot keys that would cause task skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, struct, xxhash64

from leadledger.operators.checkpoints import materialize

GROUP_KEY_COLUMN = "_group"

# Fraction of rows sampled to estimate key frequencies.
SAMPLE_FRACTION_SETTING = "spark.leadledger.hotKeyProbeFraction"
DEFAULT_SAMPLE_FRACTION = 0.01

# Minimum occurrences of a key in the sample for a meaningful frequency estimate.
_MIN_SAMPLE_COUNT = 5


class SkewSplit(NamedTuple):
    """A DataFrame split into hot-key rows and the rest. One may be None; no group spans both."""

    hot: DataFrame | None
    rest: DataFrame | None


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> SkewSplit:
    """Split out groups with more than half the average row count of a shuffle partition.

    There are fewer than two such groups per partition, so their aggregates can be broadcast, and a
    standard window is safe for all other groups. Sizes are estimated; an error affects only which
    part a group is assigned to. Without keys, the whole DataFrame is one hot group; with keys, the
    input is eagerly materialized.
    """
    return (
        split_stored_hot_keys(materialize(df), keys)
        if keys
        else SkewSplit(hot=df, rest=None)
    )


def split_stored_hot_keys(df: DataFrame, keys: Sequence[str]) -> SkewSplit:
    """Like ``split_hot_keys``, but for materialized input that is cheaper to reread than copy."""
    hot_hashes = _frequent_values(df, xxhash64(*keys))
    if not hot_hashes:
        return SkewSplit(hot=None, rest=df)
    is_hot = xxhash64(*keys).isin(hot_hashes)
    return SkewSplit(df.filter(is_hot), df.filter(~is_hot))


def group_key_struct(keys: Sequence[str]) -> Column:
    """Combine the keys into one null-safe join key. Null struct fields compare as equal."""
    return struct(*keys) if keys else lit(0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _frequent_values(df: DataFrame, value: Column) -> list[int]:
    spark = df.sparkSession
    fraction = float(
        spark.conf.get(SAMPLE_FRACTION_SETTING, str(DEFAULT_SAMPLE_FRACTION))
    )
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    sampled = df.sample(fraction=fraction, seed=0).select(value.alias("value"))
    # The rollup's grand total sorts first.
    counts = (
        sampled.rollup("value")
        .count()
        .orderBy(desc("count"), "value")
        .take(max_hot_keys + 1)
    )
    return [
        key
        for key, n in counts[1:]
        if n >= _MIN_SAMPLE_COUNT and n * max_hot_keys > counts[0]["count"]
    ]
