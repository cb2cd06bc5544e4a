"""Compute exact order statistics from a histogram.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module
instead counts the values, adds cumulative frequencies, and computes each statistic as an ordinary
aggregate over the ranked histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, min_by, sqrt, struct, when

from leadledger.functions.numbers import as_double, ratio
from leadledger.operators.scans import (
    WindowScan,
    group_sum,
    running_sum,
    scan,
    scan_in_ranges,
)


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each non-null value per group, returning ``keys``, ``value`` and ``frequency``."""
    values = df.select(*keys, col(value_col).alias("value")).filter("value IS NOT NULL")
    return values.groupBy(*keys, "value").agg(count("*").alias("frequency"))


def rank_histogram(
    counts: DataFrame,
    keys: Sequence[str],
    fixed_keys: bool = False,
    **scans: WindowScan,
) -> DataFrame:
    """Add cumulative and total counts for the aggregates below, which must group by ``keys`` too.

    Set ``fixed_keys`` for a small, fixed set of keys to skip skew detection and treat all as hot.
    """
    rank_scans = {
        "_through": running_sum("frequency"),
        "_count": group_sum("frequency"),
    }
    return (scan_in_ranges if fixed_keys else scan)(
        counts, keys, ["value"], rank_scans | scans
    )


def quantile(fraction: float) -> Column:
    """Return the linearly interpolated value at index ``fraction * (n - 1)`` of n sorted values."""
    index = (col("_count") - 1) * fraction
    lower, upper = _bounding_values(index)
    return as_double(lower) + as_double(upper - lower) * F.max(index - floor(index))


def median() -> Column:
    """Return the middle value, or half the exact sum of the two middle values."""
    lower, upper = _bounding_values((col("_count") - 1) / 2)
    return as_double(lower + upper) / 2


def mean(condition: Column | None = None) -> Column:
    """Return the mean of the values, optionally filtered by ``condition``."""
    weight = (
        col("frequency") if condition is None else when(condition, col("frequency"))
    )
    return ratio(F.sum(_weighted_value(weight)), F.sum(weight))


def describe(
    counts: DataFrame, keys: Sequence[str], fixed_keys: bool = False
) -> DataFrame:
    """Compute the mean, median, smallest mode, range and sample standard deviation per group."""
    frequency = col("frequency")
    ranked = rank_histogram(
        counts, keys, fixed_keys, _sum=group_sum(_weighted_value(frequency))
    )
    deviation = as_double("value") - ratio("_sum", "_count")
    variance = ratio(F.sum(deviation * deviation * frequency), F.sum(frequency) - 1)
    return ranked.groupBy(*keys).agg(
        mean().alias("mean"),
        median().alias("median"),
        as_double(min_by("value", struct(-frequency, "value"))).alias("mode"),
        as_double(F.max("value") - F.min("value")).alias("value_range"),
        sqrt(variance).alias("std"),
    )


def _bounding_values(index: Column) -> tuple[Column, Column]:
    cumulative_count = col("_through")
    value = col("value")
    return (
        F.min(when(cumulative_count > floor(index), value)),
        F.min(when(cumulative_count > ceil(index), value)),
    )


def _weighted_value(weight: Column) -> Column:
    # Cast to decimal to keep the sum exact and avoid bigint overflow.
    return col("value") * weight.cast("decimal(16,0)")
