"""Ordered window functions for groups that are too large for one task.

A standard window processes each group in a single task. ``scan`` uses one only for groups that fit.
Hot-key rows are range-partitioned by key *and* sort order, so a large group spans as many
consecutive partitions as it needs. The window is evaluated within each partition, then adjusted
using a single-row summary of every other partition that contains the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
)

from leadledger.operators.checkpoints import materialize
from leadledger.operators.reshape import union_all
from leadledger.operators.skew import (
    GROUP_KEY_COLUMN,
    SkewSplit,
    group_key_struct,
    split_hot_keys,
)

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per range partition and then merged.

    ``within`` evaluates the function within one partition, and ``summary`` aggregates its rows.
    ``across`` computes the carry-over from other partitions' summaries, and ``merge`` combines it
    with the local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[str, str], Column]


def running_sum(value: Column | str) -> WindowScan:
    """Build a scan for a group's cumulative sum of a non-null value, including the current row."""
    total = F.sum(value)
    return WindowScan(
        lambda window: total.over(_cumulative_frame(window)),
        total,
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local_sum, offset: col(local_sum) + coalesce(offset, lit(0)),
    )


def running_min(value: Column | str) -> WindowScan:
    """Build a scan for a group's running minimum, including the current row and ignoring nulls."""
    minimum = F.min(value)
    return WindowScan(
        lambda window: minimum.over(_cumulative_frame(window)),
        minimum,
        lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        least,
    )


def group_sum(value: Column | str) -> WindowScan:
    """Build a scan for the sum over all rows in a group."""
    total = F.sum(value)
    return WindowScan(
        lambda window: total.over(_unbounded_frame(window)),
        total,
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda local_sum, group_total: coalesce(group_total, local_sum),
    )


def lag(value: str, order: str) -> WindowScan:
    """Build a scan for a non-null column's previous value. Requires ascending sort on ``order``."""
    return WindowScan(
        lambda window: F.lag(value).over(window),
        max_by(value, order),
        lambda summary, window: F.lag(summary).over(window),
        coalesce,
    )


def lead(value: str, order: str) -> WindowScan:
    """Build a scan for a non-null column's next value. Requires ascending sort on ``order``."""
    return WindowScan(
        lambda window: F.lead(value).over(window),
        min_by(value, order),
        lambda summary, window: F.lead(summary).over(window),
        coalesce,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Add one column per entry in ``scans``, partitioned by ``keys`` and sorted by ``order``.

    Tied rows stay in the same range partition, so ``order`` should end with a tie-breaker.
    """
    return union_all(apply_window_scans(split_hot_keys(rows, keys), keys, order, scans))


def apply_window_scans(
    split: SkewSplit,
    keys: Sequence[str],
    order: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
) -> list[DataFrame]:
    """Scan each part of a split and return them separately so ``rest`` stays partitioned by key."""
    hot, rest = split
    parts = [] if hot is None else [scan_in_ranges(hot, keys, order, scans)]
    if rest is not None:
        parts.append(
            _scan_in_window(rest, Window.partitionBy(*keys).orderBy(*order), scans)
        )
    return parts


def _scan_in_window(
    rows: DataFrame, window: WindowSpec, scans: Mapping[str, WindowScan]
) -> DataFrame:
    return rows.withColumns({name: spec.within(window) for name, spec in scans.items()})


def scan_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Like ``scan``, but treat every key as hot. Key cardinality must be bounded."""
    # Range boundaries are sampled, so materialize to keep them stable across readers and retries.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    window = Window.partitionBy(_RANGE_COLUMN, *keys).orderBy(*order)
    return (
        _scan_in_window(
            partitioned.repartitionById(num_partitions, _RANGE_COLUMN), window, scans
        )
        .withColumn(GROUP_KEY_COLUMN, group_key_struct(keys))
        .join(
            broadcast(_compute_range_offsets(partitioned, keys, scans)),
            [_RANGE_COLUMN, GROUP_KEY_COLUMN],
            "left",
        )
        .withColumns(
            {name: spec.merge(name, f"_carried_{name}") for name, spec in scans.items()}
        )
        .select(*rows.columns, *scans)
    )


def _compute_range_offsets(
    partitioned: DataFrame, keys: Sequence[str], scans: Mapping[str, WindowScan]
) -> DataFrame:
    """Compute carry-over values between ranges: at most one row per range plus one per key."""
    summaries = partitioned.groupBy(_RANGE_COLUMN, *keys).agg(
        *(spec.summary.alias(name) for name, spec in scans.items())
    )
    window = Window.partitionBy(*keys).orderBy(_RANGE_COLUMN)
    return summaries.select(
        _RANGE_COLUMN,
        group_key_struct(keys).alias(GROUP_KEY_COLUMN),
        *(
            spec.across(name, window).alias(f"_carried_{name}")
            for name, spec in scans.items()
        ),
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
