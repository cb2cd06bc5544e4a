"""Number report rows, select the top k, and add "other" and total rows.

DataFrames are unordered, so reports store their sort order in ``position``. ``row_kind``
distinguishes item rows from special rows, so that no logic depends on a display name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, count, lit, row_number

from leadledger.functions.numbers import sum_or_zero
from leadledger.operators.reshape import union_all
from leadledger.operators.scans import WindowScan, running_sum, scan

ITEM_ROW = "item"
OTHER_ROW = "other"
UNKNOWN_ROW = "unknown"
TOTAL_ROW = "total"
_KIND_ORDER = (ITEM_ROW, OTHER_ROW, UNKNOWN_ROW, TOTAL_ROW)


def with_position(
    rows: DataFrame, *order: Column | str, **scans: WindowScan
) -> DataFrame:
    """Number rows from 1 at any scale, computing additional global ``scans`` in the same pass."""
    numbered = scan(rows, [], order, {"position": running_sum(lit(1)), **scans})
    return numbered.select(col("position").cast("int"), *rows.columns, *scans)


def number_few(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Number rows from 1 in a single task. Use only for DataFrames of bounded size."""
    return rows.select(row_number().over(Window.orderBy(*order)).alias("position"), "*")


def top_k(rows: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their positions. Each task emits only its local top ``k``."""
    return number_few(rows.orderBy(*order).limit(k), *order)


def keep_if_sum_positive(top_rows: DataFrame, measure: str) -> DataFrame:
    """Return a top-k result if the sum of ``measure`` is positive, otherwise an empty DataFrame."""
    total = F.sum(measure).over(Window.partitionBy())
    return top_rows.withColumn("_sum", total).filter("_sum > 0").drop("_sum")


def top_k_with_others(
    groups: DataFrame, key: str, k: int, order: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``k`` groups, plus one row summing the remaining groups if there are any."""
    top_groups = groups.orderBy(*order).limit(k)
    others = (
        groups.join(broadcast(top_groups.select(key)), key, "left_anti")
        .groupBy(lit(OTHER_ROW).alias("row_kind"))
        .agg(*(F.sum(name).alias(name) for name in groups.columns if name != key))
    )
    return union_all([with_row_kind(top_groups, ITEM_ROW), others])


def total_row(
    groups: DataFrame, measures: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row with the sums of ``measures``, even if the input is empty.

    Reports compute their ratios afterwards, so a total's ratio is never a mean of ratios.
    """
    aggregates = {name: sum_or_zero(name) for name in measures} | extra_aggs
    return with_row_kind(
        groups.agg(*(expr.alias(name) for name, expr in aggregates.items())), TOTAL_ROW
    )


def with_total_row(numbered: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Mark numbered rows as items and append a total row."""
    total = total_row(numbered, measures, position=(count("*") + 1).cast("int"))
    return union_all([with_row_kind(numbered, ITEM_ROW), total])


def with_row_kind(rows: DataFrame, kind: str) -> DataFrame:
    return rows.withColumn("row_kind", lit(kind))


def row_kind_order() -> Column:
    """Return a sort key that orders rows by kind: item, other, unknown, then total."""
    return array_position(lit(list(_KIND_ORDER)), col("row_kind"))
