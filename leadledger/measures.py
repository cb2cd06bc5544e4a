"""Aggregations shared by reports, analyses and models.

Revenue is the sum of initial payments. Leads count deals and buyers count paid deals, not people.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    grouping,
    when,
)

from leadledger.functions.numbers import percent, rounded, sum_or_zero
from leadledger.operators.ranking import TOTAL_ROW

DEFAULT_MEASURES = ("deals", "paid", "revenue")


def row_count(name: str) -> Column:
    return count("*").alias(name)


def paid_row_count(name: str = "paid") -> Column:
    return count_if("is_paid").alias(name)


def revenue(name: str = "revenue") -> Column:
    return sum_or_zero("initial_amount_paid").alias(name)


def sum_spend() -> Column:
    return sum_or_zero("spend").alias("spend")


def deal_totals(
    deals: DataFrame,
    *keys: Column | str,
    measures: Sequence[str] = DEFAULT_MEASURES,
    groupings: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Aggregate ``deals`` (non-null ids), ``paid`` (paid rows, any id) and ``revenue`` per group.

    ``paid`` includes rows with a null id. ``measures`` also accepts ``rows`` (total row count) and
    ``offered`` (total offer amount). ``groupings`` defines grouping sets as lists of key names.
    They are computed in one pass, and a ``grouped_by`` column lists each row's grouping keys.
    """
    aggregates_by_name = {
        "rows": row_count("rows"),
        "deals": count("id").alias("deals"),
        "paid": paid_row_count(),
        "revenue": revenue(),
        "offered": F.sum("offer_total_amount").alias("offered"),
    }
    aggregates = [aggregates_by_name[name] for name in measures]
    if not groupings:
        return deals.groupBy(*keys).agg(*aggregates)
    grouped_by = concat_ws(",", *(when(grouping(key) == 0, key) for key in keys))
    return deals.groupingSets(groupings, *keys).agg(
        grouped_by.alias("grouped_by"), *aggregates
    )


def lead_totals(deals: DataFrame, *keys: str) -> DataFrame:
    """Compute exact distinct counts of ``leads`` and ``buyers``, plus payment totals, per group.

    Pre-aggregating to one row per id gives both distinct counts in one shuffle.
    """
    per_id = deals.groupBy(*keys, "id").agg(
        paid_row_count(),
        revenue(),
        expr("sum(if(is_paid, initial_amount_paid, 0)) AS paid_revenue"),
    )
    return per_id.groupBy(*keys).agg(
        count("id").alias("leads"),
        expr("count_if(id IS NOT NULL AND paid > 0) AS buyers"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("paid", "revenue", "paid_revenue")
        ),
    )


def is_total_row() -> Column:
    return col("row_kind") == TOTAL_ROW


def conversion_pct() -> Column:
    """Return ``paid`` as a rounded percentage of ``deals``, or null if the group has no ids."""
    return rounded(percent("paid", "deals"))


def conversion_pct_with_total() -> Column:
    """Return ``conversion_pct``, defaulting to 0 for a total row with no deals."""
    return coalesce(conversion_pct(), when(is_total_row(), 0.0))
