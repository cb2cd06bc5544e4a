"""Base aggregates shared by the reports.

A standalone report aggregates its own input tables and reads only the columns it needs. A job that
builds many reports precomputes the aggregates and passes them to each report as ``stored``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadledger.functions.numbers import sum_or_zero
from leadledger.functions.periods import month_start
from leadledger.measures import DEFAULT_MEASURES, deal_totals, row_count, sum_spend
from leadledger.operators import quantiles
from leadledger.operators.checkpoints import materialize

Grouping = tuple[str, ...]
DealGroups = dict[Grouping, DataFrame]

# Decimal sums cost far more than counts, so count-only groupings run in a separate pass.
_COUNT_MEASURES = ("rows", "deals", "paid")
_COUNT_GROUPINGS = (
    ("course_duration",),
    ("is_lost", "lost_reason"),
    ("level_clean",),
    ("month",),
    ("months_of_study",),
    ("quality",),
    ("stage",),
)
_SUM_MEASURES = (*_COUNT_MEASURES, "revenue", "offered")
_SUM_GROUPINGS = (
    ("city_clean",),
    ("deal_owner_name",),
    ("is_paid", "product_clean"),
    ("product",),
    ("source",),
)


class StoredTotals(NamedTuple):
    """Aggregates precomputed by ``store_totals`` for each report input table."""

    calls: DataFrame
    contacts: DataFrame
    deals: DealGroups
    spend: DataFrame


def store_totals(table: str, rows: DataFrame) -> DataFrame | DealGroups:
    """Eagerly aggregate a table by every grouping that the reports use."""
    if table == "deals":
        deals = with_month(rows)
        return _aggregate_grouping_sets(
            deals, _COUNT_GROUPINGS, _COUNT_MEASURES
        ) | _aggregate_grouping_sets(deals, _SUM_GROUPINGS, _SUM_MEASURES)
    aggregators = {
        "calls": call_durations,
        "contacts": contacts_by_owner,
        "spend": spend_by_source,
    }
    return materialize(aggregators[table](rows))


def call_durations(calls: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    """Return the histogram of call durations."""
    return (
        stored.calls if stored else quantiles.histogram(calls, [], "duration_seconds")
    )


def contacts_by_owner(
    contacts: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    if stored:
        return stored.contacts
    return contacts.groupBy(col("contact_owner_name").alias("manager")).agg(
        row_count("contacts")
    )


def contact_count(contacts: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    if stored:
        return stored.contacts.agg(sum_or_zero("contacts").alias("contacts"))
    return contacts.agg(row_count("contacts"))


def spend_by_source(spend: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    return stored.spend if stored else spend.groupBy("source").agg(sum_spend())


def spend_amounts(spend: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    """Return pre-aggregated spend if available, else the input rows. Both have the same total."""
    return stored.spend if stored else spend


def aggregate_deals_by(
    deals: DataFrame,
    keys: Sequence[str],
    stored: StoredTotals | None = None,
    measures: Sequence[str] = DEFAULT_MEASURES,
) -> DataFrame:
    """Aggregate deals by ``keys``. ``stored`` covers all deals, so apply filters to the result."""
    if stored:
        return stored.deals[tuple(keys)].select(*keys, *measures)
    return deal_totals(deals, *keys, measures=measures)


def with_month(deals: DataFrame) -> DataFrame:
    return deals.withColumn("month", month_start("created_time"))


def _aggregate_grouping_sets(
    deals: DataFrame, groupings: Sequence[Grouping], measures: Sequence[str]
) -> DealGroups:
    keys = [key for grouping in groupings for key in grouping]
    totals = materialize(
        deal_totals(deals, *keys, measures=measures, groupings=groupings)
    )
    return {
        grouping: totals.filter(col("grouped_by") == ",".join(grouping))
        for grouping in groupings
    }
