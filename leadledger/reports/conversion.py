"""Lead conversion and lost reason reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, when

from leadledger.functions.numbers import percent, rounded
from leadledger.functions.text import label
from leadledger.measures import conversion_pct, conversion_pct_with_total
from leadledger.operators.checkpoints import materialize
from leadledger.operators.ranking import (
    ITEM_ROW,
    UNKNOWN_ROW,
    row_kind_order,
    number_few,
    total_row,
    with_position,
)
from leadledger.operators.reshape import union_all
from leadledger.operators.scans import group_sum
from leadledger.reports.inputs import requires_columns
from leadledger.reports.totals import StoredTotals, aggregate_deals_by
from leadledger.rules import UNDEFINED

_CONVERSION_COLUMNS = ("id", "is_paid", "initial_amount_paid")


def conversion_by(
    deals: DataFrame,
    key: str,
    *order_by: Column,
    null_label: str | None = None,
    stored: StoredTotals | None = None,
) -> DataFrame:
    """Return deal counts, paid counts and conversion rates by ``key``, including a null group.

    Groups are numbered by ``order_by``, then by the key. ``null_label`` adds a display ``label``.
    """
    groups = aggregate_deals_by(deals, [key], stored, measures=["deals", "paid"])
    label_cols = [] if null_label is None else [label(key, null_label).alias("label")]
    return with_position(groups, *order_by, asc_nulls_last(key)).select(
        "position",
        key,
        *label_cols,
        "deals",
        "paid",
        conversion_pct().alias("conversion_pct"),
    )


@requires_columns(deals=[*_CONVERSION_COLUMNS, "course_duration"])
def conversion_by_course_duration(
    deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the conversion rate by offered course duration, shortest first."""
    return conversion_by(
        deals, "course_duration", null_label="Not specified", stored=stored
    )


@requires_columns(deals=[*_CONVERSION_COLUMNS, "months_of_study"])
def conversion_by_months_of_study(
    deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the conversion rate by months of study, fewest first."""
    return conversion_by(
        deals, "months_of_study", null_label="Not specified", stored=stored
    )


@requires_columns(deals=[*_CONVERSION_COLUMNS, "stage"])
def conversion_by_stage(
    deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the conversion rate by stage, ranked by descending deal count."""
    return conversion_by(deals, "stage", desc("deals"), stored=stored)


@requires_columns(deals=[*_CONVERSION_COLUMNS, "quality"])
def conversion_by_quality(
    deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the conversion rate by quality, including unrated leads, by descending deal count."""
    return conversion_by(
        deals, "quality", desc("deals"), null_label="Not rated", stored=stored
    )


@requires_columns(deals=[*_CONVERSION_COLUMNS, "level_clean"])
def level_value_score(
    deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Rank language levels by value score, followed by the undefined level and a total row.

    The score multiplies a level's rounded share of leads by its rounded conversion rate, so it
    favours levels that are both common and likely to convert.
    """
    levels = materialize(_scored_levels(deals, stored))
    total = total_row(levels, ["deals", "paid"]).withColumns(
        {"conversion_pct": conversion_pct_with_total(), "lead_share_pct": lit(100.0)}
    )
    return number_few(
        union_all([levels, total]), row_kind_order(), desc("value_score"), "level"
    )


@requires_columns(deals=[*_CONVERSION_COLUMNS, "level_clean"])
def level_conversion(deals: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    """Return the conversion rate of each recognised level, ranked by value score."""
    known_levels = _scored_levels(deals, stored).filter(col("row_kind") == ITEM_ROW)
    return number_few(known_levels, desc("value_score"), "level").select(
        "position", "level", "conversion_pct"
    )


@requires_columns(deals=["is_lost", "lost_reason"])
def lost_reasons(deals: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    """Return the count and share of lost deals by reason, most frequent first."""
    reasons = aggregate_deals_by(
        deals, ["is_lost", "lost_reason"], stored, measures=["rows"]
    )
    return _frequency_table(
        reasons.filter("is_lost"), "lost_reason", decimals=2
    ).select(
        "position",
        "lost_reason",
        label("lost_reason", "No reason given").alias("label"),
        "deals",
        "share_pct",
    )


@requires_columns(deals=["quality"])
def quality_distribution(
    deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the share of each quality rating among rated leads."""
    ratings = aggregate_deals_by(deals, ["quality"], stored, measures=["rows"])
    return _frequency_table(
        ratings.filter("quality IS NOT NULL"), "quality", decimals=1
    )


def level_totals(deals: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    levels = aggregate_deals_by(
        deals, ["level_clean"], stored, measures=["deals", "paid"]
    )
    return levels.withColumnRenamed("level_clean", "level")


def _frequency_table(groups: DataFrame, key: str, decimals: int) -> DataFrame:
    counts = groups.select(key, col("rows").alias("deals"))
    return with_position(
        counts, desc("deals"), asc_nulls_last(key), all_deals=group_sum("deals")
    ).select(
        "position",
        key,
        "deals",
        rounded(percent("deals", "all_deals"), decimals).alias("share_pct"),
    )


def _scored_levels(deals: DataFrame, stored: StoredTotals | None) -> DataFrame:
    """Score each level. The rules bound the level count, so an unpartitioned window is safe."""
    lead_share = rounded(percent("deals", F.sum("deals").over(Window.partitionBy())))
    return (
        level_totals(deals, stored)
        .select(
            when(col("level") == UNDEFINED, UNKNOWN_ROW)
            .otherwise(ITEM_ROW)
            .alias("row_kind"),
            "level",
            "deals",
            "paid",
            conversion_pct().alias("conversion_pct"),
            lead_share.alias("lead_share_pct"),
        )
        .withColumn(
            "value_score", rounded(expr("lead_share_pct * conversion_pct / 10"))
        )
    )
