"""Derive the columns that analysis needs from cleaned deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, when

from leadledger.functions.text import contains_any, map_values, strip
from leadledger.rules import DEAL_RULES, UNDEFINED, DealRules
from leadledger.schema import NO_LOST_REASON, UNKNOWN

# Source columns required by each derived column.
DERIVED_FROM = {
    "is_paid": ("stage", "initial_amount_paid"),
    "is_lost": ("stage", "lost_reason"),
    "lost_reason": ("lost_reason",),
    "level_clean": ("language_level",),
    "city_clean": ("city",),
    "product_clean": ("product",),
}


def enrich(deals: DataFrame, rules: DealRules = DEAL_RULES) -> DataFrame:
    """Add the paid and lost flags and the normalised level, city and product.

    The flags are never null and can both be true. The "no lost reason" placeholder written by
    cleaning is reset to null. A derived column is skipped if any of its source columns is missing.
    """
    reason = nullif("lost_reason", lit(NO_LOST_REASON))
    has_paid = coalesce(col("initial_amount_paid") > rules.paid_above, lit(False))
    derived = {
        "is_paid": has_paid | is_paid_stage(rules),
        "is_lost": isnotnull(reason) | contains_any("stage", rules.lost_stage_words),
        "lost_reason": reason,
        "level_clean": _normalise_level(rules),
        "city_clean": _normalise_city(rules),
        "product_clean": strip("product"),
    }
    available = set(deals.columns)
    return deals.withColumns(
        {
            name: expr
            for name, expr in derived.items()
            if available.issuperset(DERIVED_FROM[name])
        }
    )


def is_paid_stage(rules: DealRules = DEAL_RULES) -> Column:
    return contains_any("stage", rules.paid_stage_words)


def _normalise_level(rules: DealRules) -> Column:
    level_by_spelling = {
        variant: level
        for level, spellings in rules.level_spellings.items()
        for spelling in (level, *spellings)
        for variant in (spelling, spelling.upper(), spelling.lower())
    }
    return map_values(strip("language_level"), level_by_spelling, UNDEFINED)


def _normalise_city(rules: DealRules) -> Column:
    city = strip("city")
    return when(~city.isin(*rules.city_placeholders), city).otherwise(UNKNOWN)
