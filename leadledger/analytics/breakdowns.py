"""Multidimensional breakdowns of deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, when

from leadledger.cleaning.enrichment import is_paid_stage
from leadledger.functions.numbers import as_double, percent
from leadledger.measures import deal_totals, row_count
from leadledger.operators.subtotals import ensure_grand_total
from leadledger.reports.inputs import requires_columns
from leadledger.rules import DEAL_RULES, DEMO_PRICES, DealRules

_CUBE_FLAGS = {
    "source": "all_sources",
    "level": "all_levels",
    "quality": "all_qualities",
}
_CUBE_MEASURES = ("deals", "paid", "revenue")


@requires_columns(deals=["source", "level_clean", "quality"])
def conversion_cube(deals: DataFrame) -> DataFrame:
    """Compute conversion and revenue by source, level and quality, including all subtotals.

    The ``all_`` flags distinguish subtotals from groups with a null key. Deals are pre-aggregated
    at the finest grain, so the cube expands aggregated rows rather than individual deals.
    """
    base_totals = deal_totals(
        deals, "source", col("level_clean").alias("level"), "quality"
    )
    cube = base_totals.cube(*_CUBE_FLAGS).agg(
        *((grouping(name) == 1).alias(flag) for name, flag in _CUBE_FLAGS.items()),
        *(F.sum(name).alias(name) for name in _CUBE_MEASURES),
    )
    defaults = dict.fromkeys(_CUBE_FLAGS.values(), True) | dict.fromkeys(
        _CUBE_MEASURES, 0
    )
    return ensure_grand_total(cube, **defaults).select(
        *_CUBE_FLAGS.values(),
        *_CUBE_FLAGS,
        "deals",
        "paid",
        percent("paid", "deals").alias("conversion_pct"),
        as_double("revenue"),
    )


def paid_rule_audit(deals: DataFrame, rules: DealRules = DEAL_RULES) -> DataFrame:
    """Break down the paid classification by stage match, amount category and lost status.

    The paid rule is permissive. This shows how much of the conversion rate depends on a stage such
    as "Unpaid" or on a demo price.
    """
    amount = col("initial_amount_paid")
    amount_kind = (
        when(amount < 0, "negative")
        .when(amount == 0, "zero")
        .when(amount.isin(*DEMO_PRICES), "demo")
        .otherwise("positive")
    )
    return deals.groupBy(
        is_paid_stage(rules).alias("stage_says_paid"),
        amount_kind.alias("amount_kind"),
        "is_lost",
        "is_paid",
    ).agg(
        row_count("deals"),
        expr("count_if(lost_reason = 'Duplicate') AS marked_duplicate"),
        as_double(F.sum(amount)).alias("revenue"),
    )
