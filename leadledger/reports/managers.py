"""Sales manager performance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, desc, lit, when

from leadledger.functions.numbers import (
    as_double,
    percent_or_zero,
    ratio_or_zero,
    rounded,
    sum_or_zero,
)
from leadledger.measures import DEFAULT_MEASURES, conversion_pct
from leadledger.operators.checkpoints import materialize
from leadledger.operators.joins import scalar_aggregate, join_aggregates
from leadledger.operators.ranking import (
    ITEM_ROW,
    with_row_kind,
    top_k,
    total_row,
    with_position,
)
from leadledger.operators.reshape import union_all
from leadledger.operators.scans import group_sum
from leadledger.reports.inputs import EFFECT_ZERO, requires_columns
from leadledger.reports.totals import (
    StoredTotals,
    contacts_by_owner,
    aggregate_deals_by,
)
from leadledger.rules import UNDEFINED

# Placeholder that the CRM exports as the owner of an unassigned contact.
_NO_OWNER = "False"


@requires_columns(
    contacts=["contact_owner_name"],
    deals=["deal_owner_name", "is_paid", "initial_amount_paid"],
    if_lacking={"deal_owner_name": EFFECT_ZERO},
)
def manager_scorecard(
    contacts: DataFrame, deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Compare each contact owner's share of contacts with their share of revenue.

    Managers with deals but no contacts are omitted. Their revenue is still included in the total,
    and therefore in every share's denominator, but their sales are excluded.
    """
    contact_counts = contacts_by_owner(contacts, stored)
    sales = _aggregate_by_owner(deals, stored, ["paid", "revenue"]).withColumnRenamed(
        "paid", "sales"
    )
    has_contacts = col("contacts") > 0
    managers = with_position(
        join_aggregates(contact_counts, sales, ["manager"]),
        has_contacts.desc(),
        desc("revenue"),
        "manager",
        all_contacts=group_sum("contacts"),
        all_revenue=group_sum("revenue"),
    )
    contact_share = percent_or_zero("contacts", "all_contacts")
    revenue_share = percent_or_zero("revenue", "all_revenue")
    item_rows = with_row_kind(managers.filter(has_contacts), ITEM_ROW).withColumns(
        {
            "base_share_pct": rounded(contact_share),
            "revenue_share_pct": rounded(revenue_share),
            "efficiency_delta": rounded(revenue_share - contact_share),
        }
    )
    total = total_row(
        managers,
        ["contacts", "revenue"],
        sales=sum_or_zero(when(has_contacts, col("sales"))),
        position=(count_if(has_contacts) + 1).cast("int"),
        base_share_pct=lit(100.0),
        revenue_share_pct=lit(100.0),
    )
    return union_all(
        [item_rows.replace(_NO_OWNER, UNDEFINED, "manager"), total]
    ).select(
        "position",
        "row_kind",
        "manager",
        "contacts",
        "sales",
        rounded(percent_or_zero("sales", "contacts")).alias("conversion_pct"),
        "base_share_pct",
        "revenue_share_pct",
        "efficiency_delta",
        rounded("revenue").alias("revenue"),
        rounded(ratio_or_zero("revenue", "sales")).alias("avg_check"),
    )


@requires_columns(deals=["id", "deal_owner_name", "is_paid", "initial_amount_paid"])
def top_manager_conversion(
    deals: DataFrame, k: int = 10, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the top ``k`` managers by conversion rate and the unweighted mean of all managers."""
    managers = materialize(
        _aggregate_by_owner(deals, stored, DEFAULT_MEASURES).select(
            "manager",
            "deals",
            "paid",
            conversion_pct().alias("conversion_pct"),
            as_double("revenue"),
        )
    )
    return top_k(managers, k, desc("conversion_pct"), "manager").withColumn(
        "mean_conversion_pct", scalar_aggregate(managers, avg("conversion_pct"))
    )


def _aggregate_by_owner(
    deals: DataFrame, stored: StoredTotals | None, measures: Sequence[str]
) -> DataFrame:
    owner_totals = aggregate_deals_by(deals, ["deal_owner_name"], stored, measures)
    return owner_totals.withColumnRenamed("deal_owner_name", "manager").filter(
        "manager IS NOT NULL"
    )
