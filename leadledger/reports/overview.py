"""Overview reports: KPIs, the sales funnel and monthly deal volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, lag, last_day, when

from leadledger.functions.numbers import (
    as_double,
    percent,
    percent_or_zero,
    ratio_or_zero,
    rounded,
)
from leadledger.measures import lead_totals, sum_spend
from leadledger.operators.joins import combine_scalar_aggregates
from leadledger.operators.reshape import unpivot_to_rows
from leadledger.operators.series import MONTHS, fill_gaps
from leadledger.reports.inputs import requires_columns
from leadledger.reports.totals import (
    StoredTotals,
    contact_count,
    aggregate_deals_by,
    spend_amounts,
    with_month,
)

_LEAD_COLUMNS = ("id", "is_paid", "initial_amount_paid")


@requires_columns(deals=_LEAD_COLUMNS, spend=["spend"])
def kpi_dashboard(
    deals: DataFrame, spend: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the eight dashboard KPIs. A ratio is 0 if its denominator is not positive."""
    revenue = as_double("revenue")
    cost = as_double("spend")
    avg_first_payment = when(
        col("buyers") > 0, ratio_or_zero("paid_revenue", "paid")
    ).otherwise(0)
    kpis = [
        ("Total revenue", "Revenue", revenue, "€"),
        ("Total marketing spend", "Marketing Spend", cost, "€"),
        (
            "Return on marketing spend",
            "Overall ROMI",
            percent_or_zero(revenue - cost, cost),
            "%",
        ),
        ("Leads won", "Leads", "leads", "count"),
        ("Paying customers", "Buyers/Units", "buyers", "count"),
        (
            "Conversion from lead to payment",
            "CR",
            percent_or_zero("buyers", "leads"),
            "%",
        ),
        ("Average first payment", "ARPU", avg_first_payment, "€"),
        (
            "Cost of winning a customer",
            "Global CAC",
            ratio_or_zero(cost, "buyers"),
            "€",
        ),
    ]
    return unpivot_to_rows(
        combine_scalar_aggregates(
            lead_totals(deals), spend_amounts(spend, stored).agg(sum_spend())
        ),
        ["metric", "code", "value", "unit"],
        [(metric, code, as_double(value), unit) for metric, code, value, unit in kpis],
    ).withColumn("value", rounded("value"))


@requires_columns(contacts=[], deals=_LEAD_COLUMNS)
def sales_funnel(
    contacts: DataFrame, deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return contact, deal and paid counts, with percentages of the first and previous steps.

    Steps are counted independently, so a percentage can exceed 100%.
    """
    is_first = col("step") == "contacts"
    is_last = col("step") == "paid"
    pct_of_previous = coalesce(rounded("pct_of_previous"), when(is_last, 0.0))
    return _build_funnel(contacts, deals, stored).withColumns(
        {
            "pct_of_first": when(is_first, 100.0).otherwise(rounded("pct_of_first")),
            "pct_of_previous": when(is_first, 100.0).otherwise(pct_of_previous),
        }
    )


@requires_columns(contacts=[], deals=_LEAD_COLUMNS)
def funnel_shares(
    contacts: DataFrame, deals: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return each funnel step's volume and its percentage of all contacts."""
    return _build_funnel(contacts, deals, stored).select(
        "position", "step", "volume", rounded("pct_of_first", 1).alias("pct_of_first")
    )


@requires_columns(deals=["created_time"])
def monthly_deals(deals: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    """Count deals created per month, labelled by month end, filling gaps with 0."""
    monthly_counts = (
        aggregate_deals_by(with_month(deals), ["month"], stored, measures=["rows"])
        .filter("month IS NOT NULL")
        .withColumnRenamed("rows", "deals")
    )
    return fill_gaps(monthly_counts, [], "month", MONTHS).select(
        last_day("month").alias("month_end"), "deals"
    )


def with_step_ratios(steps: DataFrame, volume_col: str) -> DataFrame:
    """Add each funnel step's volume as a percentage of the first and previous steps."""
    step_window = Window.orderBy("position")
    previous_volume = coalesce(lag(volume_col).over(step_window), volume_col)
    return steps.withColumns(
        {
            "pct_of_first": percent(volume_col, first(volume_col).over(step_window)),
            "pct_of_previous": percent(volume_col, previous_volume),
        }
    )


def _build_funnel(
    contacts: DataFrame, deals: DataFrame, stored: StoredTotals | None
) -> DataFrame:
    volumes = unpivot_to_rows(
        combine_scalar_aggregates(contact_count(contacts, stored), lead_totals(deals)),
        ["step", "volume"],
        [
            ("contacts", col("contacts")),
            ("deals", col("leads")),
            ("paid", col("buyers")),
        ],
    )
    return with_step_ratios(volumes, "volume")
