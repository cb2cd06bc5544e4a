"""Deal and revenue trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, expr, struct, when

from leadledger.functions.numbers import as_double, percent, ratio, sum_or_zero
from leadledger.functions.periods import day_of, month_start, months_from
from leadledger.measures import lead_totals, row_count
from leadledger.operators import quantiles
from leadledger.operators.joins import with_group_aggregates
from leadledger.operators.scans import lag, scan
from leadledger.operators.series import MONTHS, fill_gaps
from leadledger.schema import POSITION_COLUMN


def cohort_conversion(deals: DataFrame) -> DataFrame:
    """Compute monthly and cumulative payments and revenue by creation cohort and months to close.

    A paid deal without a closing date has no age, so it counts only toward the cohort size.
    """
    cohort_deals = deals.filter("created_time IS NOT NULL").select(
        month_start("created_time").alias("cohort_month"),
        when(col("is_paid"), month_start("closing_date")).alias("paid_in"),
        col("initial_amount_paid").alias("amount"),
    )
    # Attribute each deal to its cohort's first month and its payment to the closing month.
    events = cohort_deals.selectExpr(
        "cohort_month",
        "stack(2, cohort_month, 1, 0, NULL, paid_in, 0, 1, amount)"
        " AS (month, deals, paid, revenue)",
    )
    monthly_totals = (
        events.filter("month IS NOT NULL")
        .groupBy("cohort_month", "month")
        .agg(*(sum_or_zero(name).alias(name) for name in ("deals", "paid", "revenue")))
    )
    cohort_window = Window.partitionBy("cohort_month")
    cumulative_window = cohort_window.orderBy("month")
    return (
        fill_gaps(monthly_totals, ["cohort_month"], "month", MONTHS)
        .select(
            "cohort_month",
            months_from("cohort_month", "month").alias("age_months"),
            F.sum("deals").over(cohort_window).alias("cohort_deals"),
            "paid",
            as_double("revenue"),
            F.sum("paid").over(cumulative_window).alias("cumulative_paid"),
            as_double(F.sum("revenue").over(cumulative_window)).alias(
                "cumulative_revenue"
            ),
        )
        .withColumn(
            "cumulative_conversion_pct", percent("cumulative_paid", "cohort_deals")
        )
    )


def revenue_metric_tree(deals: DataFrame) -> DataFrame:
    """Decompose monthly revenue into leads, conversion and revenue per buyer, with their effects.

    Effects use sequential substitution, so they sum to the revenue change from the previous
    calendar month. They are null unless both months have buyers.
    """
    deals_with_month = deals.withColumn("month_start", month_start("created_time"))
    factors = lead_totals(
        deals_with_month.filter("month_start IS NOT NULL"), "month_start"
    ).select(
        "month_start",
        "leads",
        "buyers",
        as_double("revenue"),
        ratio("buyers", "leads").alias("conversion"),
        ratio("revenue", "buyers").alias("revenue_per_buyer"),
    )
    is_comparable = expr(
        "add_months(before.month_start, 1) = month_start AND buyers > 0 AND before.buyers > 0"
    )
    effects = {
        "leads_effect": "(leads - before.leads) * before.conversion * before.revenue_per_buyer",
        "conversion_effect": "leads * (conversion - before.conversion) * before.revenue_per_buyer",
        "payment_effect": "leads * conversion * (revenue_per_buyer - before.revenue_per_buyer)",
    }
    # An unpartitioned window is safe here because there is only one row per month.
    previous_factors = F.lag(struct(*factors.columns)).over(
        Window.orderBy("month_start")
    )
    return factors.withColumn("before", previous_factors).select(
        *factors.columns,
        *(
            when(is_comparable, expr(effect)).alias(name)
            for name, effect in effects.items()
        ),
    )


def deal_velocity(deals: DataFrame) -> DataFrame:
    """Summarise calendar days to close by closing month and outcome, using exact quantiles."""
    keys = ["month_start", "outcome"]
    closed_deals = deals.filter("closing_date IS NOT NULL").select(
        month_start("closing_date").alias("month_start"),
        expr("if(is_paid, 'paid', if(is_lost, 'lost', 'other')) AS outcome"),
        datediff(day_of("closing_date"), day_of("created_time")).alias("days"),
    )
    return (
        quantiles.rank_histogram(quantiles.histogram(closed_deals, keys, "days"), keys)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("deals"),
            quantiles.mean().alias("mean_days"),
            quantiles.median().alias("median_days"),
            quantiles.quantile(0.9).alias("p90_days"),
            F.max("value").alias("max_days"),
        )
    )


def deal_stage_transitions(deals: DataFrame) -> DataFrame:
    """Count transitions between each pair of stages for deals exported more than once."""
    snapshots = deals.filter("id IS NOT NULL").selectExpr(
        "id", POSITION_COLUMN, "stage AS to_stage"
    )
    transitions = (
        scan(
            snapshots,
            ["id"],
            [POSITION_COLUMN],
            {"from_stage": lag("to_stage", POSITION_COLUMN)},
        )
        .filter("from_stage <> to_stage")
        .groupBy("from_stage", "to_stage")
        .agg(row_count("moves"), count_distinct("id").alias("deals"))
    )
    return with_group_aggregates(
        transitions, ["from_stage"], {"moves_out": F.sum("moves")}
    ).select(*transitions.columns, percent("moves", "moves_out").alias("share_pct"))
