"""Marketing source and campaign analytics: payback, trends and attribution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from leadledger.functions.numbers import (
    as_double,
    percent,
    ratio,
    romi_percent,
    sum_or_zero,
)
from leadledger.functions.periods import day_of, month_start
from leadledger.measures import paid_row_count, revenue, row_count, sum_spend
from leadledger.operators.joins import join_aggregates
from leadledger.operators.ranking import ITEM_ROW, TOTAL_ROW
from leadledger.operators.reshape import union_all
from leadledger.operators.series import DAYS, fill_gaps
from leadledger.operators.subtotals import ensure_grand_total
from leadledger.reports.inputs import requires_columns
from leadledger.schema import POSITION_COLUMN, UNKNOWN


@requires_columns(deals=["source"])
def ltv_cac_by_source(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute LTV (initial payments per buyer) and CAC (spend per buyer) by source and overall.

    Buyers are distinct ids of paid deals. The grand total includes deals with a null source.
    """
    combined = union_all(
        [
            deals.selectExpr(
                "source", "if(is_paid, id, NULL) AS buyer", "initial_amount_paid"
            ),
            spend.select("source", "spend"),
        ]
    )
    row_kind = when(grouping("source") == 1, TOTAL_ROW).otherwise(ITEM_ROW)
    source_totals = combined.rollup("source").agg(
        row_kind.alias("row_kind"),
        count_distinct("buyer").alias("buyers"),
        revenue(),
        sum_spend(),
    )
    ltv = ratio("revenue", "buyers")
    cac = ratio("spend", "buyers")
    return (
        ensure_grand_total(
            source_totals, row_kind=TOTAL_ROW, buyers=0, revenue=0, spend=0
        )
        .filter(isnotnull("source") | (col("row_kind") == TOTAL_ROW))
        .select(
            "row_kind",
            "source",
            "buyers",
            as_double("revenue"),
            as_double("spend"),
            ltv.alias("ltv"),
            cac.alias("cac"),
            when(cac > 0, ratio(ltv, cac)).alias("ltv_to_cac"),
        )
    )


@requires_columns(deals=["source"])
def monthly_romi_by_source(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute monthly and cumulative ROMI per source to show when each source breaks even."""
    monthly_totals = _aggregate_by_period(
        deals, revenue(), spend, [sum_spend()], month_start
    )
    window = Window.partitionBy("source").orderBy("period")
    cumulative_revenue = F.sum("revenue").over(window)
    cumulative_spend = F.sum("spend").over(window)
    return monthly_totals.select(
        "source",
        col("period").alias("month_start"),
        as_double("revenue"),
        as_double("spend"),
        romi_percent().alias("romi_pct"),
        as_double(cumulative_revenue).alias("cumulative_revenue"),
        as_double(cumulative_spend).alias("cumulative_spend"),
    ).withColumn(
        "cumulative_romi_pct", romi_percent("cumulative_revenue", "cumulative_spend")
    )


@requires_columns(deals=["source", "campaign"])
def campaign_performance(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute advertising, sales and ROMI metrics per source and campaign."""
    keys = ["source", "campaign"]
    ad_totals = spend.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        sum_spend(),
    )
    sales_totals = (
        deals.filter("source IS NOT NULL")
        .fillna({"campaign": UNKNOWN})
        .groupBy(*keys)
        .agg(row_count("deals"), paid_row_count(), revenue())
    )
    return join_aggregates(ad_totals, sales_totals, keys).withColumns(
        {
            "spend": as_double("spend"),
            "revenue": as_double("revenue"),
            "ctr_pct": percent("clicks", "impressions"),
            "cost_per_click": ratio("spend", "clicks"),
            "cost_per_lead": ratio("spend", "deals"),
            "cac": ratio("spend", "paid"),
            "romi_pct": romi_percent(),
        }
    )


@requires_columns(deals=["source"])
def daily_source_trend(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Return gap-filled daily leads and spend per source, with rolling seven-day sums."""
    window_7d = (
        Window.partitionBy("source").orderBy("day").rowsBetween(-6, Window.currentRow)
    )
    return (
        _build_daily_series(deals, spend)
        .select(
            "source",
            "day",
            "deals",
            as_double("spend"),
            F.sum("deals").over(window_7d).alias("deals_7d"),
            as_double(F.sum("spend").over(window_7d)).alias("spend_7d"),
        )
        .withColumn("cost_per_lead_7d", ratio("spend_7d", "deals_7d"))
    )


@requires_columns(deals=["source"])
def spend_response_model(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily leads on same-day spend for each source.

    The fit uses every day from the source's first to its last spend record. It measures
    correlation, not causation.
    """
    window = Window.partitionBy("source")
    ad_day = when(col("ad_lines") > 0, col("day"))
    in_ad_period = col("day").between(
        F.min(ad_day).over(window), F.max(ad_day).over(window)
    )
    daily_leads = as_double("deals")
    daily_spend = as_double("spend")
    # Compare min and max, since floating-point variance can be nonzero for constant values.
    spend_varies = F.min("spend") < F.max("spend")
    leads_vary = F.min("deals") < F.max("deals")
    return (
        _build_daily_series(deals, spend)
        .withColumn("in_span", in_ad_period)
        .filter("in_span")
        .groupBy("source")
        .agg(
            row_count("days"),
            when(spend_varies, regr_slope(daily_leads, daily_spend)).alias(
                "leads_per_euro"
            ),
            when(spend_varies, regr_intercept(daily_leads, daily_spend)).alias(
                "base_leads"
            ),
            when(
                spend_varies & leads_vary,
                least(regr_r2(daily_leads, daily_spend), lit(1.0)),
            ).alias("r_squared"),
        )
    )


@requires_columns(deals=["source", "contact_id"])
def first_touch_revenue(deals: DataFrame) -> DataFrame:
    """Compare each source's own deals and revenue with its first-touch attributed totals.

    A single aggregation sums a contact's deals and finds their first source, which avoids joining
    deals back to contacts. Deals without a contact are attributed to their own source.
    """
    sort_key = struct(
        isnull("created_time").alias("undated"), "created_time", POSITION_COLUMN
    )
    touchpoints = (
        deals.filter("source IS NOT NULL")
        .groupBy("contact_id", "source")
        .agg(row_count("deals"), revenue(), F.min(sort_key).alias("arrival"))
    )
    # Emit each touchpoint twice: once keyed by its own source, and once by its contact, if any.
    contact_key = expr("if(first_touch, contact_id, NULL)")
    attributions = (
        touchpoints.withColumn("first_touch", explode(lit([False, True])))
        .groupBy("first_touch", contact_key, when(contact_key.isNull(), col("source")))
        .agg(
            min_by("source", "arrival").alias("source"),
            F.sum("deals").alias("deals"),
            F.sum("revenue").alias("revenue"),
        )
    )

    def sum_attributed(measure: str, first_touch: bool) -> Column:
        return sum_or_zero(when(col("first_touch") == first_touch, col(measure)))

    return attributions.groupBy("source").agg(
        sum_attributed("deals", first_touch=False).alias("own_deals"),
        as_double(sum_attributed("revenue", first_touch=False)).alias("own_revenue"),
        sum_attributed("deals", first_touch=True).alias("first_touch_deals"),
        as_double(sum_attributed("revenue", first_touch=True)).alias(
            "first_touch_revenue"
        ),
    )


def _build_daily_series(deals: DataFrame, spend: DataFrame) -> DataFrame:
    daily_totals = _aggregate_by_period(
        deals, row_count("deals"), spend, [sum_spend(), row_count("ad_lines")], day_of
    )
    return fill_gaps(
        daily_totals.withColumnRenamed("period", "day"), ["source"], "day", DAYS
    )


def _aggregate_by_period(
    deals: DataFrame,
    deal_measure: Column,
    spend: DataFrame,
    spend_measures: list[Column],
    to_period: Callable[[str], Column],
) -> DataFrame:
    """Aggregate deals and spend by source and period. The date range bounds the rows per source."""
    keys = ["source", "period"]
    dated_deals = deals.withColumn("period", to_period("created_time")).dropna(
        subset=keys
    )
    dated_spend = spend.withColumn("period", to_period("spend_date")).dropna(
        subset=keys
    )
    return join_aggregates(
        dated_deals.groupBy(*keys).agg(deal_measure),
        dated_spend.groupBy(*keys).agg(*spend_measures),
        keys,
    )
