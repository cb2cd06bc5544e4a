"""The datasets produced by a full analysis run, in presentation order."""

from pyspark.sql import DataFrame

from leadledger.measures import lead_totals
from leadledger.reports import (
    calls,
    conversion,
    geography,
    managers,
    marketing,
    overview,
    products,
    profiling,
)
from leadledger.reports.totals import StoredTotals

REPORTS = (
    calls.call_segments,
    profiling.field_completeness,
    overview.kpi_dashboard,
    profiling.numeric_stats,
    managers.manager_scorecard,
    conversion.level_value_score,
    conversion.conversion_by_course_duration,
    conversion.conversion_by_months_of_study,
    conversion.conversion_by_stage,
    conversion.conversion_by_quality,
    conversion.lost_reasons,
    overview.sales_funnel,
    marketing.romi_by_source,
    geography.geo_report,
    products.product_unit_economics,
)

CHARTS = (
    overview.monthly_deals,
    conversion.level_conversion,
    products.top_products,
    marketing.top_romi_sources,
    geography.top_city_leads,
    geography.top_city_revenue,
    managers.top_manager_conversion,
    conversion.quality_distribution,
    marketing.cac_by_source,
    marketing.source_total_vs_paid,
    overview.funnel_shares,
)


def shared_totals(
    deals: DataFrame, spend: DataFrame, stored: StoredTotals | None = None
) -> list[DataFrame]:
    """Return the aggregates shared by several datasets. Cache them to avoid recomputation."""
    return [
        lead_totals(deals),
        geography.city_totals(deals, stored),
        conversion.level_totals(deals, stored),
        marketing.source_returns(deals, spend, stored),
    ]
