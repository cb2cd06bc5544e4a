"""Queries that build the standard reports and chart datasets, individually or in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.cleaning.cities import city_variants
from leadledger.jobs.analysis import run_analysis
from leadledger.jobs.cleaning import run_cleaning
from leadledger.operators.checkpoints import materialize_columns
from leadledger.plans import inputs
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
from leadledger.schema import POSITION_COLUMN


def analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the exports, then write and list every report and chart dataset."""
    base_dir = inputs.resolve_output_dir(spark, output_dir)
    run_cleaning(spark, data_dir, f"{base_dir}/cleaned")
    return run_analysis(spark, f"{base_dir}/cleaned", f"{base_dir}/datasets")


def trim_call_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with a duration between 90 seconds and the 99th percentile, inclusive."""
    columns = (
        POSITION_COLUMN,
        "id",
        "contact_id",
        "call_start_time",
        "duration_seconds",
        "call_owner_name",
    )
    return calls.trim_call_outliers(inputs.materialize_calls(spark, data_dir, *columns))


def call_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise calls by duration segment: short, long and normal."""
    return calls.call_segments(inputs.calls(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each deal field."""
    return profiling.field_completeness(inputs.deals(spark, data_dir))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, spend, ROMI, leads, buyers, conversion, first payment and CAC."""
    return overview.kpi_dashboard(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics of amounts, call durations and advertising measures."""
    return profiling.numeric_stats(
        inputs.deals(spark, data_dir),
        inputs.calls(spark, data_dir),
        inputs.spend(spark, data_dir),
    )


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manager's share of contacts with their share of revenue."""
    return managers.manager_scorecard(
        inputs.contacts(spark, data_dir), inputs.deals(spark, data_dir)
    )


def level_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank language levels by lead share multiplied by conversion rate."""
    return conversion.level_value_score(inputs.deals(spark, data_dir))


def conversion_by_course_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by offered course duration."""
    return conversion.conversion_by_course_duration(inputs.deals(spark, data_dir))


def conversion_by_months_of_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by number of months studied."""
    return conversion.conversion_by_months_of_study(inputs.deals(spark, data_dir))


def conversion_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by deal stage."""
    return conversion.conversion_by_stage(inputs.deals(spark, data_dir))


def conversion_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by lead quality rating."""
    return conversion.conversion_by_quality(inputs.deals(spark, data_dir))


def lost_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lost deals by reason."""
    return conversion.lost_reasons(inputs.deals(spark, data_dir))


def sales_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales funnel from contacts to deals to payments."""
    return overview.sales_funnel(
        inputs.contacts(spark, data_dir), inputs.deals(spark, data_dir)
    )


def romi_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on marketing investment (ROMI) per source."""
    return marketing.romi_by_source(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def geo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals, conversion and revenue by city."""
    return geography.geo_report(inputs.deals(spark, data_dir))


def merged_geo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report, mapping misspelled and address-like values to canonical names."""
    deals = materialize_columns(
        inputs.deals(spark, data_dir).select(*geography.geo_report.needs["deals"])
    )
    return geography.geo_report(deals, variants=city_variants(deals))


def product_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer amount, first payment, CAC and margin per buyer for each product."""
    return products.product_unit_economics(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def monthly_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals created per calendar month."""
    return overview.monthly_deals(inputs.deals(spark, data_dir))


def level_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by recognised language level."""
    return conversion.level_conversion(inputs.deals(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(inputs.deals(spark, data_dir))


def top_romi_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources by ROMI."""
    return marketing.top_romi_sources(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def top_city_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead counts for the ten highest-revenue cities."""
    return geography.top_city_leads(inputs.deals(spark, data_dir))


def top_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for the ten highest-revenue cities."""
    return geography.top_city_revenue(inputs.deals(spark, data_dir))


def top_manager_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten managers by conversion rate."""
    return managers.top_manager_conversion(inputs.deals(spark, data_dir))


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each quality rating."""
    return conversion.quality_distribution(inputs.deals(spark, data_dir))


def cac_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sources with the highest customer acquisition cost (CAC)."""
    return marketing.cac_by_source(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def source_total_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and paid deal counts for the ten largest sources."""
    return marketing.source_total_vs_paid(inputs.deals(spark, data_dir))


def funnel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funnel stage's volume as a share of all contacts."""
    return overview.funnel_shares(
        inputs.contacts(spark, data_dir), inputs.deals(spark, data_dir)
    )
