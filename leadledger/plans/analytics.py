"""Response time, cohort, channel and people analytics, plus tables for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.analytics import (
    approximate,
    arrears,
    association,
    breakdowns,
    channels,
    people,
    response,
    trends,
)
from leadledger.cleaning.tables import clean, parse_raw_rows
from leadledger.jobs import mart
from leadledger.plans import inputs
from leadledger.schema import CONTACTS, PAYMENTS, VISITS
from leadledger.sources.exports import read_export
from leadledger.sources.parquet_tables import store_parquet


def first_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's first call and whether it met the 60-minute SLA."""
    return response.first_response_time(
        inputs.deals(spark, data_dir), inputs.calls(spark, data_dir)
    )


def response_sla_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion lift for deals whose first call met the SLA."""
    return response.response_sla_conversion(
        inputs.deals(spark, data_dir), inputs.calls(spark, data_dir)
    )


def response_sla_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether payment is independent of meeting the response SLA, overall and per source."""
    return response.response_sla_chi_square(
        inputs.deals(spark, data_dir), inputs.calls(spark, data_dir)
    )


def sla_revenue_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional buyers and revenue per source if late first calls met the SLA."""
    return response.sla_revenue_potential(
        inputs.deals(spark, data_dir), inputs.calls(spark, data_dir)
    )


def manager_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise time to first call for each manager's leads."""
    return response.manager_response_times(
        inputs.deals(spark, data_dir), inputs.calls(spark, data_dir)
    )


def neglected_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deals whose contact has had no call for more than two weeks."""
    return response.neglected_deals(
        inputs.deals(spark, data_dir), inputs.calls(spark, data_dir)
    )


def conversion_by_call_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion by the number of conversations held while a deal was open."""
    return response.conversion_by_call_effort(
        inputs.deals(spark, data_dir), inputs.calls(spark, data_dir)
    )


def conversion_driver_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each lead attribute and payment."""
    return association.conversion_driver_tests(inputs.deals(spark, data_dir))


def lead_distribution_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers assigned far more or fewer leads of a given quality than expected."""
    return association.lead_distribution_anomalies(inputs.deals(spark, data_dir))


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion of each monthly deal cohort over the following months."""
    return trends.cohort_conversion(inputs.deals(spark, data_dir))


def revenue_metric_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue changes into leads, conversion and payment per buyer."""
    return trends.revenue_metric_tree(inputs.deals(spark, data_dir))


def deal_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of days deals take to close."""
    return trends.deal_velocity(inputs.deals(spark, data_dir))


def deal_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies between deal stages."""
    return trends.deal_stage_transitions(inputs.deals(spark, data_dir))


def ltv_cac_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lifetime value (LTV) with customer acquisition cost (CAC) per source."""
    return channels.ltv_cac_by_source(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def monthly_romi_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative return on marketing investment (ROMI) per source."""
    return channels.monthly_romi_by_source(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics per campaign, from impressions to ROMI."""
    return channels.campaign_performance(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def daily_source_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily leads and spend per source, with seven-day rolling sums."""
    return channels.daily_source_trend(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal leads associated with one euro of daily ad spend, per source."""
    return channels.spend_response_model(
        inputs.deals(spark, data_dir), inputs.spend(spark, data_dir)
    )


def first_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to each person's first-touch source."""
    return channels.first_touch_revenue(inputs.deals(spark, data_dir))


def paid_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals flagged as paid only by a text match, by a demo price or despite being lost."""
    return breakdowns.paid_rule_audit(inputs.deals(spark, data_dir))


def conversion_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return conversion by source, level and quality with all subtotals."""
    cube = breakdowns.conversion_cube(inputs.deals(spark, data_dir))
    return store_parquet(
        cube, f"{inputs.resolve_output_dir(spark, output_dir)}/conversion_cube"
    )


def publish_deal_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish enriched deals partitioned by month and return the stored mart's control totals.

    The latest month is republished, as in a daily refresh, so the totals also show that a refresh
    is idempotent and leaves other partitions unchanged.
    """
    mart_dir = inputs.resolve_output_dir(spark, output_dir)
    deals = inputs.deals(spark, data_dir)
    mart.publish_all(deals, mart_dir)
    latest_month = (
        mart.read_mart(spark, mart_dir, deals.schema).agg(F.max(mart.MONTH)).first()[0]
    )
    mart.publish_month(deals, mart_dir, latest_month)
    return mart.reconcile(mart.read_mart(spark, mart_dir, deals.schema))


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner, calls, deals and revenue for each contact."""
    return people.contact_profile(
        inputs.contacts(spark, data_dir),
        inputs.calls(spark, data_dir),
        inputs.deals(spark, data_dir),
    )


def person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner, calls, deals and revenue for each person across all their contact ids."""
    return people.person_profile(
        read_export(spark, data_dir, CONTACTS),
        inputs.calls(spark, data_dir),
        inputs.deals(spark, data_dir),
    )


def instalment_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount paid, payment date and delay for each instalment that has fallen due."""
    return arrears.instalment_arrears(
        inputs.deals(spark, data_dir),
        clean(read_export(spark, data_dir, PAYMENTS), PAYMENTS),
        parse_raw_rows(read_export(spark, data_dir, VISITS), VISITS),
    )


def linked_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel that tracks the same people from contact to payment."""
    return people.linked_funnel(contact_profile(spark, data_dir))


def manager_call_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, contacts, conversations and talk time by manager and month."""
    columns = ("call_owner_name", "call_start_time", "contact_id", "duration_seconds")
    return people.manager_call_activity(
        inputs.materialize_calls(spark, data_dir, *columns)
    )


def approx_call_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment calls into short, long and normal using an approximate 99th percentile."""
    durations = inputs.materialize_calls(spark, data_dir, "duration_seconds")
    return approximate.approx_call_segments(durations)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of amounts, call durations and advertising measures."""
    return approximate.approx_numeric_quantiles(
        inputs.deals(spark, data_dir),
        inputs.calls(spark, data_dir),
        inputs.spend(spark, data_dir),
    )


def approx_leads_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up approximate distinct counts of leads, buyers and contacts by source and month."""
    return approximate.approx_leads_rollup(inputs.deals(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent contacts, campaigns, cities and lost reasons."""
    return approximate.approx_frequent_values(
        inputs.calls(spark, data_dir), inputs.deals(spark, data_dir)
    )
