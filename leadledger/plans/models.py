"""Scoring, segmentation, forecasting and estimation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.models import (
    forecast,
    lifetime_value,
    manager_effect,
    scoring,
    segments,
)
from leadledger.plans import inputs
from leadledger.plans.analytics import contact_profile


def lead_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier deals to predict each deal's payment probability, and save the model."""
    model_dir = inputs.resolve_output_dir(spark, output_dir)
    return scoring.lead_scoring(inputs.deals(spark, data_dir), model_dir)


def manager_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each manager's effect on payment, controlling for lead source and quality."""
    return manager_effect.manager_effect_adjusted(inputs.deals(spark, data_dir))


def contact_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts into five segments by call, deal and payment behaviour."""
    return segments.contact_segments(contact_profile(spark, data_dir))


def lead_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily new deals per source for the next four weeks, with a backtest."""
    return forecast.lead_volume_forecast(inputs.deals(spark, data_dir))


def student_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each paying student's revenue over the course, adjusted for churn."""
    return lifetime_value.student_lifetime_value(inputs.deals(spark, data_dir))


def student_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the student retention rate after each month of a course."""
    return lifetime_value.student_retention(inputs.deals(spark, data_dir))
