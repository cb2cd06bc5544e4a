"""Chi-square statistics for conversion drivers and for imbalances in lead assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from leadledger.functions.numbers import as_double, ratio, sum_or_zero
from leadledger.measures import paid_row_count, row_count
from leadledger.operators.checkpoints import materialize
from leadledger.operators.joins import build_contingency_grid, scalar_aggregate
from leadledger.operators.reshape import create_literal_table, union_all
from leadledger.reports.inputs import requires_columns

LEAD_ATTRIBUTES = (
    "source",
    "campaign",
    "deal_owner_name",
    "quality",
    "level_clean",
    "city_clean",
)


def conversion_driver_tests(
    deals: DataFrame, dimensions: Sequence[str] = LEAD_ATTRIBUTES
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each string dimension against payment.

    Null is treated as its own category.
    """
    category_counts = materialize(
        deals.unpivot("is_paid", list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(row_count("deals"), paid_row_count())
        .drop("value")
    )
    paid_rate = scalar_aggregate(category_counts, ratio(F.sum("paid"), F.sum("deals")))
    expected = col("deals") * paid_rate
    # For a binary outcome, a category's paid and unpaid contributions simplify to a single term.
    chi_square_term = ratio((col("paid") - expected) ** 2, expected * (1 - paid_rate))
    all_dimensions = create_literal_table(
        deals.sparkSession, "dimension string", [[name] for name in dimensions]
    )
    is_testable = count("term") > 1
    return (
        union_all([category_counts.withColumn("term", chi_square_term), all_dimensions])
        .groupBy("dimension")
        .agg(
            count("deals").alias("categories"),
            sum_or_zero("deals").alias("deals"),
            when(is_testable, F.sum("term")).alias("chi_square"),
            when(is_testable, count("deals") - 1).alias("degrees_of_freedom"),
        )
        .withColumn(
            "cramers_v", expr("sqrt(if(chi_square > deals, 1, chi_square / deals))")
        )
    )


@requires_columns(deals=["deal_owner_name", "quality"])
def lead_distribution_anomalies(deals: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compare lead counts per manager and quality with the counts expected under independence.

    A pair is an anomaly if its absolute Pearson residual exceeds ``threshold``. Pairs with no deals
    are included, since never receiving leads of a given quality can also be an anomaly.
    """
    observed = materialize(
        deals.dropna(subset=["deal_owner_name", "quality"])
        .groupBy(col("deal_owner_name").alias("manager"), "quality")
        .agg(row_count("observed"))
    )
    manager_totals = observed.groupBy("manager").agg(
        F.sum("observed").alias("of_manager")
    )
    quality_totals = observed.groupBy("quality").agg(
        F.sum("observed").alias("of_quality")
    )
    total_deals = scalar_aggregate(observed, F.sum("observed"))
    return (
        build_contingency_grid(manager_totals, quality_totals)
        .join(observed, ["manager", "quality"], "left")
        .select(
            "manager",
            "quality",
            coalesce("observed", lit(0)).alias("observed"),
            ratio(as_double("of_manager") * col("of_quality"), total_deals).alias(
                "expected"
            ),
        )
        .withColumn("residual", expr("(observed - expected) / sqrt(expected)"))
        .withColumn("is_anomaly", F.abs("residual") > threshold)
    )
