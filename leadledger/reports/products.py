"""Product revenue and unit economics reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from leadledger.functions.numbers import as_double, ratio, ratio_or_zero, rounded
from leadledger.measures import is_total_row, sum_spend
from leadledger.operators.joins import scalar_aggregate
from leadledger.operators.ranking import (
    keep_if_sum_positive,
    top_k,
    with_position,
    with_total_row,
)
from leadledger.reports.inputs import requires_columns
from leadledger.reports.totals import StoredTotals, aggregate_deals_by, spend_amounts


@requires_columns(
    deals=[
        "id",
        "product_clean",
        "is_paid",
        "initial_amount_paid",
        "offer_total_amount",
    ],
    spend=["spend"],
)
def product_unit_economics(
    deals: DataFrame, spend: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the average offer, initial payment and unit margin of paid deals by product.

    Spend is not attributed to products, so all products use the same blended acquisition cost.
    """
    measures = ["deals", "rows", "offered", "revenue"]
    products = with_position(
        aggregate_deals_by(deals, ["is_paid", "product_clean"], stored, measures)
        .filter("is_paid")
        .selectExpr(
            "product_clean AS product", "deals AS buyers", "rows", "offered", "revenue"
        ),
        desc("buyers"),
        "product",
    )
    total_spend = scalar_aggregate(spend_amounts(spend, stored), sum_spend())
    unit_cac = ratio_or_zero(total_spend, scalar_aggregate(products, F.sum("buyers")))
    report_df = with_total_row(products, ["buyers", "rows", "offered", "revenue"])
    return report_df.withColumn("unit_cac", unit_cac).select(
        "position",
        "row_kind",
        "product",
        "buyers",
        rounded(_mean("offered")).alias("avg_offer"),
        rounded(_mean("revenue")).alias("avg_initial"),
        rounded("unit_cac").alias("unit_cac"),
        rounded(_mean("revenue") - col("unit_cac")).alias("unit_margin"),
        rounded("revenue", 0).alias("revenue"),
    )


@requires_columns(deals=["product", "initial_amount_paid"])
def top_products(
    deals: DataFrame, k: int = 10, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the top raw product names by revenue, or no rows if their total is not positive."""
    products = aggregate_deals_by(deals, ["product"], stored, measures=["revenue"])
    top_df = top_k(products, k, desc("revenue"), "product")
    return keep_if_sum_positive(top_df, "revenue").withColumn(
        "revenue", as_double("revenue")
    )


def _mean(sum_col: str) -> Column:
    return when(is_total_row() & (col("buyers") == 0), 0.0).otherwise(
        ratio(sum_col, "rows")
    )
