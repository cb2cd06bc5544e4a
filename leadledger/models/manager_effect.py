"""Compare manager performance, adjusting for lead mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from leadledger.functions.numbers import ratio_or_zero
from leadledger.measures import paid_row_count, row_count
from leadledger.operators.checkpoints import materialize_columns
from leadledger.reports.inputs import requires_columns


@requires_columns(deals=["deal_owner_name"])
def manager_effect_adjusted(deals: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each manager's ratio of actual to expected paid deals, given lead source and quality.

    Payment probability is modelled as the segment's rate times the manager's effect, and the two
    are fitted alternately. An effect above 1 means better conversion than on comparable leads.
    Deals are scanned once and aggregated by manager and segment, and the counts are materialized.
    Each step joins one set of factors to the counts and aggregates to update the other set. All
    steps reuse the same two shuffles of the counts.
    """
    counts = materialize_columns(
        deals.filter("deal_owner_name IS NOT NULL")
        .groupBy(
            expr("deal_owner_name AS manager"),
            expr("struct(source, quality) AS segment"),
        )
        .agg(row_count("deals"), paid_row_count())
    )

    def aggregate_by(key: str, df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            F.sum("deals").alias("deals"),
            F.sum("paid").alias("paid"),
            expr("sum(deals * factor) AS expected_paid"),
        )

    def with_factors(key: str, totals: DataFrame) -> DataFrame:
        return counts.join(totals.select(key, factor.alias("factor")), key)

    factor = ratio_or_zero("paid", "expected_paid")
    weighted_counts = counts.withColumn("factor", lit(1.0))
    for _ in range(iterations):
        managers = aggregate_by(
            "manager", with_factors("segment", aggregate_by("segment", weighted_counts))
        )
        weighted_counts = with_factors("manager", managers)
    return managers.withColumn("effect", factor)
