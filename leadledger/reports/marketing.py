"""Spend and revenue reports by marketing source.

Deals with a null source are excluded; cleaning fills null spend sources with "Unknown". Both sides
are aggregated before the join, because a row-level join would fan out and inflate both sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from leadledger.functions.numbers import ratio, romi_percent, rounded
from leadledger.measures import is_total_row
from leadledger.operators.joins import join_aggregates
from leadledger.operators.ranking import top_k, with_position, with_total_row
from leadledger.reports.inputs import requires_columns
from leadledger.reports.totals import StoredTotals, aggregate_deals_by, spend_by_source

_SPEND_COLUMNS = ("source", "spend")


@requires_columns(deals=["source", "initial_amount_paid"], spend=_SPEND_COLUMNS)
def romi_by_source(
    deals: DataFrame, spend: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    """Rank sources by return on marketing investment (ROMI), with revenue, spend and a total."""
    sources = with_position(
        source_returns(deals, spend, stored), romi_percent().desc(), "source"
    )
    show_romi = ~is_total_row() | (col("spend") > 0)
    return with_total_row(sources, ["revenue", "spend"]).select(
        "position",
        "row_kind",
        "source",
        rounded("revenue").alias("revenue"),
        rounded("spend").alias("spend"),
        when(show_romi, rounded(romi_percent())).alias("romi_pct"),
    )


@requires_columns(deals=["source", "initial_amount_paid"], spend=_SPEND_COLUMNS)
def top_romi_sources(
    deals: DataFrame, spend: DataFrame, k: int = 10, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the top ``k`` sources by ROMI, excluding those with no spend."""
    sources = source_returns(deals, spend, stored).withColumn("romi", romi_percent())
    return top_k(sources.filter("romi IS NOT NULL"), k, desc("romi"), "source").select(
        "position",
        "source",
        rounded("romi").alias("romi_pct"),
        expr("romi > 0 AS is_positive"),
    )


@requires_columns(deals=["source", "is_paid"], spend=_SPEND_COLUMNS)
def cac_by_source(
    deals: DataFrame, spend: DataFrame, k: int = 10, stored: StoredTotals | None = None
) -> DataFrame:
    """Return the ``k`` sources with the highest CAC, among those with customers and spend."""
    sources = (
        _aggregate_by_source(deals, "paid", spend, stored)
        .withColumnRenamed("paid", "customers")
        .filter("customers > 0 AND spend > 0")
        .withColumn("cac", ratio("spend", "customers"))
    )
    return top_k(sources, k, desc("cac"), "source").select(
        "position",
        "source",
        rounded("spend").alias("spend"),
        "customers",
        rounded("cac").alias("cac"),
    )


@requires_columns(deals=["id", "source", "is_paid", "initial_amount_paid"])
def source_total_vs_paid(
    deals: DataFrame, k: int = 10, stored: StoredTotals | None = None
) -> DataFrame:
    """Return total and paid deal counts for the top ``k`` sources by deal count."""
    sources = (
        aggregate_deals_by(deals, ["source"], stored)
        .filter("source IS NOT NULL")
        .drop("revenue")
    )
    return top_k(sources, k, desc("deals"), "source")


def source_returns(
    deals: DataFrame, spend: DataFrame, stored: StoredTotals | None = None
) -> DataFrame:
    return _aggregate_by_source(deals, "revenue", spend, stored)


def _aggregate_by_source(
    deals: DataFrame, deal_measure: str, spend: DataFrame, stored: StoredTotals | None
) -> DataFrame:
    deal_totals = aggregate_deals_by(deals, ["source"], stored, [deal_measure]).filter(
        "source IS NOT NULL"
    )
    return join_aggregates(deal_totals, spend_by_source(spend, stored), ["source"])
