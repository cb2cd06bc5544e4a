"""Deal, conversion and revenue reports by city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, when

from leadledger.functions.numbers import as_double, percent, rounded
from leadledger.functions.text import equals_ignoring_case
from leadledger.measures import conversion_pct_with_total
from leadledger.operators import ranking
from leadledger.operators.checkpoints import materialize
from leadledger.operators.reshape import union_all
from leadledger.reports.inputs import requires_columns
from leadledger.reports.totals import StoredTotals, aggregate_deals_by
from leadledger.schema import UNKNOWN

_CITY_COLUMNS = ("id", "city_clean", "is_paid", "initial_amount_paid")
_MEASURES = ("deals", "paid", "revenue")


@requires_columns(deals=_CITY_COLUMNS)
def geo_report(
    deals: DataFrame,
    k: int = 15,
    variants: DataFrame | None = None,
    stored: StoredTotals | None = None,
) -> DataFrame:
    """Return the top ``k`` cities by revenue, one row for all others, unknown cities and a total.

    Each spelling of "unknown" keeps its own row, and all show their combined conversion rate.
    ``variants`` optionally maps a ``city`` value to the ``merged_city`` to aggregate it under.
    """
    totals = city_totals(deals, stored)
    cities = materialize(
        totals if variants is None else _merge_city_variants(totals, variants)
    )
    report_df = union_all(
        [
            ranking.top_k_with_others(
                cities.filter(~_is_unknown()), "city", k, [desc("revenue"), "city"]
            ),
            ranking.with_row_kind(cities.filter(_is_unknown()), ranking.UNKNOWN_ROW),
            ranking.total_row(cities, _MEASURES),
        ]
    )
    # The windows need this small result in one partition. Shuffle to keep upstream work parallel.
    repartitioned = report_df.repartition(1)
    kind_window = Window.partitionBy("row_kind")
    pooled_pct = rounded(
        percent(F.sum("paid").over(kind_window), F.sum("deals").over(kind_window))
    )
    conversion = when(_is_unknown(), pooled_pct).otherwise(conversion_pct_with_total())
    return ranking.number_few(
        repartitioned, ranking.row_kind_order(), *_city_order("revenue")
    ).select(
        "position",
        "row_kind",
        "city",
        "deals",
        "paid",
        conversion.alias("conversion_pct"),
        rounded("revenue", 0).alias("revenue"),
    )


@requires_columns(deals=_CITY_COLUMNS)
def top_city_leads(
    deals: DataFrame,
    k: int = 10,
    rank_by: str = "revenue",
    include_unknown: bool = True,
    stored: StoredTotals | None = None,
) -> DataFrame:
    """Return deal counts for the top ``k`` cities by ``revenue``, ``deals`` or ``paid``.

    Unknown cities appear only if there are fewer than ``k`` known cities.
    """
    top_df = _top_cities(city_totals(deals, stored), k, rank_by, include_unknown)
    return top_df.select("position", "city", "deals")


@requires_columns(deals=_CITY_COLUMNS)
def top_city_revenue(
    deals: DataFrame,
    k: int = 10,
    include_unknown: bool = True,
    stored: StoredTotals | None = None,
) -> DataFrame:
    """Return the top ``k`` cities by revenue, or no rows if their total is not positive."""
    top_df = _top_cities(city_totals(deals, stored), k, "revenue", include_unknown)
    return ranking.keep_if_sum_positive(top_df, "revenue").select(
        "position", "city", as_double("revenue")
    )


def city_totals(deals: DataFrame, stored: StoredTotals | None = None) -> DataFrame:
    return aggregate_deals_by(deals, ["city_clean"], stored).withColumnRenamed(
        "city_clean", "city"
    )


def _top_cities(
    totals: DataFrame, k: int, rank_by: str, include_unknown: bool
) -> DataFrame:
    cities = totals if include_unknown else totals.filter(~_is_unknown())
    return ranking.top_k(cities, k, *_city_order(rank_by))


def _merge_city_variants(cities: DataFrame, variants: DataFrame) -> DataFrame:
    return (
        cities.join(variants.select("city", "merged_city"), "city", "left")
        .groupBy(coalesce("merged_city", "city").alias("city"))
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )


def _city_order(measure: str) -> list[Column]:
    """Return sort keys: known cities by descending ``measure``, then unknown spellings by name."""
    return [when(~_is_unknown(), col(measure)).desc_nulls_last(), asc("city")]


def _is_unknown() -> Column:
    return equals_ignoring_case("city", UNKNOWN)
