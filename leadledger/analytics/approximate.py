"""Sketch-based approximate metrics for tables where exact aggregation is too expensive.

Sketch size is fixed regardless of cardinality, and each task shuffles only its sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from leadledger.functions.numbers import as_double
from leadledger.functions.periods import month_start
from leadledger.measures import row_count
from leadledger.operators.joins import scalar_aggregate
from leadledger.operators.ranking import TOTAL_ROW
from leadledger.operators.reshape import union_all
from leadledger.operators.subtotals import ensure_grand_total
from leadledger.rules import CALL_BAND, CallBand

PERCENTILES = (25, 50, 75, 90, 99)

# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 4_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Tracking this many items bounds each count's error to 0.05% of the row count.
_MAX_ITEMS_TRACKED = 10_000


def approx_call_segments(calls: DataFrame, band: CallBand = CALL_BAND) -> DataFrame:
    """Count short, long and normal calls. Counts are exact given the approximate upper cutoff."""
    duration = col("duration_seconds")
    cutoff = col("cutoff")
    approx_cutoff = percentile_approx(
        duration, band.upper_quantile, _PERCENTILE_ACCURACY
    )
    is_normal = duration.between(band.min_seconds, cutoff)
    return calls.select(
        duration, scalar_aggregate(calls, approx_cutoff).alias("cutoff")
    ).agg(
        row_count("calls"),
        count_if(duration < band.min_seconds).alias("short_calls"),
        F.max(cutoff).alias("p99_seconds"),
        count_if(duration > cutoff).alias("long_calls"),
        count_if(is_normal).alias("normal_calls"),
        avg(when(is_normal, duration)).alias("avg_normal_seconds"),
    )


def approx_numeric_quantiles(
    deals: DataFrame,
    calls: DataFrame,
    spend: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of amounts, call durations and ad metrics in one pass per table."""
    return union_all(
        [
            _approx_percentiles(
                deals, ["initial_amount_paid", "offer_total_amount"], percentiles
            ),
            _approx_percentiles(calls, ["duration_seconds"], percentiles),
            _approx_percentiles(spend, ["impressions", "clicks", "spend"], percentiles),
        ]
    )


def approx_leads_rollup(deals: DataFrame) -> DataFrame:
    """Estimate distinct leads, buyers and contacts per source and month, per source, and overall.

    Subtotals merge the monthly sketches, so an id seen in several months counts once.
    """
    distinct_exprs = {
        "leads": "id",
        "buyers": "if(is_paid, id, NULL)",
        "contacts": "contact_id",
    }
    monthly_sketches = (
        deals.dropna(subset=["source", "created_time"])
        .groupBy("source", month_start("created_time").alias("month_start"))
        .agg(
            row_count("row_count"),
            *(
                hll_sketch_agg(F.expr(expr), _HLL_LG_CONFIG_K).alias(name)
                for name, expr in distinct_exprs.items()
            ),
        )
    )
    row_kind = (
        when(grouping("source") == 1, TOTAL_ROW)
        .when(grouping("month_start") == 1, "source")
        .otherwise("month")
    )
    rollup = monthly_sketches.rollup("source", "month_start").agg(
        row_kind.alias("row_kind"),
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_exprs
        ),
    )
    defaults = dict.fromkeys(["row_count", *distinct_exprs], 0)
    return ensure_grand_total(rollup, row_kind=TOTAL_ROW, **defaults).select(
        "row_kind", "source", "month_start", "row_count", *distinct_exprs
    )


def approx_frequent_values(
    calls: DataFrame, deals: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Find contacts, campaigns, cities and lost reasons with estimated share over ``min_share``."""
    return union_all(
        [
            _approx_frequent_items(calls, ["contact_id"], min_share),
            _approx_frequent_items(
                deals, ["campaign", "city_clean", "lost_reason"], min_share
            ),
        ]
    )


def _approx_percentiles(
    df: DataFrame, fields: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = {
        name: percentile_approx(as_double(name), probabilities, _PERCENTILE_ACCURACY)
        for name in fields
    }
    return (
        _aggregate_sketches_by_field(df, sketches)
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .selectExpr("field", "percentile", "value_count", "get(sketch, place) AS value")
    )


def _approx_frequent_items(
    df: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    # Upper bound on the number of values that can exceed min_share, even with overestimated counts.
    top_k = int(2 / min_share)
    max_tracked = max(_MAX_ITEMS_TRACKED, 20 * top_k)
    sketches = {
        name: F.expr(f"approx_top_k({name}, {top_k}, {max_tracked})") for name in fields
    }
    return (
        _aggregate_sketches_by_field(df, sketches)
        .selectExpr(
            "field", "inline(sketch) AS (value, estimated_count)", "value_count"
        )
        .filter(
            isnotnull("value")
            & (col("estimated_count") > col("value_count") * min_share)
        )
        .withColumnRenamed("value_count", "field_total")
    )


def _aggregate_sketches_by_field(
    df: DataFrame, sketches: dict[str, Column]
) -> DataFrame:
    """Compute ``value_count`` and the ``sketch`` result per ``field`` in a single aggregation."""
    field_structs = (
        struct(
            lit(name).alias("field"),
            count(name).alias("value_count"),
            sketch.alias("sketch"),
        )
        for name, sketch in sketches.items()
    )
    return df.agg(array(*field_structs).alias("fields")).select(inline("fields"))
