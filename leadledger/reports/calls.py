"""Segment calls by duration to separate conversations from unanswered calls and lines left open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from leadledger.functions.numbers import percent, rounded, sum_or_zero
from leadledger.operators import quantiles
from leadledger.operators.joins import scalar_aggregate
from leadledger.operators.reshape import unpivot_to_rows
from leadledger.reports.inputs import requires_columns
from leadledger.reports.totals import StoredTotals, call_durations
from leadledger.rules import CALL_BAND, CallBand


@requires_columns(calls=["duration_seconds"])
def trim_call_outliers(calls: DataFrame, band: CallBand = CALL_BAND) -> DataFrame:
    """Return calls whose duration is within ``band``, inclusive of both bounds."""
    return calls.filter(is_normal_call(calls, band))


@requires_columns(calls=["duration_seconds"])
def call_segments(
    calls: DataFrame, band: CallBand = CALL_BAND, stored: StoredTotals | None = None
) -> DataFrame:
    """Return counts and shares for all, short, long and normal calls, and the mean normal duration.

    Segments are counted independently: if the upper cut-off is below the lower one, a call can be
    both short and long.
    """
    durations = quantiles.rank_histogram(call_durations(calls, stored), [])
    cutoff = _upper_cutoff(durations, band)
    seconds = col("value")
    is_normal = seconds.between(band.min_seconds, cutoff)
    segment_conditions = {
        "all": lit(True),
        "short": seconds < band.min_seconds,
        "long": seconds > cutoff,
        "normal": is_normal,
    }
    totals = durations.agg(
        *(
            sum_or_zero(when(condition, col("frequency"))).alias(name)
            for name, condition in segment_conditions.items()
        ),
        quantiles.quantile(band.upper_quantile).alias("cutoff"),
        rounded(quantiles.mean(is_normal), 1).alias("average"),
    )
    lower_bound = float(band.min_seconds)
    upper_bound = col("cutoff")
    average = col("average")

    def get_count_and_share(segment: str) -> tuple[Column, Column]:
        return col(segment), rounded(percent(segment, "all"), 1)

    return unpivot_to_rows(
        totals,
        [
            "segment",
            "lower_seconds",
            "upper_seconds",
            "calls",
            "share_pct",
            "avg_seconds",
        ],
        [
            ("all", None, None, *get_count_and_share("all"), None),
            ("short", None, lower_bound, *get_count_and_share("short"), None),
            ("long", upper_bound, None, *get_count_and_share("long"), None),
            (
                "normal",
                lower_bound,
                upper_bound,
                *get_count_and_share("normal"),
                average,
            ),
        ],
    ).withColumn("avg_minutes", rounded(col("avg_seconds") / 60, 1))


def is_normal_call(calls: DataFrame, band: CallBand = CALL_BAND) -> Column:
    """Return a predicate for calls within ``band``, using the exact cut-off over all ``calls``."""
    durations = quantiles.rank_histogram(
        quantiles.histogram(calls, [], "duration_seconds"), []
    )
    return is_in_band("duration_seconds", durations, band)


def is_in_band(
    duration_col: str, ranked_durations: DataFrame, band: CallBand
) -> Column:
    return col(duration_col).between(
        band.min_seconds, _upper_cutoff(ranked_durations, band)
    )


def _upper_cutoff(ranked_durations: DataFrame, band: CallBand) -> Column:
    return scalar_aggregate(ranked_durations, quantiles.quantile(band.upper_quantile))
