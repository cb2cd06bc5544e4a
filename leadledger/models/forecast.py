"""Forecast daily new deals per source as a weekly level multiplied by day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from leadledger.functions.numbers import sum_or_zero
from leadledger.functions.periods import day_of
from leadledger.measures import row_count
from leadledger.operators.checkpoints import materialize
from leadledger.operators.joins import scalar_aggregate
from leadledger.reports.inputs import requires_columns

_DAYS_PER_WEEK = 7
_LEVEL_WEEKS = 6
_PATTERN_WEEKS = 12
# Weekly deal volume at which the level weights the last week and the moving average equally.
_LEVEL_PRIOR_DEALS = 100
# Recent deal count at which per-source and global weekday seasonality are weighted equally.
_PATTERN_PRIOR_DEALS = 300


@requires_columns(deals=["source"])
def lead_volume_forecast(deals: DataFrame, weeks: int = 4) -> DataFrame:
    """Return a ``future`` forecast per source and a ``backtest`` over the most recent weeks.

    The backtest uses only data from before its period. Low counts are noisy, so low-volume sources
    are shrunk toward their moving average and the global weekday seasonality, while high-volume
    sources track their own last week.
    """
    horizon = weeks * _DAYS_PER_WEEK
    daily_counts = materialize(
        deals.dropna(subset=["source", "created_time"])
        .groupBy("source", day_of("created_time").alias("day"))
        .agg(row_count("actual"))
    )
    forecasts = (
        _weekday_forecasts(_history_by_phase(daily_counts, horizon))
        .withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
        .withColumn(
            "day", date_add("origin", col("week") * _DAYS_PER_WEEK + col("weekday") + 1)
        )
    )
    actual = when(col("phase") == "backtest", coalesce("actual", lit(0)))
    return forecasts.join(daily_counts, ["source", "day"], "left").select(
        "source", "day", "phase", actual.alias("actual"), "forecast"
    )


def _history_by_phase(daily_counts: DataFrame, horizon: int) -> DataFrame:
    """Compute trailing totals per phase and source as of the phase's forecast ``origin``.

    ``weekdays`` holds seven totals, starting with the weekday after the origin.
    """
    age_days = datediff("origin", "day")
    actual = col("actual")

    def trailing_sum(weeks: int, count: Column = actual) -> Column:
        return sum_or_zero(when(age_days.between(0, weeks * _DAYS_PER_WEEK - 1), count))

    weekday = pmod(-age_days - 1, lit(_DAYS_PER_WEEK))
    weekday_totals = [
        trailing_sum(_PATTERN_WEEKS, when(weekday == day, actual))
        for day in range(_DAYS_PER_WEEK)
    ]
    origins = f"'backtest', latest - {horizon}, 'future', latest"
    return (
        daily_counts.withColumn("latest", scalar_aggregate(daily_counts, F.max("day")))
        .selectExpr("*", f"stack(2, {origins}) AS (phase, origin)")
        .groupBy("phase", "origin", "source")
        .agg(
            trailing_sum(1).alias("last_week"),
            trailing_sum(_LEVEL_WEEKS).alias("last_weeks"),
            ceil((F.max(age_days) + 1) / _DAYS_PER_WEEK).alias("weeks_known"),
            trailing_sum(_PATTERN_WEEKS).alias("all_weekdays"),
            array(*weekday_totals).alias("weekdays"),
        )
    )


def _weekday_forecasts(history: DataFrame) -> DataFrame:
    """Return one forecast row per phase, source and day of the week."""
    weekday_totals = history.select(
        "*", posexplode("weekdays").alias("weekday", "on_weekday")
    )
    smoothed = F.sum("on_weekday") + 1
    global_shares = weekday_totals.groupBy("phase", "weekday").agg(
        (smoothed / F.sum(smoothed).over(Window.partitionBy("phase"))).alias(
            "common_share"
        )
    )
    weekday_share = (col("on_weekday") + col("common_share") * _PATTERN_PRIOR_DEALS) / (
        col("all_weekdays") + _PATTERN_PRIOR_DEALS
    )
    moving_average = expr(
        f"last_weeks / least(greatest(weeks_known, 1), {_LEVEL_WEEKS})"
    )
    last_week_weight = moving_average / (moving_average + _LEVEL_PRIOR_DEALS)
    level = (
        last_week_weight * col("last_week") + (1 - last_week_weight) * moving_average
    )
    return weekday_totals.join(broadcast(global_shares), ["phase", "weekday"]).select(
        "phase",
        "origin",
        "source",
        "weekday",
        (level * weekday_share).alias("forecast"),
    )
