"""Fill gaps in aggregated time series.

The input has one row per key and period, so window sizes are bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from leadledger.functions.periods import months_from


class DateStep(NamedTuple):
    """Functions to count the periods between two dates and to add periods to a date."""

    count: Callable[[Column, Column], Column]
    advance: Callable[[Column, Column], Column]


DAYS = DateStep(lambda start, end: datediff(end, start), date_add)
MONTHS = DateStep(months_from, add_months)


def fill_gaps(
    series: DataFrame, keys: Sequence[str], period: str, step: DateStep
) -> DataFrame:
    """Add a zero-filled row for every missing period between each key's first and last period."""
    start, offset = col(period), col("_offset")
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(period))
    measures = [name for name in series.columns if name not in (*keys, period)]
    return (
        series.withColumn(
            "_absent", coalesce(step.count(start, next_period) - 1, lit(0))
        )
        .withColumn("_offset", explode(sequence(lit(0), "_absent")))
        .select(
            *keys,
            step.advance(start, offset).alias(period),
            *(
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def last_active_day(df: DataFrame, day: Column, weight: Column | int = 1) -> Column:
    """Return the latest day with significant activity, ignoring outliers such as mistyped dates.

    A day qualifies if it has at least two rows and at least 1 in 100,000 of all dated rows. If none
    qualifies, the latest day is used. Each input row counts as ``weight`` rows. The window size is
    bounded by the number of distinct days.
    """
    daily_counts = (
        df.groupBy(day.alias("day")).agg(F.sum(lit(weight)).alias("rows")).dropna()
    )
    min_rows = greatest(F.sum("rows").over(Window.partitionBy()) / 100_000, lit(2))
    flagged = daily_counts.withColumn("busy", when(col("rows") >= min_rows, col("day")))
    return lit(flagged.agg(coalesce(F.max("busy"), F.max("day"))).first()[0]).cast(
        "date"
    )
