"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, make_dt_interval, month, trunc, year


def day_of(time: str) -> Column:
    return col(time).cast("date")


def month_start(time: str) -> Column:
    return trunc(day_of(time), "month")


def hour_start(time: str) -> Column:
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def months_from(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(later) - year(earlier)) * 12 + month(later) - month(earlier)


def seconds_between(earlier: str, later: str) -> Column:
    return (col(later) - col(earlier)).cast("bigint")


def epoch_seconds(time: str) -> Column:
    """Return wall-clock seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (col(time) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")
