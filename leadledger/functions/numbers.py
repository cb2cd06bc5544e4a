"""Ratios and rounding. Monetary values are summed as decimals and cast to double only here."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    java_method,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)


def as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def rounded(value: Column | str, decimals: int = 2) -> Column:
    """Round the scaled double half to even, matching NumPy. Never returns negative zero."""
    scale = float(10**decimals)
    return rint(as_double(value) * scale) / scale + 0.0


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    divisor = as_double(denominator)
    return when(divisor > 0, try_divide(as_double(numerator), divisor)).otherwise(0.0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return ratio(numerator, denominator) * 100


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return ratio_or_zero(numerator, denominator) * 100


def romi_percent(
    revenue: Column | str = "revenue", spend: Column | str = "spend"
) -> Column:
    """Compute return on marketing investment as a percentage, or null if there is no spend."""
    return percent(as_double(revenue) - as_double(spend), spend)


def percent_text(value: Column | str, decimals: int = 1) -> Column:
    """Format a percentage as a string such as ``40.0%``."""
    return format_string(f"%.{decimals}f%%", rounded(value, decimals))


def chi_square_tail(statistic: Column) -> Column:
    """Return the upper tail probability of a chi-square statistic with one degree of freedom."""
    # Spark SQL has no error function, but ships Commons Math.
    p_value = java_method(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), sqrt(statistic / 2)
    )
    return when(statistic.isNotNull(), p_value.cast("double"))
