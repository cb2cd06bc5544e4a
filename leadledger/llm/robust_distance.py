"""Per-group robust Mahalanobis distances, using only native Spark expressions.

Each group's centre and covariance come from the Minimum Covariance Determinant (MCD) estimator,
which uses the half of the points whose covariance has the smallest determinant. That subset is
found by concentration steps (C-steps), each of which refits on the points closest to the previous
fit (Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant
Estimator", 1999). A final reweighting step refits on all inliers of the robust fit.

Each step is a single aggregation over all groups. Points are pre-aggregated into narrow distance
bins, so selecting the closest half of a group sorts only the bins, not the points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    struct,
    transform,
    when,
)

from leadledger.operators.checkpoints import materialize_columns

_SUPPORT_FRACTION = 0.5
_INLIER_QUANTILE = 0.975
_BINS_PER_LOG_DISTANCE = 32
_LOG_DETERMINANT_TOLERANCE = 0.01
_MAX_ITERATIONS = 50


def robust_estimates(
    points: DataFrame, std_floors: Sequence[float], prior_points: float
) -> DataFrame:
    """Estimate the ``centre`` and ``precision`` matrix of the ``point`` arrays in each ``group``.

    The square of each dimension's floor is added to its variance, which keeps the covariance
    invertible when most points are identical. Every group is initialised from the pooled estimate
    and uses it as a prior with the weight of ``prior_points`` observations, so groups of any size
    get an estimate.
    """
    pooled = points.select(lit(0).alias("group"), "point")
    medians = (percentile_approx(col("point")[i], 0.5) for i in range(len(std_floors)))
    initial = pooled.groupBy("group").agg(
        array(*medians).alias("centre"),
        _matrix_literal(_diagonal_matrix([floor**-2 for floor in std_floors])).alias(
            "precision"
        ),
    )
    pooled_estimate = _Estimator(std_floors).fit(pooled, initial).first()
    if pooled_estimate is None:
        return _initial_estimates(
            points, [0.0] * len(std_floors), _diagonal_matrix(std_floors)
        )
    initial = _initial_estimates(
        points, pooled_estimate.centre, pooled_estimate.precision
    )
    return _Estimator(std_floors, pooled_estimate, prior_points).fit(points, initial)


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i}][{j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(f"greatest(0D, {' + '.join(terms)})")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection.

    This is the squared distance that contains the given fraction of normally distributed points.
    """
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        if _chi_square_cdf(mid, dof) < probability:
            low = mid
        else:
            high = mid
    return high


class _Estimator:
    """MCD estimator. Each moment column is named after the dimensions whose product it averages."""

    def __init__(
        self,
        std_floors: Sequence[float],
        prior: Row | None = None,
        prior_points: float = 0,
    ) -> None:
        self._floors = std_floors
        self._prior = prior
        self._prior_points = prior_points
        self._axes = range(len(std_floors))
        moment_axes = [*zip(self._axes), *combinations_with_replacement(self._axes, 2)]
        self._moments = {
            _moment_column_name(*axes): " * ".join(f"point[{i}]" for i in axes)
            for axes in moment_axes
        }

    def fit(self, points: DataFrame, initial: DataFrame) -> DataFrame:
        group_window = Window.partitionBy("group")
        closer_count = F.sum("n").over(group_window.orderBy("shell")) - col("n")
        remaining_support = (
            _SUPPORT_FRACTION * F.sum("n").over(group_window) - closer_count
        )
        support_weight = greatest(least(remaining_support / col("n"), lit(1)), lit(0))
        estimates = materialize_columns(
            initial.withColumn("log_determinant", lit(math.inf))
        )
        for _ in range(_MAX_ITERATIONS):
            estimates = self._refit(
                points, estimates, support_weight, _SUPPORT_FRACTION
            )
            if estimates.filter(col("gain") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
                break
        max_inlier_bin = _distance_bin(
            lit(chi_square_quantile(_INLIER_QUANTILE, len(self._axes)))
        )
        inlier_weight = (col("shell") <= max_inlier_bin).cast("double")
        return self._refit(points, estimates, inlier_weight, _INLIER_QUANTILE)

    def _refit(
        self,
        points: DataFrame,
        estimates: DataFrame,
        bin_weight: Column,
        coverage: float,
    ) -> DataFrame:
        bin_totals = (
            points.join(estimates, "group")
            .groupBy(
                "group", _distance_bin(squared_distance(len(self._axes))).alias("shell")
            )
            .agg(
                count("*").alias("n"),
                F.max("log_determinant").alias("before"),
                *(
                    expr(f"sum({product}) AS {name}")
                    for name, product in self._moments.items()
                ),
            )
        )
        means = (
            bin_totals.withColumn("weight", bin_weight)
            .groupBy("group")
            .agg(
                F.max("before").alias("before"),
                *map(self._weighted_mean, self._moments),
            )
        )
        inverse = _invert_matrix(self._scatter(coverage), len(self._axes))
        return materialize_columns(
            means.withColumn("inverse", inverse).select(
                "group",
                *self._moments,
                array(*map(_moment_column_name, self._axes)).alias("centre"),
                col("inverse.matrix").alias("precision"),
                "inverse.log_determinant",
                expr("before - inverse.log_determinant AS gain"),
            )
        )

    def _weighted_mean(self, moment: str) -> Column:
        prior_sum = self._prior_points * self._prior[moment] if self._prior else 0
        return expr(
            f"(sum(weight * {moment}) + {prior_sum}D) / (sum(weight * n) + {self._prior_points}D)"
        ).alias(moment)

    def _scatter(self, coverage: float) -> Column:
        """Return the covariance matrix, with the squared floors added to its diagonal.

        A consistency factor corrects for the normal tails excluded by ``coverage``.
        """
        dof = len(self._axes)
        correction = coverage / _chi_square_cdf(
            chi_square_quantile(coverage, dof), dof + 2
        )
        ridge = _diagonal_matrix([floor**2 for floor in self._floors])

        def build_entry_sql(i: int, j: int) -> str:
            return f"{correction}D * ({_moment_column_name(i, j)} - {_moment_column_name(i)} * {_moment_column_name(j)}) + {ridge[i][j]}D"

        rows = (
            f"array({', '.join(build_entry_sql(i, j) for j in self._axes)})"
            for i in self._axes
        )
        return array(*map(expr, rows))


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct of the inverse ``matrix`` and the input's ``log_determinant``.
    """

    def eliminate(state: Column, k: Column) -> Column:
        current = state.matrix
        pivot = current[k][k]

        def update_entry(i: Column, j: Column) -> Column:
            pivot_row_value = when(j == k, 1.0).otherwise(current[k][j]) / pivot
            other_row_value = (
                when(j == k, 0.0).otherwise(current[i][j])
                - current[i][k] * pivot_row_value
            )
            return when(i == k, pivot_row_value).otherwise(other_row_value)

        updated = transform(
            current, lambda row, i: transform(row, lambda _, j: update_entry(i, j))
        )
        return build_state(updated, state.log_determinant + log(pivot))

    def build_state(entries: Column, log_determinant: Column) -> Column:
        return struct(entries.alias("matrix"), log_determinant.alias("log_determinant"))

    pivot_indices = sequence(lit(0), lit(size - 1))
    return aggregate(pivot_indices, build_state(matrix, lit(0.0)), eliminate)


def _initial_estimates(
    points: DataFrame, centre: list[float], precision: list[list[float]]
) -> DataFrame:
    groups = points.select("group").distinct()
    return groups.withColumns(
        {"centre": lit(centre), "precision": _matrix_literal(precision)}
    )


def _distance_bin(distance_sq: Column) -> Column:
    return F.floor(log(distance_sq + 1e-6) * _BINS_PER_LOG_DISTANCE)


def _moment_column_name(*axes: int) -> str:
    return "_".join(["moment", *map(str, sorted(axes))])


def _diagonal_matrix(values: Sequence[float]) -> list[list[float]]:
    axes = range(len(values))
    return [[float(values[i]) if i == j else 0.0 for j in axes] for i in axes]


def _matrix_literal(rows: list[list[float]]) -> Column:
    return array(*map(lit, rows))


def _chi_square_cdf(distance_sq: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the lower incomplete gamma function."""
    shape, x = dof / 2, distance_sq / 2
    orders = (shape + n for n in range(int(2 * x) + 60))
    return sum(
        math.exp(order * math.log(x) - x - math.lgamma(order + 1)) for order in orders
    )
