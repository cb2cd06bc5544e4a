"""Reconcile the payment ledger against each student's instalment schedule.

The initial payment covers the first month. The remainder of the offer is split evenly across the
other months of the course, with an instalment due every 30 days after the first lesson.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from leadledger.functions.periods import day_of
from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.dedup import keep_last
from leadledger.operators.reshape import union_all
from leadledger.operators.scans import running_min, running_sum, scan
from leadledger.operators.series import last_active_day
from leadledger.reports.inputs import requires_columns
from leadledger.rules import DEMO_PRICES
from leadledger.schema import POSITION_COLUMN, Kind

_DAYS_PER_MONTH = 30
_AGING_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}


@requires_columns(deals=["course_duration"])
def instalment_arrears(
    deals: DataFrame, payments: DataFrame, visits: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the amount paid, settlement date and days overdue per student and instalment due.

    A student is a deal whose latest record has a positive initial payment other than a demo price.
    Students owe each course month that had started by their last lesson. Payments, net of
    reversals, are allocated to the oldest instalments first. ``settled_on`` is the date from which
    an instalment has remained fully paid. Days overdue accrue until then or until ``as_of``, which
    defaults to the ``last_active_day`` of lessons. Payments and visits that are undated or after
    ``as_of`` are ignored.
    """
    lessons = materialize_columns(
        visits.groupBy(
            col("deal_id").alias("id"), day_of("visit_time").alias("day")
        ).count()
    )
    as_of_date = (
        lit(as_of) if as_of else last_active_day(lessons, col("day"), col("count"))
    )
    balances = materialize_columns(_daily_balances(payments, as_of_date))
    closing_balances = balances.groupBy("id").agg(
        max_by("balance", "day").alias("balance")
    )
    schedule = _build_instalment_schedule(
        deals, lessons.filter(col("day") <= as_of_date)
    )
    amount_paid = expr(
        "least(greatest(balance - (total_due - amount_due), 0), amount_due)"
    )
    days_late = greatest(
        datediff(coalesce("settled_on", as_of_date), "due_date"), lit(0)
    )
    buckets = (
        when(days_late <= max_days, label) for label, max_days in _AGING_BUCKETS.items()
    )
    ageing = coalesce(
        when(isnotnull("settled_on"), "settled"), *buckets, lit("over_90")
    )
    return (
        _with_settlement_date(schedule, balances)
        .join(closing_balances, "id", "left")
        .select(
            "id",
            "month_no",
            "due_date",
            col("amount_due").cast(Kind.MONEY.sql_type),
            amount_paid.cast(Kind.MONEY.sql_type).alias("amount_paid"),
            "settled_on",
            days_late.alias("days_late"),
            ageing.alias("ageing"),
        )
    )


def _build_instalment_schedule(deals: DataFrame, lessons: DataFrame) -> DataFrame:
    """Return one row per instalment with the cumulative ``total_due``, truncated to whole cents."""

    def cumulative_due(month_expr: str) -> Column:
        return expr(
            f"((rest_cents * ({month_expr} - 1)) DIV (course_duration - 1)) * 0.01"
        )

    initial_payment = col("initial_amount_paid")
    remaining_cents = expr(
        "CAST((offer_total_amount - initial_amount_paid) * 100 AS decimal(18,0))"
    )
    students = (
        keep_last(deals.filter("id IS NOT NULL"), ["id"], [POSITION_COLUMN])
        .filter((initial_payment > 0) & ~initial_payment.isin(*DEMO_PRICES))
        .select("id", "course_duration", remaining_cents.alias("rest_cents"))
    )
    attendance = lessons.groupBy("id").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    months_started = expr(f"datediff(last, first) DIV {_DAYS_PER_MONTH} + 1")
    return (
        students.join(attendance, "id")
        .filter((col("course_duration") > 1) & (months_started > 1))
        .withColumn(
            "month_no",
            explode(sequence(lit(2), least(months_started, "course_duration"))),
        )
        .select(
            "id",
            "month_no",
            expr(f"date_add(first, int(month_no - 1) * {_DAYS_PER_MONTH}) AS due_date"),
            cumulative_due("month_no").alias("total_due"),
            (cumulative_due("month_no") - cumulative_due("month_no - 1")).alias(
                "amount_due"
            ),
        )
        .filter("amount_due > 0")
    )


def _daily_balances(payments: DataFrame, as_of_date: Column) -> DataFrame:
    daily_totals = (
        payments.groupBy(
            col("deal_id").alias("id"), day_of("payment_time").alias("day")
        )
        .agg(F.sum("amount").alias("amount"))
        .filter(isnotnull("id") & (col("day") <= as_of_date))
    )
    return scan(daily_totals, ["id"], ["day"], {"balance": running_sum("amount")}).drop(
        "amount"
    )


def _with_settlement_date(schedule: DataFrame, balances: DataFrame) -> DataFrame:
    """Add ``settled_on``, the earliest day from which the balance stays at or above ``total_due``.

    Daily balances and instalments are unioned and sorted by amount to avoid a many-to-many join.
    """
    min_balances = scan(
        balances, ["id"], [desc("day")], {"total_due": running_min("balance")}
    )
    combined = union_all([min_balances.drop("balance"), schedule])
    sort_order = [desc("total_due"), asc_nulls_last("day")]
    settlements = scan(combined, ["id"], sort_order, {"settled_on": running_min("day")})
    return settlements.filter("month_no IS NOT NULL")
