"""Estimate the lifetime value of each paying student over the whole course.

The first payment has already been received. The rest of the offer is assumed to accrue evenly per
month attended, so the estimate depends on the expected months of attendance. These are estimated
from historical data using a life table that treats active students as right-censored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    exp,
    expr,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    when,
)

from leadledger.functions.numbers import as_double, ratio_or_zero, rounded
from leadledger.functions.periods import day_of, months_from
from leadledger.operators.checkpoints import materialize, materialize_columns
from leadledger.operators.dedup import keep_last
from leadledger.operators.joins import scalar_aggregate, with_group_aggregates
from leadledger.operators.reshape import union_all
from leadledger.operators.scans import lead, group_sum, running_min, running_sum, scan
from leadledger.operators.series import last_active_day
from leadledger.reports.inputs import requires_columns
from leadledger.rules import DEMO_PRICES
from leadledger.schema import POSITION_COLUMN

# Prior weight, in students, used to smooth each month's drop-out rate towards the overall rate.
_PRIOR_STUDENTS = 10


@requires_columns(deals=["course_duration", "months_of_study"])
def student_lifetime_value(
    deals: DataFrame, grace_months: int = 2, as_of: date | None = None
) -> DataFrame:
    """Estimate lifetime value per deal whose latest record has a positive, non-demo first payment.

    ``status`` is one of:

    - ``completed``: the student attended the whole course.
    - ``dropped_out``: the deal is lost, or attendance is more than ``grace_months`` behind on
      ``as_of``, which defaults to the deals' ``last_active_day``.
    - ``studying``: the student is still active.
    - ``untracked``: no attendance is recorded; valued as a new student.
    - ``no_schedule``: the course length is unknown; valued at the first payment.

    A missing offer is imputed with the product's mean. A missing course length is imputed with the
    product's most frequent length among those no shorter than the months attended.
    """
    students = materialize(_with_status(_enrolments(deals, as_of), grace_months))
    is_active = col("status").isin("studying", "untracked")
    expected_months = col("months_attended") + when(
        is_active, coalesce("further_months", lit(0.0))
    ).otherwise(0.0)
    monthly_fee = ratio_or_zero(
        expr("greatest(price - first_payment, 0)"), "course_months"
    )
    life_table = materialize_columns(_life_table(students))
    return students.join(
        life_table, ["course_months", "months_attended"], "left"
    ).select(
        POSITION_COLUMN,
        "id",
        "contact_id",
        "source",
        "product",
        "status",
        "course_months",
        "months_attended",
        rounded(expected_months).alias("expected_months"),
        "first_payment",
        rounded("price").alias("price"),
        rounded(col("first_payment") + monthly_fee * col("months_attended")).alias(
            "earned"
        ),
        rounded(col("first_payment") + monthly_fee * expected_months).alias(
            "lifetime_value"
        ),
    )


@requires_columns(deals=["course_duration", "months_of_study"])
def student_retention(
    deals: DataFrame, grace_months: int = 2, as_of: date | None = None
) -> DataFrame:
    """Return retention and drop-out counts and estimated rates by course length and month.

    This is the life table used for lifetime values, and shows when students drop out of a course.
    Only months that follow an observed attendance count are included; retention is constant in
    between.
    """
    return _life_table(
        _with_status(_enrolments(deals, as_of), grace_months)
    ).selectExpr(
        "course_months",
        "months_attended + 1 AS month",
        "stayed",
        "dropped_out",
        "drop_out_rate * 100 AS drop_out_pct",
        "surviving * 100 AS retained_pct",
    )


def _life_table(students: DataFrame) -> DataFrame:
    """Compute the drop-out rate and expected remaining months by course length and attendance.

    A student is at risk in every month they completed, and in the one in which they dropped out.
    As in a Kaplan-Meier estimate, there is one row per observed attendance count and the survival
    probability is constant between rows, so the table does not grow with course length.
    """
    course_keys = ["course_months"]
    attended_col = "months_attended"
    attendance_counts = (
        students.filter(isnotnull("course_months"))
        .groupBy(*course_keys, attended_col)
        .agg(
            count("*").alias("here"),
            expr("count_if(status = 'dropped_out') AS dropped_out"),
        )
    )
    scans = {
        "so_far": running_sum("here"),
        "enrolled": group_sum("here"),
        "next": lead(attended_col, attended_col),
    }
    monthly_counts = materialize(
        scan(attendance_counts, course_keys, [attended_col], scans)
        .filter("months_attended < course_months")
        .withColumn("stayed", expr("enrolled - so_far"))
    )
    overall_rate = scalar_aggregate(
        monthly_counts, expr("sum(dropped_out) / (sum(stayed + dropped_out) + 1)")
    )
    smoothed_rate = (col("dropped_out") + overall_rate * _PRIOR_STUDENTS) / (
        col("stayed") + col("dropped_out") + _PRIOR_STUDENTS
    )
    retention_rate = 1 - col("drop_out_rate")
    rates = monthly_counts.withColumn("drop_out_rate", smoothed_rate)
    survival = scan(
        rates,
        course_keys,
        [attended_col],
        {"log_share": running_sum(log(retention_rate))},
    )
    survival = survival.withColumn("surviving", exp("log_share"))
    area = expr("surviving * (coalesce(next, course_months) - months_attended)")
    return scan(
        survival, course_keys, [desc(attended_col)], {"from_here_on": running_sum(area)}
    ).withColumn(
        "further_months",
        ratio_or_zero(col("from_here_on") * retention_rate, "surviving"),
    )


def _enrolments(deals: DataFrame, as_of: date | None) -> DataFrame:
    """Return each deal's latest record if it is paid, imputing missing values by product."""
    duration = col("course_duration")
    records = deals.select(
        POSITION_COLUMN,
        "id",
        when(isnull("id"), col(POSITION_COLUMN)).alias("unnamed"),
        "contact_id",
        "source",
        col("product_clean").alias("product"),
        "is_lost",
        "months_of_study",
        day_of("created_time").alias("created"),
        coalesce(day_of("closing_date"), day_of("created_time")).alias("started"),
        as_double("initial_amount_paid").alias("first_payment"),
        expr("if(offer_total_amount > 0, offer_total_amount, NULL) AS offer"),
        when(duration > 0, duration).alias("length"),
    )
    latest = materialize(keep_last(records, ["id", "unnamed"], [POSITION_COLUMN]))
    payment = col("first_payment")
    as_of_date = lit(as_of) if as_of else last_active_day(latest, col("created"))
    paid_deals = latest.filter((payment > 0) & ~payment.isin(*DEMO_PRICES)).withColumn(
        "months_elapsed", months_from("started", as_of_date)
    )
    with_avg_offer = with_group_aggregates(
        _with_course_months(paid_deals), ["product"], {"usual": avg("offer")}
    )
    return with_avg_offer.withColumn("price", as_double(coalesce("offer", "usual")))


def _with_course_months(students: DataFrame) -> DataFrame:
    """Add ``course_months``, imputing missing course lengths.

    Each product's lengths are scanned in descending order, so a missing value gets the most
    frequent length among those no shorter than the months attended.
    """
    known = students.filter("length IS NOT NULL")
    candidates = known.groupBy("product", col("length").alias("months")).agg(
        struct(-count("*"), F.max("length").alias("length")).alias("choice")
    )
    missing = students.filter("length IS NULL").withColumn(
        "months", col("months_of_study")
    )
    order = [desc_nulls_last("months"), asc_nulls_first(POSITION_COLUMN)]
    imputed = scan(
        union_all([candidates, missing]),
        ["product"],
        order,
        {"best": running_min("choice")},
    )
    return known.withColumn("course_months", col("length")).union(
        imputed.filter("choice IS NULL").select(*students.columns, "best.length")
    )


def _with_status(enrolments: DataFrame, grace_months: int) -> DataFrame:
    attended = expr("least(greatest(months_of_study, 0), coalesce(course_months, 0))")
    status = (
        when(isnull("course_months"), "no_schedule")
        .when(attended == col("course_months"), "completed")
        .when(col("is_lost"), "dropped_out")
        .when(isnull("months_of_study"), "untracked")
        .when(col("months_elapsed") - attended > grace_months, "dropped_out")
        .otherwise("studying")
    )
    return enrolments.withColumns({"months_attended": attended, "status": status})
