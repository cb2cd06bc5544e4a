"""Lead response time and call frequency, and their relationship to conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from leadledger.functions.numbers import (
    as_double,
    chi_square_tail,
    percent,
    ratio,
    sum_or_zero,
)
from leadledger.functions.periods import day_of, seconds_between
from leadledger.measures import paid_row_count, row_count
from leadledger.operators import quantiles
from leadledger.operators.checkpoints import materialize
from leadledger.operators.dedup import keep_last
from leadledger.operators.joins import left_join_lookup
from leadledger.operators.ranking import ITEM_ROW, with_row_kind, total_row
from leadledger.operators.reshape import union_all
from leadledger.operators.series import last_active_day
from leadledger.operators.timeline import asof_join_forward, sum_events_between
from leadledger.reports.inputs import requires_columns
from leadledger.rules import CALL_BAND, RESPONSE_TARGET_SECONDS
from leadledger.schema import POSITION_COLUMN

SIGNIFICANCE_LEVEL = 0.05
_MIN_P_VALUE = 1e-9

_CONTINGENCY_CELLS = {
    "fast_paid": "within_sla AND is_paid",
    "fast_unpaid": "within_sla AND NOT is_paid",
    "slow_paid": "NOT within_sla AND is_paid",
    "slow_unpaid": "NOT within_sla AND NOT is_paid",
}


@requires_columns(deals=["contact_id"])
def first_response_time(
    deals: DataFrame, calls: DataFrame, target_seconds: int = RESPONSE_TARGET_SECONDS
) -> DataFrame:
    """Match each deal to its contact's first call of any kind at or after the deal's creation."""
    return _with_first_call(deals, [POSITION_COLUMN, "id"], calls, target_seconds)


@requires_columns(deals=["contact_id"])
def response_sla_conversion(
    deals: DataFrame, calls: DataFrame, target_seconds: int = RESPONSE_TARGET_SECONDS
) -> DataFrame:
    """Compute conversion for deals called on time, late or never, with uplift over late deals."""
    target_minutes = f"{target_seconds / 60:g}"
    late_bucket = f"over_{target_minutes}"
    buckets = {f"within_{target_minutes}": True, late_bucket: False, "no_call": None}
    responses = _with_first_call(
        deals, ["is_paid", "initial_amount_paid"], calls, target_seconds
    )
    totals = responses.agg(
        array(
            *(_bucket_totals(name, within_sla) for name, within_sla in buckets.items())
        ).alias("all")
    )
    conversion = percent("paid", "deals")
    baseline = F.max(when(col("bucket") == late_bucket, conversion)).over(
        Window.partitionBy()
    )
    return totals.select(inline("all")).withColumns(
        {
            "conversion_pct": conversion,
            "uplift_pct": (ratio(conversion, baseline) - 1) * 100,
        }
    )


@requires_columns(deals=["contact_id"])
def response_sla_chi_square(
    deals: DataFrame, calls: DataFrame, target_seconds: int = RESPONSE_TARGET_SECONDS
) -> DataFrame:
    """Run Pearson's chi-square test of payment against SLA compliance, per source and overall.

    Only called deals are included. Stratifying by source shows whether the overall effect is
    confounded by high-converting sources getting faster responses.
    """
    responses = _with_first_call(deals, ["source", "is_paid"], calls, target_seconds)
    contingency_tables = materialize(
        responses.filter("within_sla IS NOT NULL")
        .groupBy("source")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _CONTINGENCY_CELLS.items()
            )
        )
    )
    source_rows = with_row_kind(
        contingency_tables.filter("source IS NOT NULL"), ITEM_ROW
    )
    a, b, c, d = (as_double(name) for name in _CONTINGENCY_CELLS)
    statistic = ratio(
        (a + b + c + d) * (a * d - b * c) ** 2, (a + b) * (c + d) * (a + c) * (b + d)
    )
    p_value = when(isnotnull("tail"), greatest("tail", lit(_MIN_P_VALUE)))
    return (
        union_all(
            [source_rows, total_row(contingency_tables, list(_CONTINGENCY_CELLS))]
        )
        .select(
            "row_kind", "source", *_CONTINGENCY_CELLS, statistic.alias("chi_square")
        )
        .withColumn("tail", chi_square_tail(col("chi_square")))
        .withColumns(
            {"p_value": p_value, "is_significant": p_value < SIGNIFICANCE_LEVEL}
        )
        .drop("tail")
    )


@requires_columns(deals=["contact_id", "source"])
def sla_revenue_potential(
    deals: DataFrame, calls: DataFrame, target_seconds: int = RESPONSE_TARGET_SECONDS
) -> DataFrame:
    """Estimate buyer and revenue uplift per source if late deals performed like on-time deals.

    Late deals are compared with on-time deals of the same source and quality, since good leads tend
    to be called first. Strata with no on-time deals are excluded from the comparison. The uplift
    can be negative. The estimate is observational, not experimental.
    """
    passthrough_cols = ["source", "quality", "is_paid", "initial_amount_paid"]
    measures = {"deals": "1", "paid": "int(is_paid)", "revenue": "initial_amount_paid"}
    strata = (
        _with_first_call(
            deals.filter("source IS NOT NULL"), passthrough_cols, calls, target_seconds
        )
        .filter("within_sla IS NOT NULL")
        .groupBy("source", "quality")
        .agg(
            *(
                F.expr(f"sum(if({condition}, {expr}, 0)) AS {prefix}_{name}")
                for prefix, condition in (
                    ("timely", "within_sla"),
                    ("late", "NOT within_sla"),
                )
                for name, expr in measures.items()
            )
        )
    )

    def estimate_uplift(measure: str) -> Column:
        counterfactual = col("late_deals") * ratio(f"timely_{measure}", "timely_deals")
        return sum_or_zero(counterfactual - as_double(f"late_{measure}"))

    strata_with_late_deals = strata.filter("late_deals > 0")
    return strata_with_late_deals.groupBy("source").agg(
        F.sum("late_deals").alias("late_deals"),
        F.expr("sum(if(timely_deals > 0, late_deals, 0)) AS compared_deals"),
        estimate_uplift("paid").alias("extra_buyers"),
        estimate_uplift("revenue").alias("extra_revenue"),
    )


@requires_columns(deals=["contact_id", "deal_owner_name"])
def manager_response_times(
    deals: DataFrame, calls: DataFrame, target_seconds: int = RESPONSE_TARGET_SECONDS
) -> DataFrame:
    """Compute the SLA compliance rate and exact response time quantiles per deal owner."""
    assigned_deals = deals.withColumn("manager", col("deal_owner_name")).filter(
        "manager IS NOT NULL"
    )
    histogram = materialize(
        _with_first_call(assigned_deals, ["manager"], calls, target_seconds)
        .groupBy("manager", col("response_seconds").alias("value"))
        .agg(row_count("frequency"))
    )
    response_seconds = col("value")
    frequency = col("frequency")
    deal_counts = histogram.groupBy("manager").agg(
        F.sum(frequency).alias("deals"),
        sum_or_zero(when(response_seconds.isNull(), frequency)).alias("never_called"),
        sum_or_zero(when(response_seconds <= target_seconds, frequency)).alias(
            "called_in_time"
        ),
    )
    response_quantiles = (
        quantiles.rank_histogram(
            histogram.filter(response_seconds.isNotNull()), ["manager"]
        )
        .groupBy("manager")
        .agg(
            quantiles.median().alias("median_seconds"),
            quantiles.quantile(0.9).alias("p90_seconds"),
        )
    )
    return deal_counts.withColumn(
        "in_time_pct", percent("called_in_time", "deals")
    ).join(response_quantiles, "manager", "left")


@requires_columns(deals=["contact_id"])
def neglected_deals(
    deals: DataFrame, calls: DataFrame, idle_days: int = 14, as_of: date | None = None
) -> DataFrame:
    """Return a follow-up list of open deals with no call to the contact for over ``idle_days``.

    A deal is open if its last exported record is not closed, paid or lost. Idle days are counted
    from the later of its creation and its contact's last call to ``as_of``, which defaults to the
    ``last_active_day`` of the deals.
    """
    output_cols = ("id", "contact_id", "deal_owner_name", "stage", "created_time")
    is_open = F.expr("closing_date IS NULL AND NOT is_paid AND NOT is_lost AS is_open")
    records = deals.filter("id IS NOT NULL").select(
        POSITION_COLUMN, *output_cols, is_open
    )
    latest_records = materialize(keep_last(records, ["id"], [POSITION_COLUMN]))
    open_deals = latest_records.filter("is_open AND created_time IS NOT NULL").select(
        *output_cols
    )
    last_calls = calls.groupBy("contact_id").agg(
        F.max("call_start_time").alias("last_call_time")
    )
    as_of_date = (
        lit(as_of) if as_of else last_active_day(latest_records, day_of("created_time"))
    )
    days_inactive = datediff(
        as_of_date, greatest(day_of("created_time"), day_of("last_call_time"))
    )
    return (
        left_join_lookup(open_deals, last_calls, "contact_id")
        .withColumn("idle_days", days_inactive)
        .filter(col("idle_days") > idle_days)
    )


@requires_columns(deals=["contact_id"])
def conversion_by_call_effort(
    deals: DataFrame, calls: DataFrame, min_seconds: int = CALL_BAND.min_seconds
) -> DataFrame:
    """Compute conversion by conversation count from a deal's creation through its closing date."""
    valid_deals = deals.dropna(subset=["contact_id", "created_time"]).select(
        POSITION_COLUMN, "contact_id", "created_time", "closing_date", "is_paid"
    )
    deal_call_totals = sum_events_between(
        valid_deals,
        start=col("created_time"),
        end=date_add(day_of("closing_date"), 1).cast("timestamp_ntz"),
        events=calls.filter(col("duration_seconds") >= min_seconds),
        event_time="call_start_time",
        key="contact_id",
        amounts={"conversations": lit(1), "talk_seconds": col("duration_seconds")},
    )
    return deal_call_totals.groupBy("conversations").agg(
        row_count("deals"),
        paid_row_count(),
        percent(count_if("is_paid"), count("*")).alias("conversion_pct"),
        avg("talk_seconds").alias("avg_talk_seconds"),
    )


def _with_first_call(
    deals: DataFrame, passthrough_cols: list[str], calls: DataFrame, target_seconds: int
) -> DataFrame:
    joined = asof_join_forward(
        deals.select(*passthrough_cols, "contact_id", "created_time"),
        time="created_time",
        events=calls.selectExpr(
            "contact_id",
            "call_start_time AS first_call_time",
            "row_pos AS call_row_pos",
        ),
        event_order=["first_call_time", "call_row_pos"],
        key="contact_id",
    )
    response_seconds = seconds_between("created_time", "first_call_time")
    return joined.select(
        *passthrough_cols,
        "created_time",
        "call_row_pos",
        "first_call_time",
        response_seconds.alias("response_seconds"),
        (response_seconds <= target_seconds).alias("within_sla"),
    )


def _bucket_totals(name: str, within_sla: bool | None) -> Column:
    in_bucket = col("within_sla").eqNullSafe(within_sla)
    return struct(
        lit(name).alias("bucket"),
        count_if(in_bucket).alias("deals"),
        count_if(in_bucket & col("is_paid")).alias("paid"),
        as_double(sum_or_zero(when(in_bucket, col("initial_amount_paid")))).alias(
            "revenue"
        ),
    )
