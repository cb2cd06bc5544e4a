"""Contact and manager analytics across the contacts, calls and deals tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    struct,
)

from leadledger.cleaning.identity import contact_identity_clusters
from leadledger.cleaning.tables import parse_raw_rows
from leadledger.functions.numbers import as_double
from leadledger.functions.periods import month_start
from leadledger.measures import paid_row_count, revenue, row_count
from leadledger.operators import quantiles
from leadledger.operators.checkpoints import materialize
from leadledger.operators.dedup import keep_last
from leadledger.operators.reshape import unpivot_to_rows
from leadledger.reports.calls import is_normal_call
from leadledger.reports.overview import with_step_ratios
from leadledger.rules import CALL_BAND, CallBand
from leadledger.schema import CONTACTS, POSITION_COLUMN

# Maps each funnel step after the first to the profile count that must be positive to reach it.
_FUNNEL_STEPS = {
    "deal": "deals",
    "called": "calls",
    "conversation": "conversations",
    "paid": "paid",
}


def contact_profile(
    contacts: DataFrame,
    calls: DataFrame,
    deals: DataFrame,
    min_seconds: int = CALL_BAND.min_seconds,
) -> DataFrame:
    """Return one row per contact with its current owner and its call and deal metrics.

    Each table is reduced to one row per contact before joining, so a hot key, such as a switchboard
    number with a large share of all calls, cannot skew the joins.
    """
    records = contacts.filter("id IS NOT NULL").selectExpr(
        "id AS contact_id", "contact_owner_name", "modified_time", POSITION_COLUMN
    )
    owners = keep_last(records, ["contact_id"], ["modified_time", POSITION_COLUMN])
    profiles = _with_activity(
        owners.drop("modified_time", POSITION_COLUMN), calls, deals, min_seconds
    )
    return profiles.withColumn("revenue", as_double("revenue"))


def person_profile(
    raw_contacts: DataFrame,
    calls: DataFrame,
    deals: DataFrame,
    min_seconds: int = CALL_BAND.min_seconds,
) -> DataFrame:
    """Return ``contact_profile`` metrics per person, merging ids linked by identity resolution.

    Ids dropped during cleaning are included, so their calls and deals are not lost. The owner comes
    from the most recently modified record in the identity cluster.
    """
    order_cols = ["modified_time", POSITION_COLUMN]
    records = parse_raw_rows(raw_contacts, CONTACTS).select(
        "id", "contact_owner_name", *order_cols
    )
    clustered_contacts = (
        contact_identity_clusters(raw_contacts)
        .join(keep_last(records, ["id"], order_cols), "id")
        .withColumnRenamed("id", "contact_id")
    )
    return (
        _with_activity(clustered_contacts, calls, deals, min_seconds)
        .groupBy(col("cluster_id").alias("person_id"))
        .agg(
            row_count("contact_ids"),
            max_by("contact_owner_name", struct(*order_cols)).alias(
                "contact_owner_name"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("calls", "conversations", "talk_seconds")
            ),
            F.min("first_call_time").alias("first_call_time"),
            F.max("last_call_time").alias("last_call_time"),
            *(F.sum(name).alias(name) for name in ("deals", "paid")),
            as_double(F.sum("revenue")).alias("revenue"),
        )
    )


def linked_funnel(profiles: DataFrame) -> DataFrame:
    """Build a closed funnel from contact profiles: each step requires all previous steps."""
    conditions = [
        lit(True),
        *(col(count_col) > 0 for count_col in _FUNNEL_STEPS.values()),
    ]
    steps = ["contact", *_FUNNEL_STEPS]
    step_counts = profiles.agg(
        *(
            count_if(reduce(and_, conditions[:depth])).alias(step)
            for depth, step in enumerate(steps, start=1)
        )
    )
    funnel = unpivot_to_rows(
        step_counts, ["step", "contacts"], [(step, col(step)) for step in steps]
    )
    return with_step_ratios(funnel, "contacts")


def manager_call_activity(calls: DataFrame, band: CallBand = CALL_BAND) -> DataFrame:
    """Compute call metrics per manager and month, ranked within each month by normal call count.

    The upper duration cutoff is computed from all calls and applied to every manager.
    """
    keys = ["manager", "month_start"]
    valid_calls = calls.withColumns(
        {
            "manager": col("call_owner_name"),
            "month_start": month_start("call_start_time"),
        }
    ).dropna(subset=keys)
    call_counts = valid_calls.groupBy(*keys).agg(
        row_count("calls"), count_distinct("contact_id").alias("contacts")
    )
    normal_calls = valid_calls.filter(is_normal_call(calls, band))
    normal_stats = (
        quantiles.rank_histogram(
            quantiles.histogram(normal_calls, keys, "duration_seconds"), keys
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("normal_calls"),
            expr("sum(value * frequency) AS normal_seconds"),
            quantiles.median().alias("median_normal_seconds"),
        )
    )
    activity = materialize(
        call_counts.join(normal_stats, keys, "left").fillna(
            0, ["normal_calls", "normal_seconds"]
        )
    )
    return activity.join(
        _rank_within_month(activity), ["month_start", "normal_calls"]
    ).select(*activity.columns, "month_rank")


def _with_activity(
    contacts: DataFrame, calls: DataFrame, deals: DataFrame, min_seconds: int
) -> DataFrame:
    call_stats = calls.groupBy("contact_id").agg(
        row_count("calls"),
        count_if(col("duration_seconds") >= min_seconds).alias("conversations"),
        F.sum("duration_seconds").alias("talk_seconds"),
        F.min("call_start_time").alias("first_call_time"),
        F.max("call_start_time").alias("last_call_time"),
    )
    deal_stats = deals.groupBy("contact_id").agg(
        row_count("deals"), paid_row_count(), revenue()
    )
    return (
        contacts.join(call_stats, "contact_id", "left")
        .join(deal_stats, "contact_id", "left")
        .fillna(
            0, ["calls", "conversations", "talk_seconds", "deals", "paid", "revenue"]
        )
    )


def _rank_within_month(activity: DataFrame) -> DataFrame:
    # Rank distinct counts to bound the window partition: n calls yield at most about sqrt(2n).
    histogram = activity.groupBy("month_start", "normal_calls").agg(
        row_count("managers")
    )
    cumulative_managers = F.sum("managers").over(
        Window.partitionBy("month_start").orderBy(desc("normal_calls"))
    )
    rank = cumulative_managers - col("managers") + 1
    return histogram.select(
        "month_start", "normal_calls", rank.cast("int").alias("month_rank")
    )
