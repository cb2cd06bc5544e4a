"""Maintain a table of SLA breaches: leads that received no call within the response target.

A stream-stream join would pair every lead of a contact with every call, and cannot retract
results. Instead, time is divided into buckets (``slot``) as long as the target. A lead's deadline
then falls in the next bucket, so two timestamps per contact and bucket determine the status of
every lead in it: the bucket's last call and the next bucket's first call. The streaming state
holds each bucket's first and last call, and the leads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import StreamingQuery

from leadledger.functions import cells
from leadledger.functions.periods import epoch_seconds
from leadledger.operators.reshape import union_all
from leadledger.rules import RESPONSE_TARGET_SECONDS
from leadledger.sources.table_store import DELETED_COLUMN, TableStore
from leadledger.streaming.runner import cached, start_store_writer

_LEAD_COLUMNS = ("id", "contact_id", "created_time")
# Time is the leading key, so a batch of recent calls can skip reading older breaches.
_TABLES = {"breaches": ("created_time", "id", "contact_id")}


def start_sla_breaches(
    raw_deals_df: DataFrame,
    raw_calls_df: DataFrame,
    store_dir: str,
    trigger_interval: str | None = None,
    target_seconds: int = RESPONSE_TARGET_SECONDS,
) -> StreamingQuery:
    """Start a query that tracks leads with no known call between their creation and deadline.

    A call may arrive before its deal or long after it; a late-arriving call retracts the breach.
    """
    leads_df = raw_deals_df.select(
        cells.text("id").alias("id"),
        cells.text("contact_id").alias("contact_id"),
        cells.time("created_time").alias("created_time"),
    ).dropna()
    store = TableStore(raw_deals_df.sparkSession, store_dir, _TABLES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if store.is_new:
            store.commit(
                label, breaches=_compute_breach_changes(batch_df, target_seconds)
            )
            return
        with cached(batch_df):
            stored_breaches_df = _overlapping_breaches(
                store.read("breaches"), batch_df
            ).withColumns(
                {
                    "slot": _time_bucket("created_time", target_seconds),
                    "listed": lit(True),
                }
            )
            store.commit(
                label,
                breaches=_compute_breach_changes(
                    union_all([batch_df, stored_breaches_df]), target_seconds
                ),
            )

    updates_df = _bucket_leads_and_calls(
        raw_calls_df, leads_df, target_seconds
    ).withColumn("listed", lit(False))
    return start_store_writer(
        updates_df, store, process_batch, trigger_interval, cache_batches=False
    )


def read_sla_breaches(spark: SparkSession, store_dir: str) -> DataFrame:
    return TableStore(spark, store_dir, _TABLES).read("breaches")


def _bucket_leads_and_calls(
    raw_calls_df: DataFrame, leads_df: DataFrame, target_seconds: int
) -> DataFrame:
    """Return a batch's deduplicated leads, plus null-ID rows with each bucket's last and next call.

    A lead marks its own bucket and the next. Once marked, a bucket is emitted whenever a call or a
    lead updates it. Leads go through the same aggregation as separate groups, so the deals are
    read only once.
    """
    calls_df = raw_calls_df.select(
        cells.text("contact_id").alias("contact_id"),
        cells.time("call_start_time").alias("start"),
    ).dropna()
    call_buckets_df = calls_df.withColumn("slot", _time_bucket("start", target_seconds))
    lead_buckets_df = leads_df.withColumn(
        "own", _time_bucket("created_time", target_seconds)
    ).selectExpr(
        "contact_id",
        """stack(3,
            own, id, created_time,
            own, NULL, NULL,
            own + 1, NULL, NULL
        ) AS (slot, id, created_time)""",
    )
    aggregated_df = (
        union_all([call_buckets_df, lead_buckets_df])
        .groupBy("contact_id", "slot", "id", "created_time")
        .agg(
            F.min("start").alias("first_call"),
            F.max("start").alias("last_call"),
            bool_or(isnull("start")).alias("has_lead"),
        )
    )
    leads_and_calls_df = aggregated_df.filter("has_lead").selectExpr(
        "contact_id",
        """stack(2,
            slot, id, created_time, last_call, NULL,
            slot - 1, NULL, NULL, NULL, first_call
        ) AS (slot, id, created_time, last_call, next_call)""",
    )
    return leads_and_calls_df.dropna(how="all", subset=["id", "last_call", "next_call"])


def _overlapping_breaches(breaches_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Return the breaches whose response window overlaps the time range of the buckets' calls."""
    min_call_time, max_call_time = buckets_df.selectExpr(
        "string(min(least(last_call, next_call)))",
        "string(max(greatest(last_call, next_call)))",
    ).first()
    return breaches_df.filter(
        (col("deadline") >= min_call_time) & (col("created_time") <= max_call_time)
    )


def _compute_breach_changes(
    leads_and_calls_df: DataFrame, target_seconds: int
) -> DataFrame:
    """Return inserts for new leads in breach and tombstones for stored ones that now meet the SLA.

    Each window partition holds one contact's distinct leads in one bucket, and at most two calls.
    """
    bucket_window = Window.partitionBy("contact_id", "slot")
    deadline = col("created_time") + make_dt_interval(secs=lit(target_seconds))
    meets_sla = expr("(last_call >= created_time OR next_call <= deadline) IS TRUE")
    return (
        leads_and_calls_df.withColumns(
            {
                name: F.max(name).over(bucket_window)
                for name in ("last_call", "next_call")
            }
        )
        .withColumn("deadline", deadline)
        .filter(isnotnull("id") & (meets_sla == col("listed")))
        .select(*_LEAD_COLUMNS, "deadline", col("listed").alias(DELETED_COLUMN))
    )


def _time_bucket(time_column: str, bucket_seconds: int) -> Column:
    return floor(epoch_seconds(time_column) / bucket_seconds)
