"""As-of and range joins that avoid a many-to-many row explosion.

Joining on the key and then filtering on time produces a Cartesian product per key. Instead, both
inputs are unioned into one timeline and processed in a single ordered scan, so the work is linear
and a skewed key is split across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_first,
    inline,
    isnull,
    lit,
    struct,
)

from leadledger.operators.reshape import union_all
from leadledger.operators.scans import running_min, running_sum, scan


def asof_join_forward(
    df: DataFrame, time: str, events: DataFrame, event_order: Sequence[str], key: str
) -> DataFrame:
    """Join each row to the first event with the same ``key`` at or after its ``time``.

    ``event_order`` lists the event columns to add: the timestamp, then any tie-breakers. They are
    null if no event follows. Null join keys and timestamps never match.
    """
    event_time = event_order[0]
    timeline = union_all(
        [
            events.dropna(subset=[key, event_time]).select(
                key, col(event_time).alias("_at"), struct(*event_order).alias("_event")
            ),
            df.select(key, col(time).alias("_at"), struct(*df.columns).alias("_row")),
        ]
    ).withColumn("_tie", F.hash("_event", "_row"))
    # In descending time order, the running minimum is the next event.
    sort_order = [desc_nulls_first("_at"), isnull("_event"), "_tie"]
    scanned = scan(timeline, [key], sort_order, {"_next": running_min("_event")})
    return scanned.filter("_event IS NULL").select("_row.*", "_next.*")


def sum_events_between(
    df: DataFrame,
    start: Column,
    end: Column,
    events: DataFrame,
    event_time: str,
    key: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each row, sum ``amounts`` over events with the same key and ``start <= time < end``.

    A null ``end`` means an open-ended interval. Rows must be distinct and have a ``start`` no later
    than their ``end``. Each sum is the running total at the end minus the one at the start.
    """
    bounds = array(
        struct(start.alias("_at"), lit(-1).alias("_sign")),
        struct(end.alias("_at"), lit(1).alias("_sign")),
    )
    increments = {f"_step_{name}": amount for name, amount in amounts.items()}
    timeline = union_all(
        [
            df.select(key, struct(*df.columns).alias("_row"), inline(bounds)),
            events.dropna(subset=[key, event_time]).select(
                key,
                col(event_time).alias("_at"),
                *(amount.alias(column) for column, amount in increments.items()),
            ),
        ]
    )
    scanned = scan(
        timeline.fillna(0, list(increments)).withColumn(
            "_tie", F.hash("_row", *increments)
        ),
        [key],
        [asc_nulls_last("_at"), isnull("_sign"), "_tie"],
        {
            name: running_sum(column)
            for name, column in zip(amounts, increments, strict=True)
        },
    )
    return (
        scanned.filter("_sign IS NOT NULL")
        .select("_row.*", "_sign", *amounts)
        .groupBy(*df.columns)
        .agg(*(F.sum(col(name) * col("_sign")).alias(name) for name in amounts))
    )
