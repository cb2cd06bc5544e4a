"""Streaming jobs that build cleaned calls and hourly call volume from raw calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from leadledger.cleaning.tables import get_dedup_columns, parse_raw_rows
from leadledger.functions.periods import day_of, hour_start
from leadledger.functions.text import fingerprint
from leadledger.operators.dedup import keep_first
from leadledger.rules import CALL_BAND
from leadledger.schema import CALLS, POSITION_COLUMN
from leadledger.sources.table_store import TableStore
from leadledger.streaming.runner import cached, deduplicate_stream, start_store_writer

# Duplicates have the same start time, so a batch can only match stored calls from the same days.
_DAY_COLUMN = "_day"
_FINGERPRINT_COLUMN = "_duplicate_group"
_DEDUP_KEYS = (_DAY_COLUMN, _FINGERPRINT_COLUMN)
_CLEAN_TABLES = {"calls": _DEDUP_KEYS}
_VOLUME_KEYS = ("hour_start", "call_type")
_VOLUME_TABLES = {"call_volume": _VOLUME_KEYS}


def start_clean_calls(
    raw_calls: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table that matches the batch cleaning output for all calls received so far.

    Each micro-batch is cleaned and deduplicated against the stored calls, so the query is
    stateless. A late-arriving duplicate with an earlier export position replaces the stored row.
    """
    calls = parse_raw_rows(raw_calls, CALLS)
    day = coalesce(unix_date(day_of("call_start_time")), lit(0))
    dedup_cols = get_dedup_columns(calls, CALLS)
    store = TableStore(raw_calls.sparkSession, store_dir, _CLEAN_TABLES)

    def upsert_batch(batch: DataFrame, label: str) -> None:
        if store.is_new:
            # A new store needs no lookup, so read the batch once and avoid shuffling fingerprints.
            earliest = keep_first(batch, [_DAY_COLUMN, *dedup_cols], [POSITION_COLUMN])
            store.commit(
                label,
                calls=earliest.withColumn(_FINGERPRINT_COLUMN, fingerprint(dedup_cols)),
            )
            return
        with cached(
            batch.withColumn(_FINGERPRINT_COLUMN, fingerprint(dedup_cols))
        ) as incoming:
            candidates = store.with_stored(
                "calls", incoming.withColumn("_arrived", lit(True))
            )
            earliest = keep_first(candidates, _DEDUP_KEYS, [POSITION_COLUMN])
            store.commit(label, calls=earliest.filter("_arrived").drop("_arrived"))

    return start_store_writer(
        calls.withColumn(_DAY_COLUMN, day),
        store,
        upsert_batch,
        interval,
        cache_batches=False,
    )


def read_clean_calls(spark: SparkSession, store_dir: str) -> DataFrame:
    return TableStore(spark, store_dir, _CLEAN_TABLES).read("calls").drop(*_DEDUP_KEYS)


def start_call_volume(
    raw_calls: DataFrame,
    store_dir: str,
    interval: str | None = None,
    min_seconds: int = CALL_BAND.min_seconds,
) -> StreamingQuery:
    """Maintain deduplicated call counts and talk time per clock hour and call type.

    Late-arriving calls are added to the stored aggregate for their hour.
    """
    calls = parse_raw_rows(raw_calls, CALLS).filter("call_start_time IS NOT NULL")
    new_calls = deduplicate_stream(calls, get_dedup_columns(calls, CALLS)).select(
        hour_start("call_start_time").alias("hour_start"),
        "call_type",
        "duration_seconds",
    )
    store = TableStore(raw_calls.sparkSession, store_dir, _VOLUME_TABLES)

    def upsert_hourly_volume(batch: DataFrame, label: str) -> None:
        batch_volume = batch.groupBy(*_VOLUME_KEYS).agg(
            count("*").alias("calls"),
            count_if(col("duration_seconds") < min_seconds).alias("short_calls"),
            F.sum("duration_seconds").alias("talk_seconds"),
            F.max("duration_seconds").alias("max_seconds"),
        )
        sums = (
            F.sum(name).alias(name) for name in ("calls", "short_calls", "talk_seconds")
        )
        by_hour = store.with_stored("call_volume", batch_volume).groupBy(*_VOLUME_KEYS)
        store.commit(
            label,
            call_volume=by_hour.agg(*sums, F.max("max_seconds").alias("max_seconds")),
        )

    return start_store_writer(new_calls, store, upsert_hourly_volume, interval)


def read_call_volume(spark: SparkSession, store_dir: str) -> DataFrame:
    return TableStore(spark, store_dir, _VOLUME_TABLES).read("call_volume")
