"""Shared streaming utilities: the file source and an idempotent ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadledger.cleaning.layout import conform_to_schema
from leadledger.cleaning.tables import position_columns
from leadledger.functions.quoting import quote_identifiers
from leadledger.schema import Entity
from leadledger.sources.exports import read_export_schema, table_path
from leadledger.sources.table_store import TableStore

# State grows with history, so keep it on disk in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read ``<table>.parquet`` as a stream, picking up files added to that directory."""
    # The braces turn the path into a glob, which can match a single file or a directory.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )


def export_stream(
    spark: SparkSession, data_dir: str, entity: Entity, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an export as a stream conformed to the entity schema, preserving unknown columns.

    The read schema comes from the files present at startup, so any headers that batch cleaning
    accepts are supported. A missing required column is reported before the query starts.
    """
    schema = read_export_schema(spark, table_path(data_dir, entity.table), entity)
    stream = read_table_stream(spark, data_dir, entity.table, schema, files_per_batch)
    return conform_to_schema(stream, entity, position_columns(stream, entity))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. The batch timestamp is recorded in the offset log, so replays are
    deterministic.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*quote_identifiers(keys))
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_store_writer(
    updates: DataFrame,
    store: TableStore,
    commit: Callable[[DataFrame, str], None],
    interval: str | None = None,
    cache_batches: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``commit(batch, label)`` for each micro-batch not yet in the store.

    The query triggers every ``interval``, such as ``"1 minute"``. With no interval, it processes
    the available input and stops. Restarting with the same store resumes from the checkpoint.

    If ``cache_batches`` is false, ``commit`` must consume the entire batch, and must cache it if
    it reads it more than once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        if label in store.labels:
            # A replayed batch must still be fully consumed, or Spark does not advance its state.
            batch.count()
        elif cache_batches:
            with cached(batch):
                batch.count()
                commit(batch, label)
        else:
            commit(batch, label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _default_settings(updates.sparkSession, _STATE_SETTINGS):
        return (
            updates.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{store.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Unlike a checkpoint, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
