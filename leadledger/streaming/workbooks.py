"""Streaming ingestion of workbooks uploaded by branches, deduplicated by file content."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, when
from pyspark.sql.streaming import StreamingQuery

from leadledger.operators.reshape import union_all
from leadledger.sources import workbooks
from leadledger.sources.table_store import TableStore
from leadledger.streaming.runner import cached, start_store_writer

_FILE_KEYS = ("digest", "entity")
_TABLES = {"files": _FILE_KEYS, "landing": (), "quarantine": ()}


def start_workbook_ingest(
    uploads: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append records from new valid files to the landing table and quarantine invalid files.

    Uploads are deduplicated by entity and content hash, regardless of file name. Only the first
    upload to arrive is decoded; later duplicates just increment the upload count.
    """
    store = TableStore(uploads.sparkSession, store_dir, _TABLES)
    return start_store_writer(uploads, store, partial(_ingest_batch, store), interval)


def read_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per distinct file, with its upload count, status and landed record count."""
    files = TableStore(spark, store_dir, _TABLES).read("files")
    return files.select(
        "first_file_id", "entity", "uploads", "status", "landed_records", "digest"
    )


def read_landing(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return landed records and headers. ``workbooks.entity_rows`` converts them to raw tables.

    A record's ``file_id`` identifies the upload that arrived first. Use ``digest`` and ``entity``
    as the join key to ``read_files``; they still match when an earlier upload arrives late.
    """
    return TableStore(spark, store_dir, _TABLES).read("landing")


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return TableStore(spark, store_dir, _TABLES).read("quarantine")


def _ingest_batch(store: TableStore, uploads: DataFrame, label: str) -> None:
    with cached(_merge_with_stored_files(store, uploads)) as files:
        new_ids = files.filter("status IS NULL").selectExpr(
            "first_file_id AS file_id", "digest"
        )
        with cached(
            workbooks.decode(uploads.join(new_ids, "file_id", "left_semi"))
        ) as sheets:
            header_checks = workbooks.check_headers(sheets)
            store.commit(
                label,
                files=_with_check_results(files, header_checks),
                landing=workbooks.usable_records(sheets).join(new_ids, "file_id"),
                quarantine=workbooks.rejected_files(header_checks, uploads),
            )


def _merge_with_stored_files(store: TableStore, uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads and merge them with stored file metadata. New files have a null status."""
    incoming = uploads.groupBy(sha2("content", 256).alias("digest"), "entity").agg(
        F.min("file_id").alias("first_file_id"),
        count("*").alias("uploads"),
        expr("CAST(NULL AS string) AS status"),
        expr("CAST(NULL AS bigint) AS landed_records"),
    )
    return (
        store.with_stored("files", incoming)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.min("first_file_id").alias("first_file_id"),
            F.sum("uploads").alias("uploads"),
            F.max("status").alias("status"),
            F.max("landed_records").alias("landed_records"),
        )
    )


def _with_check_results(files: DataFrame, header_checks: DataFrame) -> DataFrame:
    landed_count = when(col("status") == workbooks.STATUS_OK, col("records")).otherwise(
        0
    )
    check_results = header_checks.select(
        col("file_id").alias("first_file_id"),
        "status",
        landed_count.alias("landed_records"),
    )
    new_files = files.drop("status", "landed_records").join(
        check_results, "first_file_id"
    )
    return union_all([files.filter("status IS NOT NULL"), new_files])
