"""Run the streaming jobs until all available input has been processed.

Each returns its stored table. A rerun with the same ``output_dir`` reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.plans.inputs import resolve_output_dir
from leadledger.schema import CALLS, DEALS, SPEND
from leadledger.sources.uploads import WORKBOOK_SCHEMA, WORKBOOK_TABLE
from leadledger.streaming import breaches, calls, deals, workbooks
from leadledger.streaming.runner import export_stream, read_table_stream


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each distinct workbook once and list the files with upload and record counts."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/workbook_ingest"
    uploads = read_table_stream(spark, data_dir, WORKBOOK_TABLE, WORKBOOK_SCHEMA)
    workbooks.start_workbook_ingest(uploads, store_dir).awaitTermination()
    return workbooks.read_files(spark, store_dir).drop("digest")


def stream_clean_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate calls as they arrive."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/clean_calls"
    calls.start_clean_calls(
        export_stream(spark, data_dir, CALLS), store_dir
    ).awaitTermination()
    return calls.read_clean_calls(spark, store_dir)


def stream_call_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate calls, short calls and talk time by hour and call type."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/call_volume"
    calls.start_call_volume(
        export_stream(spark, data_dir, CALLS), store_dir
    ).awaitTermination()
    return calls.read_call_volume(spark, store_dir)


def stream_deal_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each deal's current owner, stage and payment state."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/deal_state"
    deals.start_deal_state(
        export_stream(spark, data_dir, DEALS), store_dir
    ).awaitTermination()
    return deals.read_deal_state(spark, store_dir)


def stream_romi_by_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track current revenue, spend and ROMI per marketing source."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/live_romi"
    streams = [export_stream(spark, data_dir, entity) for entity in (DEALS, SPEND)]
    deals.start_romi_by_source(*streams, store_dir).awaitTermination()
    return deals.read_romi_by_source(spark, store_dir)


def stream_sla_breaches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect leads with no call within the 60-minute SLA."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/sla_breaches"
    streams = [export_stream(spark, data_dir, entity) for entity in (DEALS, CALLS)]
    breaches.start_sla_breaches(*streams, store_dir).awaitTermination()
    return breaches.read_sla_breaches(spark, store_dir)
