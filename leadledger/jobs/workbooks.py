"""Jobs that ingest uploaded workbooks. Invalid files are quarantined and never fail a job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from leadledger.cleaning.enrichment import enrich
from leadledger.cleaning.layout import mark_missing_columns
from leadledger.jobs.cleaning import (
    REPORT_FOLDER,
    CleanedTable,
    read_cleaned,
    clean_and_write,
    write_entity_report,
)
from leadledger.jobs.steps import run_concurrently
from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.reshape import create_literal_table
from leadledger.reports.overview import kpi_dashboard
from leadledger.rules import DEAL_RULES, DealRules
from leadledger.schema import DEALS, ENTITIES, SHEET_POSITION_COLUMNS, SPEND, Entity
from leadledger.sources import workbooks
from leadledger.sources.csv_tables import read_csv, write_csv
from leadledger.sources.parquet_tables import store_parquet


def ingest_cells(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Write and return all cell values, recording unreadable files in a separate table."""
    sheets = materialize_columns(workbooks.decode(uploads))
    unreadable_files = sheets.filter("error IS NOT NULL").select(
        "file_id", "file_name", "error"
    )
    store_parquet(unreadable_files, f"{output_dir}/unreadable_files")
    return store_parquet(workbooks.cell_values(sheets), f"{output_dir}/cells")


def land_entity(uploads: DataFrame, entity: Entity, output_dir: str) -> DataFrame:
    """Write the records from an entity's valid workbooks to a single raw table and return it."""
    sheets = workbooks.decode(uploads.filter(col("entity") == entity.name))
    return store_parquet(
        workbooks.entity_rows(sheets, entity), f"{output_dir}/raw_{entity.slug}"
    )


def run_workbook_cleaning(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Combine, clean and write each entity's valid workbooks, and report what was dropped.

    Rows are deduplicated across files, keeping the row from the earliest upload.
    """
    spark = uploads.sparkSession
    header_checks, tables = _clean_workbooks(uploads, ENTITIES, output_dir)
    is_valid = col("status") == workbooks.STATUS_OK
    file_counts = header_checks.groupBy("entity").agg(
        count_if(is_valid).alias("files_loaded"),
        count_if(~is_valid).alias("files_rejected"),
    )
    row_counts = create_literal_table(
        spark,
        "entity string, rows_before bigint, rows_after bigint",
        [(table.entity.name, table.rows_before, table.rows_after) for table in tables],
    )
    report = (
        file_counts.join(row_counts, "entity", "right")
        .fillna(0)
        .withColumn("deleted", expr("rows_before - rows_after"))
    )
    return _write_and_reload_csv(report, f"{output_dir}/{REPORT_FOLDER}")


def clean_entity_workbooks(
    uploads: DataFrame, entity: Entity, output_dir: str
) -> CleanedTable:
    """Refresh one entity's cleaned table and write its own report and quarantine table."""
    entity_uploads = uploads.filter(col("entity") == entity.name)
    _, (table,) = _clean_workbooks(
        entity_uploads, [entity], output_dir, f"{entity.slug}_quarantine"
    )
    write_entity_report(table, output_dir)
    return table


def run_dashboard(
    uploads: DataFrame, output_dir: str, rules: DealRules = DEAL_RULES
) -> DataFrame:
    """Write cleaned deals and spend from workbooks, then write and return the KPI dashboard."""
    entities = (DEALS, SPEND)
    entity_uploads = uploads.filter(
        col("entity").isin(*(entity.name for entity in entities))
    )
    _clean_workbooks(entity_uploads, entities, output_dir)
    deals, spend = (
        read_cleaned(uploads.sparkSession, output_dir, entity) for entity in entities
    )
    return _write_and_reload_csv(
        kpi_dashboard(enrich(deals, rules), spend), f"{output_dir}/kpi_dashboard"
    )


def _clean_workbooks(
    uploads: DataFrame,
    entities: Sequence[Entity],
    output_dir: str,
    quarantine_folder: str = "quarantine",
) -> tuple[DataFrame, list[CleanedTable]]:
    sheets = materialize_columns(workbooks.decode(uploads))
    header_checks = workbooks.check_headers(sheets)
    store_parquet(
        workbooks.rejected_files(header_checks, uploads),
        f"{output_dir}/{quarantine_folder}",
    )
    missing_fields = workbooks.fields_missing_from_all_files(sheets)

    def clean_entity(entity: Entity) -> CleanedTable:
        raw = mark_missing_columns(
            workbooks.entity_rows(sheets, entity), missing_fields.get(entity.name, ())
        )
        return clean_and_write(raw, entity, output_dir, SHEET_POSITION_COLUMNS)

    steps = {entity.name: partial(clean_entity, entity) for entity in entities}
    return header_checks, list(run_concurrently(uploads.sparkSession, steps).values())


def _write_and_reload_csv(df: DataFrame, folder: str) -> DataFrame:
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema)
