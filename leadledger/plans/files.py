"""Queries over uploaded workbooks or CSV files, read from a table or directly from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.jobs.workbooks import (
    clean_entity_workbooks,
    ingest_cells,
    land_entity,
    run_dashboard,
    run_workbook_cleaning,
)
from leadledger.plans.inputs import resolve_output_dir
from leadledger.reports import readiness
from leadledger.schema import DEALS
from leadledger.sources import workbooks
from leadledger.sources.csv_files import scan_files
from leadledger.sources.records import OTHER_COLUMNS
from leadledger.sources.uploads import read_csv_uploads, read_workbook_uploads


def xlsx_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the value, position and header of every cell in every workbook."""
    return ingest_cells(
        read_workbook_uploads(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook is readable and has the columns required for cleaning."""
    checks = workbooks.check_headers(
        workbooks.decode(read_workbook_uploads(spark, data_dir))
    )
    return checks.select("file_id", "status", "absent", "header_count", "records")


def workbook_deals_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all valid deal workbooks into one raw table and return its known columns."""
    uploads = read_workbook_uploads(spark, data_dir)
    return land_entity(uploads, DEALS, resolve_output_dir(spark, output_dir)).drop(
        OTHER_COLUMNS
    )


def workbook_cleaning_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all four entities from their workbooks, and report rejected files and dropped rows."""
    uploads = read_workbook_uploads(spark, data_dir)
    return run_workbook_cleaning(uploads, resolve_output_dir(spark, output_dir))


def workbook_single_cleaner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean only the deal workbooks, refresh their stored table and return its known columns."""
    uploads = read_workbook_uploads(spark, data_dir, DEALS)
    table = clean_entity_workbooks(
        uploads, DEALS, resolve_output_dir(spark, output_dir)
    )
    return table.rows.drop(OTHER_COLUMNS)


def report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports blocked by a missing dimension or measure in each accepted workbook."""
    return readiness.report_readiness(
        workbooks.decode(read_workbook_uploads(spark, data_dir))
    )


def workbooks_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the workbooks, write them as CSV and compute the dashboard KPIs from those files."""
    uploads = read_workbook_uploads(spark, data_dir)
    dashboard = run_dashboard(uploads, resolve_output_dir(spark, output_dir))
    return dashboard.select("position", "code", "value")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reseller deal CSV files into one typed DataFrame."""
    return scan_files(read_csv_uploads(spark, data_dir), DEALS)
