"""Clean raw exports, write them as CSV and report how many rows were dropped from each."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from leadledger.cleaning.layout import conform_to_schema
from leadledger.cleaning.tables import clean, position_columns
from leadledger.functions.numbers import percent, percent_text
from leadledger.jobs.steps import step
from leadledger.operators.reshape import create_literal_table
from leadledger.schema import ENTITIES, POSITION_COLUMN, SHEET_POSITION_COLUMNS, Entity
from leadledger.sources import folders
from leadledger.sources.csv_tables import read_cleaned_csv, read_csv, write_csv
from leadledger.sources.exports import read_export

REPORT_FOLDER = "cleaning_report"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedTable:
    """A stored cleaned table. ``rows`` reads it back exactly as it was written."""

    entity: Entity
    rows: DataFrame
    rows_before: int
    rows_after: int


def run_cleaning(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean and write all four exports, then write and return the cleaning report.

    All headers are validated before anything is written. The first failing table aborts the run
    with a ``StepFailedError`` that identifies it.
    """
    exports = {}
    for entity in ENTITIES:
        with step(entity.name):
            raw = read_export(spark, input_dir, entity)
            exports[entity] = conform_to_schema(
                raw, entity, position_columns(raw, entity)
            )
    tables = []
    for entity, raw in exports.items():
        with step(entity.name):
            tables.append(clean_and_write(raw, entity, output_dir))
    report = loss_report(spark, tables)
    write_csv(report, f"{output_dir}/{REPORT_FOLDER}")
    return report


def clean_export(
    spark: SparkSession, input_dir: str, output_dir: str, entity: Entity
) -> CleanedTable:
    """Clean a single export and write it along with its one-row report."""
    table = clean_and_write(read_export(spark, input_dir, entity), entity, output_dir)
    write_entity_report(table, output_dir)
    return table


def write_entity_report(table: CleanedTable, output_dir: str) -> None:
    report = loss_report(table.rows.sparkSession, [table])
    write_csv(report, f"{output_dir}/{table.entity.slug}_report")


def clean_and_write(
    raw: DataFrame,
    entity: Entity,
    output_dir: str,
    order_by: Sequence[str] | None = None,
) -> CleanedTable:
    """Overwrite the entity's cleaned table. Missing required columns raise before any write."""
    cleaned = clean(raw, entity, order_by)
    folder = cleaned_folder(output_dir, entity)
    # Count separately: a metric observed before the shuffle would double-count retried tasks.
    rows_before = raw.count()
    rows_after = write_csv(cleaned, folder)
    _log.info(
        "%s: kept %d of %d rows in %s", entity.name, rows_after, rows_before, folder
    )
    reloaded = read_csv(raw.sparkSession, folder, cleaned.schema)
    return CleanedTable(entity, reloaded, rows_before, rows_after)


def cleaned_folder(output_dir: str, entity: Entity) -> str:
    return f"{output_dir}/{entity.slug}"


def read_cleaned(spark: SparkSession, cleaned_dir: str, entity: Entity) -> DataFrame:
    """Read a cleaned table. For workbook sources, derive ``row_pos`` from file and sheet row."""
    folder = cleaned_folder(cleaned_dir, entity)
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"{cleaned_dir} has no cleaned table {entity.slug}")
    df = read_cleaned_csv(spark, folder, entity)
    if POSITION_COLUMN in df.columns or not set(SHEET_POSITION_COLUMNS) <= set(
        df.columns
    ):
        return df
    return df.withColumn(POSITION_COLUMN, struct(*SHEET_POSITION_COLUMNS))


def loss_report(spark: SparkSession, tables: Sequence[CleanedTable]) -> DataFrame:
    """Return each table's row counts before and after cleaning, and the percentage dropped."""
    counts = create_literal_table(
        spark,
        "position int, file string, rows_before bigint, rows_after bigint",
        [
            (position, table.entity.name, table.rows_before, table.rows_after)
            for position, table in enumerate(tables, start=1)
        ],
    )
    drop_pct = percent_text(percent("deleted", "rows_before"))
    return counts.withColumn("deleted", expr("rows_before - rows_after")).withColumn(
        "drop_pct", when(col("rows_before") > 0, drop_pct).otherwise("0%")
    )
