"""Run cleaning once, then build reports from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from leadledger.jobs.cleaning import read_cleaned
from leadledger.measures import row_count
from leadledger.operators.checkpoints import materialize
from leadledger.operators.ranking import total_row
from leadledger.plans.catalog import run_stored_report
from leadledger.plans.files import workbook_cleaning_run
from leadledger.plans.inputs import resolve_output_dir
from leadledger.schema import DEALS, POSITION_COLUMN

_COUNT_MEASURES = ("deals", "called", "called_within_sla")


def stored_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the workbooks once, then report ROMI and response SLA counts per source."""
    base_dir = resolve_output_dir(spark, output_dir)
    cleaned_dir = f"{base_dir}/cleaned"
    workbook_cleaning_run(spark, data_dir, cleaned_dir)
    romi, response_times = (
        run_stored_report(spark, name, cleaned_dir, base_dir)
        for name in ("romi_by_source", "first_response_time")
    )
    sla_counts = (
        response_times.join(
            read_cleaned(spark, cleaned_dir, DEALS).select(POSITION_COLUMN, "source"),
            POSITION_COLUMN,
        )
        .groupBy("source")
        .agg(
            row_count("deals"),
            count("within_sla").alias("called"),
            count_if("within_sla").alias("called_within_sla"),
        )
    )
    source_metrics = materialize(
        romi.filter("source IS NOT NULL")
        .join(sla_counts, "source", "left")
        .fillna(0, _COUNT_MEASURES)
    )
    grand_total = romi.join(total_row(source_metrics, _COUNT_MEASURES), "row_kind")
    return source_metrics.unionByName(grand_total).select(
        *romi.columns, *_COUNT_MEASURES
    )
