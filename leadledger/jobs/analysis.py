"""Compute and write every report and chart dataset from the stored cleaned tables."""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from leadledger.cleaning.enrichment import enrich
from leadledger.jobs.cleaning import read_cleaned
from leadledger.jobs.steps import run_concurrently
from leadledger.measures import row_count
from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.reshape import create_literal_table
from leadledger.reports.catalog import CHARTS, REPORTS, shared_totals
from leadledger.reports.inputs import Report, find_missing_columns
from leadledger.reports.totals import StoredTotals, store_totals
from leadledger.rules import DEAL_RULES, DealRules
from leadledger.schema import DEALS, ENTITIES, SPEND, MissingColumnsError
from leadledger.sources.parquet_tables import store_parquet

_DATASET_KINDS = dict.fromkeys(REPORTS, "report") | dict.fromkeys(CHARTS, "chart")

# Some datasets need row-level data from these tables. The others are only needed as aggregates.
_ROW_LEVEL_TABLES = (DEALS.slug, SPEND.slug)


def run_analysis(
    spark: SparkSession,
    cleaned_dir: str,
    output_dir: str,
    rules: DealRules = DEAL_RULES,
) -> DataFrame:
    """Write each dataset as Parquet under its name and return a manifest with row counts.

    Missing columns, including dimensions absent from the export, are reported up front for all
    datasets. The CSV files are then parsed once, so all datasets see consistent data: each table
    is pre-aggregated into shared totals, and tables also needed at row level are first materialized
    as columnar snapshots. A failing dataset aborts the run with a ``StepFailedError``.
    """
    tables = {
        entity.slug: read_cleaned(spark, cleaned_dir, entity) for entity in ENTITIES
    }
    tables[DEALS.slug] = enrich(tables[DEALS.slug], rules)
    _check_columns(tables)
    tables |= run_concurrently(
        spark, {name: partial(_snapshot, tables, name) for name in _ROW_LEVEL_TABLES}
    )
    aggregation_steps = {
        name: partial(store_totals, name, df) for name, df in tables.items()
    }
    stored = StoredTotals(**run_concurrently(spark, aggregation_steps))
    write_steps = {
        report.__name__: partial(_store, report, tables, stored, output_dir)
        for report in _DATASET_KINDS
    }
    with ExitStack() as stack:
        for totals in shared_totals(tables[DEALS.slug], tables[SPEND.slug], stored):
            stack.callback(totals.persist().unpersist)
        row_counts = run_concurrently(spark, write_steps)
    return create_literal_table(
        spark,
        "position int, dataset string, kind string, row_count bigint",
        [
            (position, report.__name__, kind, row_counts[report.__name__])
            for position, (report, kind) in enumerate(_DATASET_KINDS.items(), start=1)
        ],
    )


def _check_columns(tables: Mapping[str, DataFrame]) -> None:
    missing_by_dataset = {
        report.__name__: missing
        for report in _DATASET_KINDS
        if (missing := find_missing_columns(report, tables))
    }
    if missing_by_dataset:
        raise MissingColumnsError(missing_by_dataset)


def _snapshot(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Materialize the columns that datasets read. Deals keep all columns, since all are audited."""
    df = tables[name]
    required_columns = {
        column for report in _DATASET_KINDS for column in report.needs.get(name, ())
    }
    return materialize_columns(
        df if name == DEALS.slug else df.select(*sorted(required_columns))
    )


def _store(
    report: Report,
    tables: Mapping[str, DataFrame],
    stored: StoredTotals,
    output_dir: str,
) -> int:
    """Write a dataset and return the row count observed during the write."""
    totals_kwargs = (
        {"stored": stored} if "stored" in inspect.signature(report).parameters else {}
    )
    df = report(**{name: tables[name] for name in report.needs}, **totals_kwargs)
    observation = Observation()
    store_parquet(
        df.observe(observation, row_count("rows")), f"{output_dir}/{report.__name__}"
    )
    return observation.get["rows"]
