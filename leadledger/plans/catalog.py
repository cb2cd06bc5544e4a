"""Look up predefined queries by name and run reports on stored cleaned tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from leadledger.plans import analytics, cleaning, models, reports
from leadledger.plans.inputs import CleanedFolder
from leadledger.sources.parquet_tables import store_parquet

Query = Callable[..., DataFrame]

_RAW_INPUT_QUERIES = (
    reports.analysis_run,
    analytics.person_profile,
    analytics.instalment_arrears,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def cleaned_row_reports() -> dict[str, Query]:
    """Return the queries that depend only on cleaned tables, keyed by name."""
    queries = [*discover_queries(reports, analytics, models).values()]
    queries += cleaning.enrich_deals, cleaning.city_variant_merge
    return {
        query.__name__: query for query in queries if query not in _RAW_INPUT_QUERIES
    }


def run_query(
    spark: SparkSession, query: Query, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a query. If ``output_dir`` is set, overwrite its result in ``<output_dir>/results``."""
    writes_output = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, output_dir) if writes_output else query(spark, data_dir)
    )
    return (
        store_parquet(result, f"{output_dir}/results/{query.__name__}")
        if output_dir
        else result
    )


def run_stored_report(
    spark: SparkSession, name: str, cleaned_dir: str, output_dir: str
) -> DataFrame:
    """Write and return one report built from the output of either cleaning job.

    Only the required tables are read, and cleaning is not rerun. A missing table or dimension is
    reported before anything is written.
    """
    return run_query(
        spark, cleaned_row_reports()[name], CleanedFolder(cleaned_dir), output_dir
    )
