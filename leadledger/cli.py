"""Clean CRM exports and compute sales and marketing reports with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadledger.incremental.contacts import upsert_contact_delivery
from leadledger.incremental.deals import merge_deal_delivery
from leadledger.jobs.analysis import run_analysis
from leadledger.jobs.cleaning import clean_export, loss_report, run_cleaning
from leadledger.jobs.steps import StepFailedError
from leadledger.jobs.workbooks import clean_entity_workbooks, run_workbook_cleaning
from leadledger.plans import (
    analytics,
    cleaning,
    files,
    models,
    reports,
    stored,
    streams,
)
from leadledger.plans.catalog import (
    Query,
    cleaned_row_reports,
    discover_queries,
    run_query,
    run_stored_report,
)
from leadledger.schema import CONTACTS, DEALS, ENTITIES, MissingColumnsError
from leadledger.session import build_session
from leadledger.sources.exports import MixedHeadersError, read_export
from leadledger.sources.uploads import read_workbook_uploads

_ENTITIES = {entity.slug: entity for entity in ENTITIES}
_MERGE_FUNCTIONS = {
    DEALS.slug: merge_deal_delivery,
    CONTACTS.slug: upsert_contact_delivery,
}
_REPORTED_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    MissingColumnsError,
    MixedHeadersError,
    StepFailedError,
)
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except _REPORTED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def named_queries() -> dict[str, Query]:
    """Return the built-in queries keyed by name."""
    return discover_queries(
        cleaning, files, stored, reports, analytics, models, streams
    )


def _clean_command(spark: SparkSession, options: argparse.Namespace) -> None:
    entity = _ENTITIES.get(options.only)
    if options.workbooks and entity:
        uploads = read_workbook_uploads(spark, options.input, entity)
        _show(
            loss_report(
                spark, [clean_entity_workbooks(uploads, entity, options.output)]
            )
        )
    elif options.workbooks:
        _show(
            run_workbook_cleaning(
                read_workbook_uploads(spark, options.input), options.output
            )
        )
    elif entity:
        _show(
            loss_report(
                spark, [clean_export(spark, options.input, options.output, entity)]
            )
        )
    else:
        _show(run_cleaning(spark, options.input, options.output))


def _analyse_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(run_analysis(spark, options.input, options.output))


def _report_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(run_stored_report(spark, options.name, options.input, options.output))


def _query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(
        run_query(spark, named_queries()[options.name], options.input, options.output)
    )


def _merge_command(spark: SparkSession, options: argparse.Namespace) -> None:
    delivery = read_export(spark, options.input, _ENTITIES[options.table])
    was_merged = _MERGE_FUNCTIONS[options.table](delivery, options.name, options.output)
    print(
        f"{options.name}: {'merged' if was_merged else 'already done, nothing changed'}"
    )


def _show(df: DataFrame) -> None:
    (df.orderBy("position") if "position" in df.columns else df).show(
        _MAX_DISPLAY_ROWS, 40
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadledger", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    clean = commands.add_parser("clean", help="clean the exports and store them as CSV")
    clean.add_argument("input", help="folder of raw exports, or a single workbook")
    clean.add_argument("output", help="folder for the cleaned tables and the report")
    clean.add_argument("--only", choices=_ENTITIES, help="clean this export alone")
    clean.add_argument(
        "--workbooks", action="store_true", help="the exports are .xlsx files"
    )
    clean.set_defaults(run=_clean_command)

    analyse = commands.add_parser(
        "analyse", help="store all reports and chart datasets"
    )
    analyse.add_argument("input", help="folder of cleaned tables")
    analyse.add_argument("output", help="folder for the datasets")
    analyse.set_defaults(run=_analyse_command)

    report = commands.add_parser(
        "report", help="run one ready-made query on cleaned tables"
    )
    report.add_argument("name", choices=cleaned_row_reports(), metavar="name")
    report.add_argument("input", help="folder of cleaned tables")
    report.add_argument("output", help="folder for the result")
    report.set_defaults(run=_report_command)

    query = commands.add_parser("query", help="run one ready-made query on raw exports")
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("input", help="folder of raw exports or uploaded files")
    query.add_argument(
        "output", nargs="?", help="folder for the result and all that it stores"
    )
    query.set_defaults(run=_query_command)

    merge = commands.add_parser("merge", help="merge one delivery into a stored table")
    merge.add_argument("table", choices=_MERGE_FUNCTIONS)
    merge.add_argument("name", help="the delivery's name; one that is done is skipped")
    merge.add_argument("input", help="folder that holds the delivered export")
    merge.add_argument("output", help="folder of the stored table")
    merge.set_defaults(run=_merge_command)
    return parser
