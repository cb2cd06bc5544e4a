"""Check physical plans for performance problems that small inputs would not reveal."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest import mock

import pytest

from leadledger.analytics import association, channels, people, response, trends
from leadledger.cleaning.lineage import deal_rejects
from leadledger.cleaning.tables import clean
from leadledger.operators.checkpoints import materialize_columns
from leadledger.plans import analytics, inputs, reports
from leadledger.reports.catalog import CHARTS, REPORTS, shared_totals
from leadledger.reports.profiling import field_completeness
from leadledger.schema import DEALS, ENTITIES, Kind
from leadledger.sources.exports import read_export

CROSS_JOIN_OR_PYTHON_UDF_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_query_plans(transform, *dfs):
    """Concatenate the plans of all checkpointed intermediates, followed by the result's plan."""
    df_class, plans = type(dfs[0]), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    with mock.patch.object(df_class, "checkpoint", record_checkpoint):
        plans.append(get_query_plan(transform(*dfs)))
    return "".join(plans)


def get_scanned_columns(plan):
    schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    readers = (inputs.calls, inputs.contacts, inputs.deals, inputs.spend)
    return {
        reader.__name__: materialize_columns(reader(spark, small_dir))
        for reader in readers
    }


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.slug)
def test_cleaning_parses_once_and_partially_deduplicates_before_single_shuffle(
    spark, small_dir, entity
):
    timestamp_cols = [field.name for field in entity.fields if field.kind is Kind.TIME]
    plan = get_query_plan(
        clean(read_export(spark, small_dir, entity), entity).dropna(
            subset=timestamp_cols
        )
    )
    plan_nodes = re.findall(r"(?m)^\(\d+\) \w*?(Aggregate|Exchange)", plan)
    assert plan_nodes == ["Aggregate", "Exchange", "Aggregate"]
    assert plan.count("regexp_replace(") == len(timestamp_cols)
    assert not CROSS_JOIN_OR_PYTHON_UDF_PATTERN.search(plan)


@pytest.mark.parametrize("report", [*REPORTS, *CHARTS])
def test_report_scans_each_table_once_and_only_declared_columns(stored, report):
    plan = collect_query_plans(report, *(stored[name] for name in report.needs))
    scans = get_scanned_columns(plan)
    assert len(scans) == len(report.needs)
    if report is not field_completeness:
        assert all(
            any(scan <= set(columns) for columns in report.needs.values())
            for scan in scans
        )
    assert not CROSS_JOIN_OR_PYTHON_UDF_PATTERN.search(plan)


@pytest.mark.parametrize(
    ("analysis", "tables"),
    [
        (response.first_response_time, "deals calls"),
        (response.conversion_by_call_effort, "deals calls"),
        (response.neglected_deals, "deals calls"),
        (channels.first_touch_revenue, "deals"),
        (channels.ltv_cac_by_source, "deals spend"),
        (channels.spend_response_model, "deals spend"),
        (trends.cohort_conversion, "deals"),
        (trends.deal_stage_transitions, "deals"),
        (association.lead_distribution_anomalies, "deals"),
        (people.contact_profile, "contacts calls deals"),
    ],
)
def test_analysis_scans_each_table_once_and_prunes_notes(stored, analysis, tables):
    plan = collect_query_plans(analysis, *(stored[name] for name in tables.split()))
    scans = get_scanned_columns(plan)
    assert len(scans) == len(tables.split())
    assert not any("notes" in scan for scan in scans)
    assert not CROSS_JOIN_OR_PYTHON_UDF_PATTERN.search(plan)


@pytest.mark.parametrize(
    "query", [reports.kpi_dashboard, reports.romi_by_source, reports.geo_report]
)
def test_report_on_raw_deals_does_not_shuffle_notes(spark, small_dir, query):
    plan = collect_query_plans(lambda _: query(spark, small_dir), spark.range(0))
    exchanges = re.findall(r"(?m)^\(\d+\) Exchange\n(Input.*)", plan)
    assert any("_duplicate_group" in columns for columns in exchanges)
    assert not any("notes" in columns for columns in exchanges)
    assert "min_by(notes" not in plan


def test_multi_pass_queries_do_not_rescan_raw_tables(spark, small_dir):
    assert "crm_calls" not in get_query_plan(
        analytics.approx_call_segments(spark, small_dir)
    )
    assert "crm_deals" not in collect_query_plans(
        deal_rejects, read_export(spark, small_dir, DEALS)
    )


def test_datasets_reuse_cached_shared_totals(stored):
    dataset_names = (
        "kpi_dashboard sales_funnel funnel_shares geo_report top_city_leads top_city_revenue "
        "level_value_score level_conversion romi_by_source top_romi_sources"
    )
    datasets = {report.__name__: report for report in (*REPORTS, *CHARTS)}
    cached_dfs = [
        totals.persist() for totals in shared_totals(stored["deals"], stored["spend"])
    ]
    try:
        for name in dataset_names.split():
            tables = (stored[table] for table in datasets[name].needs)
            assert "InMemoryRelation" in collect_query_plans(
                datasets[name], *tables
            ), name
    finally:
        for totals in cached_dfs:
            totals.unpersist()
