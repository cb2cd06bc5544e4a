"""Tests for the outputs and error handling of batch jobs and the CLI."""

from datetime import date
from pathlib import Path

import pytest

from leadledger.cli import main, named_queries
from leadledger.jobs import mart
from leadledger.jobs.analysis import run_analysis
from leadledger.jobs.cleaning import clean_export, run_cleaning
from leadledger.jobs.steps import StepFailedError, run_concurrently
from leadledger.plans import analytics, reports
from leadledger.plans.catalog import run_stored_report
from leadledger.plans.cleaning import deal_rejects
from leadledger.plans.definitions import load_definition
from leadledger.reports.catalog import CHARTS, REPORTS
from leadledger.schema import CALLS, CONTACTS, DEALS, SPEND, MissingColumnsError
from leadledger.sources.csv_tables import read_csv, write_csv
from tests.samples import DEGENERATE_EXPORTS, WORKED_EXAMPLE, make_edge_case_exports
from tests.support import (
    add_file,
    assert_same_rows,
    make_cleaned_df,
    make_deals,
    add_export_file,
    make_raw_arrow,
    run_sql,
    stages_run,
    collect_tuples,
    write_exports,
)
from tests.workbook_files import build_workbook

EXPECTED_REPORT = [
    ("1", "Calls", "8", "7", "1", "12.5%"),
    ("2", "Contacts", "6", "5", "1", "16.7%"),
    ("3", "Deals", "10", "6", "4", "40.0%"),
    ("4", "Spend", "5", "4", "1", "20.0%"),
]


@pytest.fixture
def exports(tmp_path):
    return write_exports(tmp_path / "in", **WORKED_EXAMPLE)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def exports_without_stage(tmp_path):
    export_dir = tmp_path / "incomplete"
    for entity in (CALLS, CONTACTS, SPEND):
        add_export_file(export_dir, entity, WORKED_EXAMPLE[entity.slug])
    add_file(
        export_dir, DEALS.table, make_raw_arrow(DEALS, []).drop_columns("stage"), "part"
    )
    return str(export_dir)


def test_missing_columns_fail_cleaning_before_any_write(
    spark, exports_without_stage, output
):
    with pytest.raises(
        StepFailedError, match=r"Deals failed: Deals lacks stage \(Stage\)"
    ):
        run_cleaning(spark, exports_without_stage, output)
    assert not Path(output).exists()


def test_cleaning_stops_at_failed_table_and_completes_on_rerun(
    spark, exports, output, tmp_path
):
    corrupt_exports = write_exports(
        tmp_path / "damaged", **make_edge_case_exports(rows=20)
    )
    # Simulate a corrupt Parquet file.
    (Path(corrupt_exports) / "crm_deals.parquet" / "z.parquet").write_bytes(
        b"cut off in transit"
    )
    with pytest.raises(StepFailedError) as exc_info:
        run_cleaning(spark, corrupt_exports, output)
    assert exc_info.value.step == "Deals"
    assert sorted(path.name for path in Path(output).iterdir()) == ["calls", "contacts"]

    run_cleaning(spark, exports, output)
    assert (
        sorted(collect_tuples(read_csv(spark, f"{output}/cleaning_report")))
        == EXPECTED_REPORT
    )
    for _, name, _, rows_after, _, _ in EXPECTED_REPORT:
        assert read_csv(spark, f"{output}/{name.lower()}").count() == int(rows_after)


def test_stored_datasets_match_sql_definitions(spark, tmp_path, output):
    exports = write_exports(tmp_path / "in", **make_edge_case_exports(seed=3))
    assert main(["clean", exports, f"{output}/cleaned"]) == 0
    assert main(["analyse", f"{output}/cleaned", output]) == 0
    for name in (report.__name__ for report in (*REPORTS, *CHARTS)):
        _, expected = run_sql(load_definition(name), exports)
        assert_same_rows(
            collect_tuples(spark.read.parquet(f"{output}/{name}")), expected
        )


def test_analysis_datasets_share_table_scans(spark, tmp_path, output):
    exports = write_exports(
        tmp_path / "in",
        calls=[{"call_owner_name": f"owner {n}"} for n in range(101)],
        contacts=[{"contact_owner_name": f"owner {n}"} for n in range(202)],
        deals=[{"notes": f"note {n}"} for n in range(303)],
        spend=[{"ad_name": f"ad {n}"} for n in range(404)],
    )
    run_cleaning(spark, exports, f"{output}/cleaned")
    with stages_run(spark) as stages:
        run_analysis(spark, f"{output}/cleaned", output)
    rows_read = [stage.inputRecords() for stage in stages]
    assert [rows_read.count(size) for size in (101, 202, 303, 404)] == [1, 1, 6, 3]


def test_analysis_counts_rows_without_rereading_output(spark, tmp_path, output):
    deals = [{"stage": f"stage {n}", "notes": note} for n in range(77) for note in "ab"]
    exports = write_exports(tmp_path / "in", deals=deals)
    with stages_run(spark) as stages:
        manifest_df = reports.analysis_run(spark, exports, output)
    assert ("conversion_by_stage", 77) in collect_tuples(
        manifest_df, "dataset", "row_count"
    )
    assert 77 not in [stage.inputRecords() for stage in stages]


# The deals have nulls in every dimension, duplicate and missing IDs, and product names that
# differ only by whitespace.
RECORDS_WITH_NULLS_AND_DUPLICATES = {
    "calls": [
        {},
        {"duration_seconds": "100"},
        {"duration_seconds": "100", "call_type": "In"},
    ],
    "contacts": [{}, {"contact_owner_name": "Ann"}],
    "deals": [
        {},
        {"id": "1", "stage": "Lost"},
        {"id": "1", "stage": "Paid", "product": "Web", "quality": "A", "source": "Ads"},
        {
            "id": "2",
            "initial_amount_paid": "5",
            "product": " Web",
            "course_duration": "6",
        },
        {
            "initial_amount_paid": "7",
            "deal_owner_name": "Ann",
            "created_time": "1.1.2024",
        },
    ],
    "spend": [{"spend": "3"}, {"source": "Ads", "spend": "4"}],
}


@pytest.mark.parametrize(
    "records",
    [RECORDS_WITH_NULLS_AND_DUPLICATES, DEGENERATE_EXPORTS, {}],
    ids=["gaps", "degenerate", "empty"],
)
def test_analysis_writes_and_counts_all_rows_for_edge_case_exports(
    spark, tmp_path, output, records
):
    exports = write_exports(tmp_path / "in", **records)
    manifest = collect_tuples(
        reports.analysis_run(spark, exports, output), "dataset", "row_count"
    )
    assert len(manifest) == 26
    for name, row_count in manifest:
        columns, expected = run_sql(load_definition(name), exports)
        dataset_df = spark.read.parquet(f"{output}/datasets/{name}")
        assert (dataset_df.columns, row_count) == (columns, len(expected)), name
        assert_same_rows(collect_tuples(dataset_df), expected)


def test_analysis_reports_missing_columns_per_dataset(spark, tmp_path, output):
    for entity in (CALLS, CONTACTS, DEALS, SPEND):
        write_csv(
            make_cleaned_df(spark, entity, []).drop("quality", "clicks"),
            f"{tmp_path}/{entity.slug}",
        )
    with pytest.raises(MissingColumnsError) as exc_info:
        run_analysis(spark, str(tmp_path), output)
    assert exc_info.value.absent == {
        "numeric_stats": ["spend.clicks"],
        "conversion_by_quality": ["deals.quality"],
        "quality_distribution": ["deals.quality"],
    }
    assert not Path(output).exists()


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(StepFailedError, match="broken failed") as exc_info:
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
    assert isinstance(exc_info.value.__cause__, ZeroDivisionError)


def test_rejected_deals_are_quarantined_with_raw_values(spark, exports, output):
    deal_rejects(spark, exports, output)
    rejected_df = spark.read.parquet(f"{output}/rejected_deals")
    assert sorted(
        collect_tuples(rejected_df, "row_pos", "reason", "kept_id", "raw.created_time")
    ) == [
        (2, "exact_duplicate", "1", "03.01.2024 10:00"),
        (3, "hidden_duplicate", "1", "03.01.2024 10:00"),
        (4, "closed_before_created", None, "05.01.2024 09:00"),
        (9, "no_created_time", None, "bad"),
    ]


def test_publish_month_overwrites_only_target_partition(spark, output):
    def make_dated_deals(*timestamps):
        return make_deals(spark, [{"created_time": ts} for ts in timestamps])

    def read_monthly_counts():
        totals_df = mart.reconcile(
            mart.read_mart(spark, output, make_dated_deals().schema)
        )
        return {
            month and month.month: count
            for month, count, *_ in collect_tuples(totals_df)
        }

    mart.publish_all(make_dated_deals("1.12.2023"), output)
    mart.publish_all(make_dated_deals("1.1.2024", "1.2.2024", "1.3.2024", None), output)
    assert read_monthly_counts() == {1: 1, 2: 1, 3: 1, None: 1}

    revised_df = make_dated_deals(
        "1.1.2024", "2.1.2024", "1.2.2024", "29.2.2024 23:59", None, None
    )
    mart.publish_month(revised_df, output, date(2024, 2, 14))
    assert read_monthly_counts() == {1: 1, 2: 2, 3: 1, None: 1}
    mart.publish_month(revised_df, output, date(2024, 3, 1))
    mart.publish_month(revised_df, output, None)
    assert read_monthly_counts() == {1: 1, 2: 2, None: 2}


def test_cli_cleans_single_export(spark, exports, output, capsys):
    assert main(["clean", "--only", "deals", exports, output]) == 0
    assert "40.0%" in capsys.readouterr().out
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "deals",
        "deals_report",
    ]


def test_cli_cleans_and_analyses_workbook_directory(spark, tmp_path, exports, output):
    workbook_dir = tmp_path / "workbooks"
    workbook_dir.mkdir()
    for entity in (CALLS, CONTACTS, DEALS, SPEND):
        headers = [*(field.header for field in entity.fields), "Remark"]
        rows = [
            [*map(record.get, entity.columns), "ok"]
            for record in WORKED_EXAMPLE[entity.slug]
        ]
        (workbook_dir / f"{entity.name} 2024.xlsx").write_bytes(
            build_workbook(headers, *rows)
        )
    assert main(["clean", "--workbooks", str(workbook_dir), f"{output}/cleaned"]) == 0
    assert main(["analyse", f"{output}/cleaned", output]) == 0
    total_row = (4, "total", None, 1009, 400, 152.25)
    assert total_row in collect_tuples(spark.read.parquet(f"{output}/romi_by_source"))
    audited_fields = {
        row.field
        for row in spark.read.parquet(f"{output}/field_completeness").collect()
    }
    assert audited_fields == {*DEALS.columns, "is_paid", "Remark"}

    for name in ("romi_by_source", "first_response_time"):
        assert main(["report", name, f"{output}/cleaned", output]) == 0
    assert total_row in collect_tuples(
        spark.read.parquet(f"{output}/results/romi_by_source")
    )
    _, expected = run_sql(load_definition("first_response_time"), exports)
    responses_df = spark.read.parquet(f"{output}/results/first_response_time").drop(
        "row_pos"
    )
    assert_same_rows(collect_tuples(responses_df), [row[1:] for row in expected])

    other_table_files = {
        path for path in Path(output).glob("cleaned/*/*") if path.parent.name != "deals"
    }
    workbook_path = tmp_path / "May.xlsx"
    workbook_path.write_bytes(
        build_workbook([field.header for field in DEALS.fields], ["only deal"])
    )
    assert (
        main(
            [
                "clean",
                "--workbooks",
                "--only",
                "deals",
                str(workbook_path),
                f"{output}/cleaned",
            ]
        )
        == 0
    )
    assert collect_tuples(read_csv(spark, f"{output}/cleaned/deals"), "id") == [
        ("only deal",)
    ]
    assert all(path.exists() for path in other_table_files)


def test_stored_report_reads_only_required_tables_and_reports_missing_table(
    spark, exports, output
):
    clean_export(spark, exports, output, DEALS)
    _, expected = run_sql(load_definition("cohort_conversion"), exports)
    cohorts_df = run_stored_report(spark, "cohort_conversion", output, output)
    assert_same_rows(collect_tuples(cohorts_df), expected)
    with pytest.raises(FileNotFoundError, match="no cleaned table spend"):
        run_stored_report(spark, "romi_by_source", output, output)
    assert [path.name for path in Path(output, "results").iterdir()] == [
        "cohort_conversion"
    ]


def write_incomplete_exports(export_dir, **missing_columns):
    for entity in (CALLS, CONTACTS, DEALS, SPEND):
        arrow_table = make_raw_arrow(entity, WORKED_EXAMPLE[entity.slug])
        add_file(
            export_dir,
            entity.table,
            arrow_table.drop_columns(missing_columns.get(entity.slug, [])),
            "part",
        )
    return str(export_dir)


def test_missing_dimension_columns_are_reported(spark, tmp_path, output):
    exports = write_incomplete_exports(tmp_path, deals=["source", "language_level"])
    for query in (reports.romi_by_source, analytics.ltv_cac_by_source):
        with pytest.raises(
            MissingColumnsError, match=f"{query.__name__} lacks deals.source"
        ):
            query(spark, exports)
    with pytest.raises(MissingColumnsError) as exc_info:
        reports.analysis_run(spark, exports, output)
    source_reports = (
        "romi_by_source",
        "top_romi_sources",
        "cac_by_source",
        "source_total_vs_paid",
    )
    assert exc_info.value.absent == {
        **dict.fromkeys(source_reports, ["deals.source"]),
        **dict.fromkeys(
            ("level_value_score", "level_conversion"), ["deals.language_level"]
        ),
    }
    assert not Path(output, "datasets").exists()


def test_missing_measures_sum_to_zero_and_are_excluded_from_statistics(
    spark, tmp_path, output
):
    exports = write_incomplete_exports(
        tmp_path, spend=["clicks", "spend"], deals=["deal_owner_name"]
    )
    run_cleaning(spark, exports, output)

    def collect_report(name, *columns):
        return collect_tuples(
            run_stored_report(spark, name, output, output).orderBy("position"), *columns
        )

    assert ("Marketing Spend", 0) in collect_report("kpi_dashboard", "code", "value")
    assert collect_report("numeric_stats", "field")[2:] == [
        ("duration_seconds",),
        ("impressions",),
    ]
    assert set(collect_report("manager_scorecard", "sales", "revenue")) == {(0, 0)}


def test_cli_reports_errors(spark, exports_without_stage, output, capsys):
    assert main(["clean", "--only", "deals", exports_without_stage, output]) == 1
    assert "Deals lacks stage" in capsys.readouterr().err
    assert main(["query", "top_products", output]) == 1
    assert "crm_deals.parquet" in capsys.readouterr().err


def test_cli_lists_queries_and_writes_query_result(spark, exports, output, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *named_queries()
    ]
    assert main(["query", "cac_by_source", exports, output]) == 0
    stored_df = spark.read.parquet(f"{output}/results/cac_by_source")
    assert collect_tuples(stored_df) == [(1, "Ads", 250, 2, 125)]


def test_cli_merge_is_idempotent(spark, exports, output, capsys):
    for _ in range(2):
        assert main(["merge", "contacts", "monday", exports, output]) == 0
    assert (
        capsys.readouterr().out
        == "monday: merged\nmonday: already done, nothing changed\n"
    )
