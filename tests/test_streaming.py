"""Test streaming jobs across micro-batches, with interruptions before and after a commit."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from leadledger.plans import streams
from leadledger.plans.definitions import load_definition
from leadledger.schema import CALLS, DEALS, ENTITIES, SPEND, MissingColumnsError
from leadledger.sources.workbooks import entity_rows
from leadledger.streaming import calls, workbooks
from leadledger.streaming.runner import export_stream
from tests.samples import WORKED_EXAMPLE, make_edge_case_exports
from tests.support import (
    add_file,
    assert_same_rows,
    add_export_file,
    make_raw_arrow,
    run_sql,
    stages_run,
    stop_at_commit,
    collect_tuples,
    write_exports,
)
from tests.workbook_files import build_workbook

EXPORT_JOBS = [
    streams.stream_clean_calls,
    streams.stream_call_volume,
    streams.stream_deal_state,
    streams.stream_romi_by_source,
    streams.stream_sla_breaches,
]


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "in")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("job", EXPORT_JOBS)
def test_output_matches_reference_sql_after_each_batch_and_restart(
    spark, inbox, output, job
):
    exports = make_edge_case_exports()
    for batch_index, failure_point in enumerate(["after", "before", None]):
        for entity in ENTITIES:
            add_export_file(
                inbox,
                entity,
                exports[entity.slug][batch_index::3],
                name=str(batch_index),
            )
        if failure_point:
            with stop_at_commit(failure_point):
                job(spark, inbox, output)
        _, expected = run_sql(load_definition(job.__name__), inbox)
        assert_same_rows(collect_tuples(job(spark, inbox, output)), expected)


@pytest.mark.parametrize("job", EXPORT_JOBS)
def test_streams_accept_sheet_headers_and_include_unknown_columns_in_dedup(
    spark, tmp_path, inbox, job
):
    # Each row appears twice, differing only in a column unknown to the stream but known to the SQL.
    marker_cols = {CALLS: "call_owner_name", DEALS: "notes", SPEND: "ad_name"}
    exports = {
        entity.slug: [
            row | {marker_col: marker}
            for marker in "xy"
            for row in WORKED_EXAMPLE[entity.slug]
        ]
        for entity, marker_col in marker_cols.items()
    }
    for entity, marker_col in marker_cols.items():
        headers = {field.name: f" {field.header}" for field in entity.fields} | {
            marker_col: "Branch"
        }
        arrow_table = make_raw_arrow(entity, exports[entity.slug]).rename_columns(
            headers
        )
        add_file(inbox, entity.table, arrow_table, "part")
    _, expected = run_sql(
        load_definition(job.__name__), write_exports(tmp_path / "plain", **exports)
    )
    assert_same_rows(
        collect_tuples(job(spark, inbox).drop("call_owner_name")), expected
    )


@pytest.mark.parametrize("job", EXPORT_JOBS)
def test_missing_required_column_raises_before_stream_starts(spark, inbox, output, job):
    for entity, column in {
        CALLS: "call_type",
        DEALS: "stage",
        SPEND: "campaign",
    }.items():
        add_file(
            inbox,
            entity.table,
            make_raw_arrow(entity, [{}]).drop_columns(column),
            "part",
        )
    with pytest.raises(MissingColumnsError):
        job(spark, inbox, output)
    assert not Path(output).exists()


def test_running_query_deduplicates_across_batches(spark, inbox, output):
    call = {"call_start_time": "1.1.2024 9:59", "duration_seconds": "100"}
    add_export_file(inbox, CALLS, [call, call], name="first")
    add_export_file(inbox, CALLS, [call | {"id": "again"}], name="second")
    stream = export_stream(spark, inbox, CALLS, files_per_batch=1)
    query = calls.start_call_volume(stream, output, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert "rocksdb" in str(query.recentProgress[0].stateOperators[0].customMetrics)
    finally:
        query.stop()
    expected_row = (datetime(2024, 1, 1, 9), "Unknown", 1, 0, 100, 100)
    assert collect_tuples(calls.read_call_volume(spark, output)) == [expected_row]


def test_first_call_batch_is_read_once_and_shuffled_once(spark, inbox, output):
    add_export_file(
        inbox, CALLS, [{"duration_seconds": str(n % 40)} for n in range(100)]
    )
    with stages_run(spark) as stages:
        calls_df = streams.stream_clean_calls(spark, inbox, output)
    assert sum(stage.inputRecords() for stage in stages) == 100
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) == calls_df.count() == 40
    )


def test_later_calls_deduplicate_against_first_batch_including_blank_rows(
    spark, inbox, output
):
    def run_and_collect():
        return sorted(
            collect_tuples(
                streams.stream_clean_calls(spark, inbox, output), "row_pos", "id"
            )
        )

    # Calls with a null timestamp share a day partition with calls on 1970-01-01.
    blank = {}
    at_epoch = {"call_start_time": "1.1.1970"}
    with_owner = {"call_owner_name": "Ann"}
    first_batch = [
        (10, None, blank),
        (11, "a", blank),
        (12, "a", at_epoch),
        (13, "a", with_owner),
    ]
    add_export_file(
        inbox,
        CALLS,
        [call | {"row_pos": pos, "id": id} for pos, id, call in first_batch] * 2,
    )
    assert run_and_collect() == [(10, None), (12, "a"), (13, "a")]

    second_batch = [(1, "b", blank), (2, None, at_epoch), (20, "c", with_owner)]
    add_export_file(
        inbox,
        CALLS,
        [call | {"row_pos": pos, "id": id} for pos, id, call in second_batch],
        "later",
    )
    assert run_and_collect() == [(1, "b"), (2, None), (13, "a")]


def test_sla_breach_is_retracted_only_by_call_within_one_hour(spark, inbox, output):
    call_times = {
        "early": "9:29:59",
        "at once": "9:30",
        "at the deadline": "10:30",
        "late": "10:30:01",
    }
    leads = [
        {"id": "d", "contact_id": name, "created_time": "1.1.2024 9:30"}
        for name in call_times
    ]

    def run_and_collect():
        breaches_df = streams.stream_sla_breaches(spark, inbox, output)
        return {row.contact_id for row in breaches_df.collect()}

    add_export_file(inbox, DEALS, leads)
    add_export_file(inbox, CALLS, [])
    assert run_and_collect() == set(call_times)
    call_rows = [
        {"contact_id": name, "call_start_time": f"1.1.2024 {time}"}
        for name, time in call_times.items()
    ]
    add_export_file(inbox, CALLS, call_rows, name="late")
    assert run_and_collect() == {"early", "late"}
    add_export_file(inbox, DEALS, leads, name="again")
    assert run_and_collect() == {"early", "late"}


def test_first_sla_batch_reads_each_deal_and_call_once(spark, inbox, output):
    leads = [
        {"id": "d", "contact_id": str(n), "created_time": "1.1.2024 9:30"}
        for n in range(30)
    ]
    call_rows = [
        {"contact_id": str(n), "call_start_time": "1.1.2024 10:00"}
        for n in range(20, 70)
    ]
    write_exports(inbox, deals=leads, calls=call_rows)
    with stages_run(spark) as stages:
        breaches_df = streams.stream_sla_breaches(spark, inbox, output)
    assert sum(stage.inputRecords() for stage in stages) == len(leads) + len(call_rows)
    assert breaches_df.count() == 20


def test_late_arriving_leads_match_stored_calls_despite_duplicate_and_incomplete_rows(
    spark, inbox, output
):
    def run_and_collect():
        return sorted(
            collect_tuples(
                streams.stream_sla_breaches(spark, inbox, output), "id", "contact_id"
            )
        )

    call_times = {
        "same hour": ["9:00", "9:45"],
        "next hour": ["10:15", "10:59"],
        "both hours": ["9:45", "10:15"],
        "around": ["9:29", "10:31"],
        "undated": ["never"],
        None: ["9:45"],
    }
    initial_calls = [
        {"contact_id": name, "call_start_time": f"1.1.2024 {time}"}
        for name, times in call_times.items()
        for time in times
    ]
    write_exports(inbox, calls=initial_calls * 2)
    assert run_and_collect() == []

    leads = [
        {"id": "d", "contact_id": name, "created_time": "1.1.2024 9:30"}
        for name in call_times
    ]
    incomplete_leads = [
        lead | {column: None} for lead in leads for column in ("id", "created_time")
    ]
    add_export_file(inbox, DEALS, leads * 2 + incomplete_leads, name="leads")
    assert run_and_collect() == [("d", "around"), ("d", "undated")]

    times = ["1.1.2024 9:31", "1.1.2024 10:29"]
    add_export_file(
        inbox,
        CALLS,
        [{"contact_id": "around", "call_start_time": time} for time in times],
        "late",
    )
    add_export_file(inbox, DEALS, leads, name="again")
    assert run_and_collect() == [("d", "undated")]


def test_each_distinct_workbook_is_ingested_once(spark, inbox, output):
    # Synthetic workbooks: one valid and one corrupted.
    valid = build_workbook(
        ["Date", "Source", "Campaign"], ["1.1.2024", "Ads"], ["2.1.2024", "Ads"]
    )
    corrupted = valid[:100]

    def upload(name, *files):
        rows = [
            {
                "file_id": id,
                "file_name": f"{id}.xlsx",
                "entity": entity,
                "content": content,
            }
            for id, entity, content in files
        ]
        add_file(inbox, "crm_workbooks", pa.Table.from_pylist(rows), name)

    upload("first", (7, "Spend", valid), (8, "Spend", valid), (9, "Spend", corrupted))
    with stop_at_commit("after"):
        streams.stream_workbook_ingest(spark, inbox, output)
    upload("second", (1, "Spend", valid), (2, "Calls", valid), (10, "Spend", corrupted))
    with stop_at_commit("before"):
        streams.stream_workbook_ingest(spark, inbox, output)

    assert sorted(
        collect_tuples(streams.stream_workbook_ingest(spark, inbox, output))
    ) == [
        (1, "Spend", 3, "ok", 2),
        (2, "Calls", 1, "missing_columns", 0),
        (9, "Spend", 2, "unreadable", 0),
    ]
    store_dir = f"{output}/workbook_ingest"
    landing_df = workbooks.read_landing(spark, store_dir)
    assert landing_df.count() == 2
    joined_df = landing_df.join(
        workbooks.read_files(spark, store_dir), ["digest", "entity"]
    )
    assert collect_tuples(joined_df, "file_id", "first_file_id") == [(7, 1)] * 2
    dates = [row.spend_date for row in entity_rows(landing_df, SPEND).collect()]
    assert sorted(dates) == ["1.1.2024", "2.1.2024"]
    quarantine_df = workbooks.read_quarantine(spark, store_dir)
    assert sorted(collect_tuples(quarantine_df, "file_id", "status")) == [
        (2, "missing_columns"),
        (9, "unreadable"),
    ]
