"""Tests for workbook ingestion. All workbooks built here, including corrupt ones, are synthetic."""

import json
import os
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from leadledger.cleaning.enrichment import enrich
from leadledger.cleaning.layout import get_missing_columns
from leadledger.functions.cells import MISSING_TOKENS
from leadledger.jobs.workbooks import (
    clean_entity_workbooks,
    ingest_cells,
    land_entity,
    run_dashboard,
    run_workbook_cleaning,
)
from leadledger.plans import files, streams
from leadledger.plans.definitions import load_definition, inline_dependencies
from leadledger.plans.stored import stored_report_run
from leadledger.reports.profiling import field_completeness
from leadledger.reports.readiness import report_readiness
from leadledger.schema import DEALS, ENTITIES
from leadledger.sources import workbooks, xlsx
from leadledger.sources.csv_tables import read_cleaned_csv
from leadledger.sources.uploads import read_workbook_uploads
from tests.support import (
    assert_same_rows,
    collect_by_position,
    run_sql,
    collect_tuples,
    write_exports,
)
from tests.workbook_files import (
    parse_cells_with_regex,
    create_uploads_df,
    build_workbook,
    build_workbook_from_xml,
)

DEAL_HEADERS = [field.header for field in DEALS.fields if field.required]
SPEND_HEADERS = ["Date", "Source", "Campaign", "Spend"]


def build_deals_workbook(*records):
    headers = list(
        dict.fromkeys([*(name for record in records for name in record), *DEAL_HEADERS])
    )
    return build_workbook(
        headers, *([record.get(name) for name in headers] for record in records)
    )


def read_single_cell(cell_xml, **parts):
    content = build_workbook_from_xml(f'<row r="1">{cell_xml}</row>', **parts)
    return (xlsx.Workbook(content).first_sheet()[1] or [None])[0]


@pytest.mark.parametrize(
    ("cell_xml", "expected"),
    [
        ("<c><v>9000000000000000001</v></c>", "9000000000000000001"),
        ('<c s="3"><v>12.50</v></c>', "12.50"),
        ('<c s="4"><v>1E-3</v></c>', "1E-3"),
        ('<c s="1"><v>45351</v></c>', "2024-02-29 00:00:00"),
        ('<c s="2"><v>45351.9999999</v></c>', "2024-03-01 00:00:00"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="1"><v>1e30</v></c>', "1e30"),
        ('<c t="d"><v>2024-02-29T08:15:00.000Z</v></c>', "2024-02-29 08:15:00"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ("<c><f>1+1</f></c>", None),
        ('<c t="str"><f>A9</f><v> a &amp; b </v></c>', " a & b "),
        (
            '<c t="inlineStr" s="1"><is><t>a_x000D_\nb_x005F_x0041_</t></is></c>',
            "a\r\nb_x0041_",
        ),
    ],
)
def test_decodes_cell_types(cell_xml, expected):
    assert read_single_cell(cell_xml) == expected


def test_concatenates_rich_text_without_phonetic_hints():
    shared_xml = "<si><t/></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    assert (
        read_single_cell('<c t="s"><v>1</v></c>', shared_xml=shared_xml) == "two runs"
    )


def test_supports_1904_date_system():
    cell = read_single_cell(
        '<c s="1"><v>1.5</v></c>', settings_xml='<workbookPr date1904="1"/>'
    )
    assert cell == "1904-01-02 12:00:00"


def test_ingest_preserves_cell_positions_and_records_unreadable_files(spark, tmp_path):
    sparse = build_workbook_from_xml(
        '<row><c t="str"><v> Id\t</v></c><c t="str"><v> </v></c><c t="str"><v>NA</v></c></row>'
        '<row r="5"><c r="A5" t="str"><v>n/a</v></c><c><v>2</v></c><c><v>3</v></c></row>'
        '<row><c r="A6"><v>4</v></c><c r="AB6"><v>5</v></c></row>'
        '<row><c r="A9"><v>6</v></c></row><row><c><v>7</v></c></row>'
    )
    malformed = build_workbook_from_xml(
        '<row r="2"><c><v>1</v></c></row><row r="3"><c><v>'
    )
    dangling_ref = build_workbook_from_xml('<row r="2"><c t="s"><v>7</v></c></row>')
    contents = [sparse, b"", b"<html></html>", sparse[:200], malformed, dangling_ref]
    cells_df = ingest_cells(
        create_uploads_df(spark, *(("Deals", data) for data in contents)), str(tmp_path)
    )
    assert sorted(collect_tuples(cells_df)) == [
        (1, 5, 2, None, "2"),
        (1, 5, 3, "NA", "3"),
        (1, 6, 1, "Id", "4"),
        (1, 6, 28, None, "5"),
        (1, 9, 1, "Id", "6"),
        (1, 10, 1, "Id", "7"),
    ]
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files").filter(
        "error <> ''"
    )
    assert sorted(row.file_id for row in unreadable_df.collect()) == [2, 3, 4, 5, 6]


def test_header_check(spark):
    aliased_headers = [
        name.replace("Created Time", "Created_Time") for name in DEAL_HEADERS
    ]
    invalid_headers = ["Created_Time", "modified time", None, "Id"]
    uploads_df = create_uploads_df(
        spark,
        ("Deals", build_workbook(aliased_headers)),
        ("Contacts", build_workbook(invalid_headers, ["NULL"], [None, "x"])),
        ("Spend", build_workbook()),
        ("Invoices", build_workbook(["Total"], ["1"])),
        ("Calls", b"not a workbook"),
    )
    checks_df = workbooks.check_headers(workbooks.decode(uploads_df))
    assert sorted(
        collect_tuples(
            checks_df, "file_id", "status", "absent", "header_count", "records"
        )
    ) == [
        (1, "ok", "", 8, 0),
        (2, "missing_columns", "Contact Owner Name|Created Time|Modified Time", 3, 1),
        (3, "missing_columns", "Campaign|Date|Source", 0, 0),
        (4, "ok", "", 1, 1),
        (5, "unreadable", None, None, None),
    ]


def test_header_precedence_is_resolved_per_file(spark, tmp_path):
    both_aliases = {"Created Time": "old", "Created_Time": None}
    both_aliases |= {"Created By": "Bob", "Deal Owner Name": None}
    single_alias = {"Zone": "z", " Id": "left", "Id": "right", "Created By": "Bob"}
    single_alias |= {"Area": "a", "Area ": "b"}
    uploads_df = create_uploads_df(
        spark,
        ("Deals", build_deals_workbook(both_aliases)),
        ("Deals", build_deals_workbook(single_alias, {"Created Time": "new"})),
        ("Deals", build_workbook(["Id"], ["rejected"])),
        ("Calls", build_deals_workbook({"Id": "other entity"})),
    )
    landed_df = land_entity(uploads_df, DEALS, str(tmp_path))
    columns = (
        "file_id",
        "sheet_row",
        "id",
        "created_time",
        "deal_owner_name",
        "other_columns",
    )
    assert sorted(collect_tuples(landed_df, *columns)) == [
        (1, 2, None, None, None, '{"Created By":"Bob"}'),
        (2, 2, "left", None, "Bob", '{"Area":"a","Zone":"z"}'),
        (2, 3, None, "new", None, None),
    ]


def test_extra_columns_are_preserved_without_changing_schema(spark, tmp_path):
    few_extras = {"stage": "a", "It's.Odd": "b", "Created By": "clerk"}
    many_extras = {f"Extra {i}": str(i) for i in range(150)}
    for extras in (few_extras, many_extras):
        content = build_deals_workbook(
            {**extras, "Deal Owner Name": "owner"}, {"Stage": "New"}
        )
        clean_entity_workbooks(
            create_uploads_df(spark, ("Deals", content)), DEALS, str(tmp_path)
        )
        cleaned_df = read_cleaned_csv(spark, f"{tmp_path}/deals", DEALS)
        assert cleaned_df.columns == [
            "file_id",
            "sheet_row",
            *DEALS.columns,
            "other_columns",
        ]
        assert (
            json.loads(cleaned_df.filter("sheet_row = 2").first().other_columns)
            == extras
        )
        completeness = collect_tuples(
            field_completeness(enrich(cleaned_df)), "field", "filled", "missing"
        )
        assert len(completeness) == len(DEALS.columns) + 1 + len(extras)
        assert {(name.replace("stage", "stage_"), 1, 1) for name in extras} <= set(
            completeness
        )


def test_column_is_missing_only_if_absent_from_all_valid_files(spark, tmp_path):
    contents = [
        build_deals_workbook({"Id": "1", "Source": "Ads"}),
        build_deals_workbook({"Id": "2"}),
        build_workbook(["Quality"]),
    ]
    uploads_df = create_uploads_df(spark, *(("Deals", content) for content in contents))
    clean_entity_workbooks(uploads_df, DEALS, str(tmp_path))
    missing_columns = get_missing_columns(
        read_cleaned_csv(spark, f"{tmp_path}/deals", DEALS)
    )
    assert "quality" in missing_columns and "source" not in missing_columns
    readiness_df = report_readiness(workbooks.decode(uploads_df)).filter("file_id = 2")
    effects = {
        row.dataset: (row.effect, row.lacked_by_all) for row in readiness_df.collect()
    }
    assert effects["romi_by_source"] == ("unavailable", False)
    assert effects["quality_distribution"] == ("unavailable", True)


def test_cleaning_unions_valid_files_and_quarantines_invalid_files(spark, tmp_path):
    deal = {"Created Time": "1.1.2024", "Stage": "New"}
    uploads_df = create_uploads_df(
        spark,
        (
            "Deals",
            build_deals_workbook(
                {"Id": "9", **deal, "Promo": "x"}, {"Id": "8", **deal}
            ),
        ),
        (
            "Deals",
            build_deals_workbook(
                {**deal, "Id": "1"}, {**deal, "Id": "2", "Closing Date": "1.1.2020"}
            ),
        ),
        ("Deals", build_workbook(DEAL_HEADERS[:-1], ["x"])),
        ("Spend", b"cut off"),
    )
    for _ in range(2):
        assert sorted(
            collect_tuples(run_workbook_cleaning(uploads_df, str(tmp_path)))
        ) == [
            ("Calls", 0, 0, 0, 0, 0),
            ("Contacts", 0, 0, 0, 0, 0),
            ("Deals", 2, 1, 4, 2, 2),
            ("Spend", 0, 1, 0, 0, 0),
        ]
    cleaned_df = read_cleaned_csv(spark, f"{tmp_path}/deals", DEALS)
    cleaned_rows = sorted(
        collect_tuples(cleaned_df, "file_id", "sheet_row", "id", "other_columns")
    )
    assert cleaned_rows == [(1, 2, "9", '{"Promo":"x"}'), (1, 3, "8", None)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert sorted(collect_tuples(quarantine_df, "file_id", "status", "absent")) == [
        (3, "missing_columns", "Lost Reason"),
        (4, "unreadable", None),
    ]
    assert quarantine_df.filter("file_id = 4").first().content == b"cut off"


def test_dashboard_preserves_long_id_precision_and_ignores_duplicate_uploads(
    spark, tmp_path
):
    deals = build_deals_workbook(
        {"Id": "9000000000000000001", "Initial Amount Paid": "300"},
        {"Id": "9000000000000000002", "Stage": "New"},
    )
    spend = build_workbook(SPEND_HEADERS, ["1.1.2024", "Ads", "c", "100"])
    uploads_df = create_uploads_df(spark, *[("Deals", deals), ("Spend", spend)] * 2)
    values = [
        value
        for _, _, value, _ in collect_by_position(
            run_dashboard(uploads_df, str(tmp_path))
        )
    ]
    assert values == [300, 100, 200, 2, 1, 50, 300, 100]


def test_directory_reader_assigns_file_ids_by_modification_time(spark, tmp_path):
    entity_by_path = {
        "south/spend (May).xlsx": "Spend",
        "north/Deals.xlsx": "Deals",
        "deals/Minutes.xlsx": "Unknown",
    }
    for mtime, name in enumerate([*entity_by_path, "north/notes.txt"], start=1):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(build_workbook([name]))
        os.utime(path, (mtime, mtime))
    uploads_df = read_workbook_uploads(spark, str(tmp_path))
    assert sorted(collect_tuples(uploads_df, "file_id", "entity", "content")) == [
        (file_id, entity, build_workbook([name]))
        for file_id, (name, entity) in enumerate(entity_by_path.items(), start=1)
    ]


@pytest.fixture(scope="module")
def given_files(medium_dir):
    """Parse the sample workbooks as a reference, independently of Spark and the library's decoder."""
    entities_by_name = {entity.name: entity for entity in ENTITIES}
    parsed_files = []
    for upload in pq.read_table(f"{medium_dir}/crm_workbooks.parquet").to_pylist():
        cells = parse_cells_with_regex(upload["content"])
        file = SimpleNamespace(
            id=upload["file_id"], entity=entities_by_name[upload["entity"]]
        )
        file.content, file.headers, file.rows = upload["content"], {}, defaultdict(dict)
        for (row, column), text in sorted((cells or {}).items()):
            if row == 1 and text.strip():
                file.headers[column] = text.strip()
            elif row > 1 and text not in MISSING_TOKENS:
                file.rows[row][column] = text
        required_fields = [field for field in file.entity.fields if field.required]
        present_headers = set(file.headers.values())
        file.absent = sorted(
            f.header for f in required_fields if present_headers.isdisjoint(f.headers)
        )
        file.status = (
            "unreadable"
            if cells is None
            else "missing_columns" if file.absent else "ok"
        )
        parsed_files.append(file)
    return sorted(parsed_files, key=lambda file: file.id)


def collect_usable_records(given_files, entity):
    """Yield ``(file id, sheet row, cells by field, non-empty extra cells)`` per row of valid files."""
    for file in given_files:
        if file.entity == entity and file.status == "ok":
            for sheet_row, row in file.rows.items():
                cells = {
                    name: row.get(column)
                    for column, name in reversed(file.headers.items())
                }
                record = {}
                for field in entity.fields:
                    matched_header = next(
                        (name for name in field.headers if name in cells), None
                    )
                    record[field.name] = cells.pop(matched_header, None)
                    cells.pop(field.header, None)
                yield file.id, sheet_row, record, {
                    name: cell for name, cell in cells.items() if cell
                }


def test_ingested_cells_match_reference(spark, medium_dir, given_files):
    expected = [
        (file.id, sheet_row, column, file.headers.get(column), text)
        for file in given_files
        for sheet_row, row in file.rows.items()
        for column, text in row.items()
    ]
    assert_same_rows(collect_tuples(files.xlsx_ingest(spark, medium_dir)), expected)


def test_header_check_matches_reference(spark, medium_dir, given_files):
    expected = [
        (
            (file.id, file.status, None, None, None)
            if file.status == "unreadable"
            else (
                file.id,
                file.status,
                "|".join(file.absent),
                len(file.headers),
                len(file.rows),
            )
        )
        for file in given_files
    ]
    assert_same_rows(
        collect_tuples(files.workbook_header_check(spark, medium_dir)), expected
    )


def test_loaded_deals_match_reference(spark, medium_dir, given_files):
    records = collect_usable_records(given_files, DEALS)
    expected = [
        (file_id, sheet_row, *record.values())
        for file_id, sheet_row, record, _ in records
    ]
    assert_same_rows(
        collect_tuples(files.workbook_deals_load(spark, medium_dir)), expected
    )


def test_streaming_ingest_deduplicates_uploads(spark, medium_dir, given_files):
    files_by_key = defaultdict(list)
    for file in given_files:
        files_by_key[file.entity.name, file.content].append(file)
    expected = [
        (
            first.id,
            entity,
            1 + len(duplicates),
            first.status,
            len(first.rows) * (first.status == "ok"),
        )
        for (entity, _), (first, *duplicates) in files_by_key.items()
    ]
    assert_same_rows(
        collect_tuples(streams.stream_workbook_ingest(spark, medium_dir)), expected
    )


def test_workbook_pipelines_match_reference_sql_on_combined_records(
    spark, medium_dir, given_files, tmp_path
):
    # The SQL supports only the standard columns, so serialize extra cells into a free-text column.
    payload_columns = {
        "calls": "call_owner_name",
        "contacts": "contact_owner_name",
        "deals": "notes",
        "spend": "ad_name",
    }
    records_by_entity = {}
    for entity in ENTITIES:
        payload_column = payload_columns[entity.slug]
        records_by_entity[entity.slug] = [
            record
            | (
                {
                    payload_column: json.dumps(
                        [record[payload_column], extras], sort_keys=True
                    )
                }
                if extras
                else {}
            )
            for _, _, record, extras in collect_usable_records(given_files, entity)
        ]
    exports_dir = write_exports(tmp_path, **records_by_entity)

    file_counts = Counter(
        (file.entity.name, file.status == "ok") for file in given_files
    )
    row_counts_sql = "-- uses: cleaning_report\nSELECT * EXCLUDE (position, drop_pct) FROM cleaning_report"
    _, row_counts = run_sql(inline_dependencies(row_counts_sql), exports_dir)
    expected = [
        (name, file_counts[name, True], file_counts[name, False], *counts)
        for name, *counts in row_counts
    ]
    assert_same_rows(
        collect_tuples(files.workbook_cleaning_run(spark, medium_dir)), expected
    )

    _, kpi_rows = run_sql(load_definition("kpi_dashboard"), exports_dir)
    expected = [(position, code, value) for position, _, code, value, _ in kpi_rows]
    assert_same_rows(
        collect_tuples(files.workbooks_to_dashboard(spark, medium_dir)), expected
    )

    row_keys = [record[:2] for record in collect_usable_records(given_files, DEALS)]
    _, deals = run_sql(load_definition("clean_deals"), exports_dir)
    expected = [(*row_keys[position - 1], *values) for position, *values, _ in deals]
    cleaned_deals_df = files.workbook_single_cleaner(spark, medium_dir)
    assert_same_rows(collect_tuples(cleaned_deals_df.drop("notes")), expected)

    romi_and_sla_sql = """
        -- uses: romi_by_source, first_response_time, clean_deals
        FROM romi_by_source AS report, LATERAL (
            SELECT count(*), count(within_sla), count(*) FILTER (within_sla)
            FROM first_response_time JOIN clean_deals AS deal USING (row_pos)
            WHERE deal.source = coalesce(report.source, deal.source)
        )
    """
    _, expected = run_sql(inline_dependencies(romi_and_sla_sql), exports_dir)
    assert_same_rows(collect_tuples(stored_report_run(spark, medium_dir)), expected)


def test_report_readiness_reflects_per_file_headers(spark, medium_dir, given_files):
    marketing_reports = "romi_by_source top_romi_sources cac_by_source"
    effects = [
        ("source", "unavailable", f"{marketing_reports} source_total_vs_paid"),
        ("language_level", "unavailable", "level_value_score level_conversion"),
        ("quality", "unavailable", "conversion_by_quality quality_distribution"),
        ("course_duration", "unavailable", "conversion_by_course_duration"),
        ("months_of_study", "unavailable", "conversion_by_months_of_study"),
        ("deal_owner_name", "unavailable", "top_manager_conversion"),
        ("deal_owner_name", "zero", "manager_scorecard"),
        *(
            (name, "left_out", "numeric_stats")
            for name in ("impressions", "clicks", "spend")
        ),
        ("spend", "zero", f"{marketing_reports} kpi_dashboard product_unit_economics"),
    ]
    expected = []
    for entity in ENTITIES:
        valid_files = [
            file for file in given_files if (file.entity, file.status) == (entity, "ok")
        ]
        for field in (field for field in entity.fields if not field.required):
            has_field = [
                not set(file.headers.values()).isdisjoint(field.headers)
                for file in valid_files
            ]
            expected += [
                (file.id, entity.name, name, dataset, "ready" if is_ready else effect)
                + (len(file.rows), not any(has_field))
                for name, effect, datasets in effects
                if name == field.name
                for dataset in datasets.split()
                for file, is_ready in zip(valid_files, has_field, strict=True)
            ]
    assert_same_rows(
        collect_tuples(files.report_readiness(spark, medium_dir)), expected
    )
