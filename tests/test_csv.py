"""Tests for CSV reading and writing. The malformed inputs are synthetic."""

import csv
import io
from datetime import datetime
from decimal import Decimal
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.cleaning.tables import clean
from leadledger.functions.cells import MISSING_TOKENS
from leadledger.plans.files import csv_scan
from leadledger.schema import CONTACTS, DEALS, SPEND, Kind
from leadledger.sources.csv_files import scan_files, split_records
from leadledger.sources.csv_tables import read_cleaned_csv, read_csv, write_csv
from leadledger.sources.exports import MULTI_LINE_SETTING, read_export
from leadledger.sources.uploads import CSV_FILE_SCHEMA
from tests import support
from tests.support import assert_same_rows, make_cleaned_df, table, collect_tuples

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SPECIAL_CHARACTERS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "я",
    "😀",
    "0",
    "\0",
    BYTE_ORDER_MARK,
]


def make_csv_files(spark, *contents):
    rows = [
        (file_id, f"{file_id}.csv", text)
        for file_id, text in enumerate(contents, start=1)
    ]
    return table(spark, CSV_FILE_SCHEMA, rows)


def reference_records(content):
    lines = io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline="")
    return [record for record in csv.reader(lines) if record]


def test_special_characters_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=size)
    ]
    texts += [
        "".join(chars) for size in (4, 5, 6) for chars in product('",\na', repeat=size)
    ]
    rows = [
        (text, n, text)
        for n, text in enumerate([*texts, '"long",\r\n' * 5000, "007", None])
    ]
    df = table(spark, "first string, n int, last string", rows)
    assert write_csv(df, str(tmp_path)) == len(rows)
    assert_same_rows(collect_tuples(read_csv(spark, str(tmp_path), df.schema)), rows)

    stdlib_rows = []
    for path in tmp_path.glob("*.csv"):
        header, *records = reference_records(path.read_bytes().decode())
        assert header == df.columns
        stdlib_rows += [
            (first or None, int(n), last or None) for first, n, last in records
        ]
    assert_same_rows(stdlib_rows, rows)


def test_write_csv_formats_values_and_overwrites_output(spark, tmp_path):
    write_csv(spark.range(50).repartition(5), str(tmp_path))
    record = {"spend_date": "31.3.2024 2:05", "source": 'a "b"', "spend": "12e6"}
    write_csv(make_cleaned_df(spark, SPEND, [record]), str(tmp_path))
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == [
        "spend_date,source,campaign,impressions,clicks,spend,ad_name\n"
        '2024-03-31 02:05:00,"a ""b""",Unknown,0,0,12000000.00,\n'
    ]


def test_empty_table_preserves_schema(spark, tmp_path):
    empty_df = make_cleaned_df(spark, DEALS, [])
    assert write_csv(empty_df, str(tmp_path)) == 0
    assert read_cleaned_csv(spark, str(tmp_path), DEALS).dtypes == empty_df.dtypes


def test_read_cleaned_csv_raises_on_malformed_data(spark, tmp_path):
    (tmp_path / "part.csv").write_text("source,spend\nAds,twelve\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_cleaned_csv(spark, str(tmp_path), SPEND).collect()


def test_csv_export_is_cleaned_in_file_order(spark, tmp_path, either_size):
    export_dir = tmp_path / "crm_contacts.csv"
    export_dir.mkdir()
    header = " Id ,Contact Owner Name,Created Time,Modified Time,Tel. No\n"
    (export_dir / "a.csv").write_text(
        header + '9,Ann,1.1.2024,,\n8,"Bo\nb",,,\n7,Ann,01.01.2024,,\n'
    )
    (export_dir / "b.csv").write_text(header + '1,"Bo\nb",,,\n' * 50 + "007,Cy,,,\n")
    contacts_df = clean(read_export(spark, str(tmp_path), CONTACTS), CONTACTS)
    assert sorted(collect_tuples(contacts_df, "row_pos", "id")) == [
        (1, "9"),
        (2, "8"),
        (54, "007"),
    ]


def test_non_multiline_export_preserves_order_across_partitions(spark, tmp_path):
    records = "".join(f"{number},Ann,,\n" for number in range(1, 2_001))
    header = "Id,Contact Owner Name,Created Time,Modified Time\n"
    (tmp_path / "crm_contacts.csv").write_text(header + records)
    split_conf = {
        MULTI_LINE_SETTING: "false",
        "spark.sql.files.maxPartitionBytes": "4k",
    }
    with support.settings(spark, split_conf):
        assert (
            read_csv(spark, str(tmp_path), multi_line=False).rdd.getNumPartitions() > 3
        )
        rows = collect_tuples(
            read_export(spark, str(tmp_path), CONTACTS), "row_pos", "id"
        )
    assert sorted(rows) == [(number, str(number)) for number in range(1, 2_001)]


def test_scan_files_resolves_headers_per_file(spark):
    files_df = make_csv_files(
        spark,
        f'{BYTE_ORDER_MARK}" Id ",Notes,Id,Extra\r\n\r\n007,"a,""b""\r\n\\",x,y,z\r\nNone\r\n,\r\n',
        "\nInitial Amount Paid,Created By,Created Time,Closing Date\n"
        "1.005, Ann ,2024-01-02,2.1.2024",
        "Id\n",
        "",
    )
    columns = (
        "id notes deal_owner_name initial_amount_paid created_time closing_date".split()
    )
    assert sorted(
        collect_tuples(scan_files(files_df, DEALS), "file_id", "record_no", *columns)
    ) == [
        (1, 1, "007", 'a,"b"\r\n\\', None, None, None, None),
        (1, 2, *[None] * 6),
        (1, 3, *[None] * 6),
        (2, 1, None, None, " Ann ", Decimal("1.01"), datetime(2024, 1, 2), None),
    ]


def test_stray_quotes_and_carriage_returns_are_parsed_as_literals(spark):
    records_df = split_records(make_csv_files(spark, 'a,b\n5" disk,x\ry\n \n""\nend"'))
    assert sorted(collect_tuples(records_df, "record_no", "cells")) == [
        (1, ['5" disk', "x\ry"]),
        (2, [" "]),
        (3, [""]),
        (4, ['end"']),
    ]


def test_long_field_is_not_truncated(spark):
    notes = 'say "x",\n' * 100_000
    content = 'Notes,Id\n"' + notes.replace('"', '""') + '",1\n'
    assert collect_tuples(
        scan_files(make_csv_files(spark, content), DEALS), "notes", "id"
    ) == [(notes, "1")]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(SPECIAL_CHARACTERS, max_size=5), min_size=1, max_size=4),
        min_size=20,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_records_parses_stdlib_writer_output(spark, records, quoting):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=quoting).writerows([["header"], *records])
    actual = collect_tuples(
        split_records(make_csv_files(spark, buffer.getvalue())), "record_no", "cells"
    )
    assert sorted(actual) == list(enumerate(records, start=1))


def test_csv_scan_reads_standalone_files(spark, tmp_path):
    (tmp_path / "reseller").mkdir()
    (tmp_path / "reseller" / "deals.csv").write_text(
        "Id,City\n1,Мир\n", encoding="utf-8-sig"
    )
    assert collect_tuples(csv_scan(spark, str(tmp_path)), "file_id", "id", "city") == [
        (1, "1", "Мир")
    ]


def test_csv_scan_matches_stdlib_reader_on_sample_data(spark, medium_dir):
    text_fields = [field for field in DEALS.fields if field.kind is Kind.TEXT]
    expected = []
    for file in pq.read_table(f"{medium_dir}/deal_csv_files.parquet").to_pylist():
        headers, *records = reference_records(file["content"]) or [[]]
        headers = [header.strip() for header in headers]
        indices = [
            next((headers.index(h) for h in f.headers if h in headers), None)
            for f in text_fields
        ]
        for record_no, record in enumerate(records, start=1):
            cells = {
                index: cell
                for index, cell in enumerate(record)
                if cell not in MISSING_TOKENS
            }
            expected.append(
                (file["file_id"], record_no, *(cells.get(index) for index in indices))
            )
    scanned_df = csv_scan(spark, medium_dir)
    assert_same_rows(
        collect_tuples(
            scanned_df, "file_id", "record_no", *(f.name for f in text_fields)
        ),
        expected,
    )
