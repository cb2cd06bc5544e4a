"""Tests for exports that consist of multiple Parquet files with different schemas."""

import pyarrow as pa
import pytest

from leadledger.cli import main
from leadledger.plans import inputs, streams
from leadledger.schema import CALLS, DEALS, POSITION_COLUMN
from leadledger.sources.exports import MixedHeadersError, read_export
from leadledger.streaming.runner import export_stream
from tests.support import add_file, add_export_file, make_raw_arrow, collect_tuples

SAMPLE_CALL = {"call_start_time": "1.1.2024 9:30", "duration_seconds": "100"}


@pytest.fixture
def mixed_headers(tmp_path):
    headers = [POSITION_COLUMN, *(field.header for field in CALLS.fields)]
    add_export_file(tmp_path, CALLS, [SAMPLE_CALL], name="a")
    add_file(
        tmp_path,
        CALLS.table,
        make_raw_arrow(CALLS, [SAMPLE_CALL]).rename_columns(headers),
        "b",
    )
    return str(tmp_path)


@pytest.mark.parametrize("cleaned_calls", [inputs.calls, streams.stream_clean_calls])
def test_deduplication_uses_column_added_in_later_file(spark, tmp_path, cleaned_calls):
    later_table = make_raw_arrow(
        CALLS, [{**SAMPLE_CALL, POSITION_COLUMN: position} for position in (2, 3, 4)]
    )
    branches = pa.array(["North", "South", None])
    add_export_file(tmp_path, CALLS, [SAMPLE_CALL], name="a")
    add_file(tmp_path, CALLS.table, later_table.append_column("Branch", branches), "b")
    assert sorted(
        collect_tuples(cleaned_calls(spark, str(tmp_path)), POSITION_COLUMN)
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("read", [read_export, export_stream])
def test_mixed_headers_across_files_are_rejected(spark, mixed_headers, read):
    with pytest.raises(MixedHeadersError, match="Calls.*CONTACTID.*contact_id"):
        read(spark, mixed_headers, CALLS)


def test_cli_reports_mixed_headers(spark, mixed_headers, capsys):
    assert main(["query", "call_segments", mixed_headers]) == 1
    assert "CONTACTID" in capsys.readouterr().err


def test_single_file_allows_both_header_aliases(spark, tmp_path):
    deals_table = make_raw_arrow(DEALS, [{"deal_owner_name": "Owner"}])
    add_file(
        tmp_path,
        DEALS.table,
        deals_table.append_column("Created By", pa.array(["Creator"])),
        "a",
    )
    assert collect_tuples(inputs.deals(spark, str(tmp_path)), "deal_owner_name") == [
        ("Owner",)
    ]
