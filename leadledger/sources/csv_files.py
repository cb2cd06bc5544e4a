"""Read uploaded CSV files whose headers differ from file to file.

Spark's CSV reader requires one schema for all files. This module instead splits files into records
and fields with regular expressions in the JVM, and maps each record to its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from leadledger.functions import cells
from leadledger.functions.text import strip
from leadledger.schema import Entity, Kind
from leadledger.sources import records
from leadledger.sources.cell_types import parse_cells
from leadledger.sources.uploads import ensure_min_partitions

# Possessive quantifiers match a field of any length without backtracking. A quote opens a quoted
# field only at the start of the field, and a carriage return ends a record only as part of CRLF.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BOM_PATTERN = r"\A\x{FEFF}"
_RECORD_PATTERN = rf"(?!{_BOM_PATTERN}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def split_records(files_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``record_no``, ``headers`` and ``cells`` for each data record.

    Empty lines are skipped. Quoted fields may contain commas, line breaks and doubled quotes.
    """
    file_records_df = ensure_min_partitions(files_df).select(
        "file_id",
        regexp_extract_all("content", lit(_RECORD_PATTERN), 0).alias("records"),
    )
    headers = transform(_fields(get("records", 0)), lambda header: strip(header))
    return (
        file_records_df.withColumn("headers", headers)
        .selectExpr("file_id", "headers", "posexplode(records) AS (record_no, record)")
        .filter("record_no > 0")
        .select(
            "file_id",
            col("record_no").cast("bigint"),
            "headers",
            _fields(col("record")).alias("cells"),
        )
    )


def scan_files(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse all records into one typed DataFrame without filling nulls or dropping rows.

    Timestamps must be in year-first format.
    """
    raw_df = split_records(files_df).select(
        "file_id", "record_no", *records.field_cells(entity)
    )
    return parse_cells(raw_df, entity, cells.CELL_PARSERS | {Kind.TIME: cells.iso_time})


def _fields(record: Column) -> Column:
    fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA_PATTERN)
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
