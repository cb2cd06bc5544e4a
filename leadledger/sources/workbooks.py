"""Load uploaded workbooks: decode them in parallel, then validate and reshape them in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_and,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leadledger.functions.cells import MISSING_TOKENS
from leadledger.functions.text import WHITE_SPACE
from leadledger.schema import ENTITIES, SHEET_POSITION_COLUMNS, Entity
from leadledger.sources import records, xlsx
from leadledger.sources.uploads import ensure_min_partitions

cloudpickle.register_pickle_by_value(xlsx)

STATUS_OK = "ok"

_SHEET_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("entity", pa.string()),
        ("sheet_row", pa.int32()),
        ("headers", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("records", pa.int64()),
        ("error", pa.string()),
    ]
)
_ROWS_PER_BATCH = 4_096


def decode(uploads_df: DataFrame) -> DataFrame:
    """Decode the first sheet of each upload into one row per non-empty sheet row.

    Row 1 is emitted for every file, with its ``headers`` and ``records`` count, or with an
    ``error`` if it is unreadable. Later rows have ``headers`` and ``cells``. Workbooks are not
    splittable, but the format caps their row count, so the work scales with the number of files.
    """
    return ensure_min_partitions(uploads_df).mapInArrow(
        _make_sheet_decoder(), from_arrow_schema(_SHEET_SCHEMA)
    )


def cell_values(sheets_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its sheet position and header."""
    return (
        sheets_df.selectExpr(
            "file_id", "sheet_row", "headers", "posexplode(cells) AS (place, value)"
        )
        .where("value IS NOT NULL")
        .selectExpr(
            *SHEET_POSITION_COLUMNS,
            "place + 1 AS column_no",
            "get(headers, place) AS header",
            "value",
        )
    )


def check_headers(sheets_df: DataFrame) -> DataFrame:
    """Return each file's validation status and any missing required headers.

    The status is ``ok``, ``unreadable`` or ``missing_columns``.
    """
    status = (
        when(isnotnull("error"), "unreadable")
        .when(col("absent") != "", "missing_columns")
        .otherwise(STATUS_OK)
    )
    return (
        sheets_df.where("sheet_row = 1")
        .withColumn("absent", when(isnull("error"), _missing_required_headers()))
        .select(
            "file_id",
            "file_name",
            "entity",
            status.alias("status"),
            "absent",
            array_size(array_compact("headers")).alias("header_count"),
            "records",
            "error",
        )
    )


def rejected_files(checks_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with the reason and their raw content."""
    rejected_df = checks_df.where(col("status") != STATUS_OK).drop(
        "header_count", "records"
    )
    return rejected_df.join(uploads_df.select("file_id", "content"), "file_id")


def usable_records(sheets_df: DataFrame) -> DataFrame:
    """Return the records of files that pass header validation, in each file's original layout."""
    is_valid_record = (col("sheet_row") > 1) & (_missing_required_headers() == "")
    return sheets_df.where(is_valid_record).select(
        *SHEET_POSITION_COLUMNS, "entity", "headers", "cells"
    )


def entity_rows(sheets_df: DataFrame, entity: Entity) -> DataFrame:
    """Map an entity's valid records to a fixed schema, with unknown columns in ``other_columns``."""
    return _filter_entity_records(sheets_df, entity).select(
        *SHEET_POSITION_COLUMNS,
        *records.field_cells(entity),
        records.other_cells(entity),
    )


def optional_fields(sheets_df: DataFrame) -> DataFrame:
    """Return one row per valid file and optional ``field`` of its entity.

    ``lacking`` is true if the field is missing from the file.
    """
    field_structs = (
        struct(
            lit(entity.name).alias("owner"),
            lit(field.name).alias("field"),
            (~records.has_field(field)).alias("lacking"),
        )
        for entity in ENTITIES
        for field in entity.fields
        if not field.required
    )
    return (
        sheets_df.where((col("sheet_row") == 1) & (_missing_required_headers() == ""))
        .select("file_id", "entity", "records", inline(array(*field_structs)))
        .where("owner = entity")
        .drop("owner")
    )


def fields_missing_from_all_files(sheets_df: DataFrame) -> dict[str, list[str]]:
    """Map entity names to the fields missing from all of that entity's valid files.

    Entities with no valid files or no such fields are omitted.
    """
    fields_df = (
        optional_fields(sheets_df).groupBy("entity", "field").agg(bool_and("lacking"))
    )
    missing_fields: dict[str, list[str]] = {}
    for entity, field, missing_from_all in fields_df.collect():
        if missing_from_all:
            missing_fields.setdefault(entity, []).append(field)
    return missing_fields


def _filter_entity_records(sheets_df: DataFrame, entity: Entity) -> DataFrame:
    return sheets_df.where((col("sheet_row") > 1) & _is_usable_for(entity))


def _is_usable_for(entity: Entity) -> Column:
    return (col("entity") == entity.name) & (
        records.missing_required_headers(entity) == ""
    )


def _missing_required_headers() -> Column:
    missing_by_entity = (
        when(col("entity") == entity.name, records.missing_required_headers(entity))
        for entity in ENTITIES
    )
    return coalesce(*missing_by_entity, lit(""))


def _make_sheet_decoder() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    # Nested functions are pickled by value, so executors do not need this package installed.
    missing_tokens = frozenset(MISSING_TOKENS)

    def iter_sheet_rows(content: bytes, **metadata: object) -> Iterator[dict]:
        try:
            sheet = xlsx.Workbook(content).first_sheet()
        except xlsx.CORRUPT_WORKBOOK_ERRORS as error:
            yield {
                **metadata,
                "sheet_row": 1,
                "error": f"{type(error).__name__}: {error}",
            }
            return
        headers = [(text or "").strip(WHITE_SPACE) or None for text in sheet.pop(1, [])]
        record_count = 0
        for row_number, raw_cells in sheet.items():
            cells = [None if text in missing_tokens else text for text in raw_cells]
            if any(cells):
                record_count += 1
                yield {
                    **metadata,
                    "sheet_row": row_number,
                    "headers": headers,
                    "cells": cells,
                }
        yield {**metadata, "sheet_row": 1, "headers": headers, "records": record_count}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uploads = (upload for batch in batches for upload in batch.to_pylist())
        rows = (row for upload in uploads for row in iter_sheet_rows(**upload))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _SHEET_SCHEMA)

    return decode_batches
