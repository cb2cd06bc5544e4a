"""Map cells to entity fields for records whose schema differs from file to file.

Workbooks and CSV files are both parsed into rows with two arrays: the file's trimmed ``headers``
and the record's ``cells``. Since every record carries its own headers, files with different
schemas are processed together, without a join and without collecting headers to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    get,
    lit,
    map_from_entries,
    regexp_substr,
    sort_array,
    struct,
    to_json,
    transform,
)

from leadledger.functions.quoting import sql_literal, sql_literal_list
from leadledger.schema import Entity, Field

OTHER_COLUMNS = "other_columns"

_NON_EMPTY_OBJECT_PATTERN = r"(?s)\{.+\}"


def field_cells(entity: Entity) -> list[Column]:
    """Return one column per field with the cell under its highest-priority header, or null.

    If a header is duplicated, its first occurrence is used.
    """
    return [
        expr(f"get(cells, {_header_position(field)} - 1) AS {field.name}")
        for field in entity.fields
    ]


def unknown_headers(entity: Entity) -> Column:
    """Return the file's distinct headers that do not map to any of the entity's fields."""
    return expr(
        f"array_distinct(filter(headers, header -> {_is_unknown_header('header', entity)}))"
    )


def has_field(field: Field) -> Column:
    """Return whether the file has any of the field's headers."""
    return expr(f"{_header_position(field)} IS NOT NULL")


def other_cells(entity: Entity) -> Column:
    """Return the non-null cells under unknown headers as a JSON object sorted by header, or null.

    The serialization is deterministic, so deduplication can compare it like any other column.
    """
    entries = transform(
        sort_array(unknown_headers(entity)),
        lambda header: struct(
            header.alias("header"), _cell_by_header(header).alias("cell")
        ),
    )
    non_null_cells = map_from_entries(
        F.filter(entries, lambda entry: entry["cell"].isNotNull())
    )
    return regexp_substr(to_json(non_null_cells), lit(_NON_EMPTY_OBJECT_PATTERN)).alias(
        OTHER_COLUMNS
    )


def missing_required_headers(entity: Entity) -> Column:
    """Return the required headers with no accepted variant in the file, sorted and `|`-joined."""
    required_fields = sorted(
        (field for field in entity.fields if field.required), key=lambda f: f.header
    )
    checks = ", ".join(
        f"if(arrays_overlap(headers, array({sql_literal_list(field.headers)})),"
        f" NULL, {sql_literal(field.header)})"
        for field in required_fields
    )
    return expr(f"concat_ws('|', {checks})")


def _is_unknown_header(header: str, entity: Entity) -> str:
    known_headers = [field.header for field in entity.fields]
    known_headers += [field.replaced_by for field in entity.fields if field.replaced_by]
    fallback_conditions = [
        f"({header} = {sql_literal(field.fallback)}"
        f" AND array_position(headers, {sql_literal(field.header)}) = 0)"
        for field in entity.fields
        if field.fallback
    ]
    is_known = " OR ".join(
        [f"{header} IN ({sql_literal_list(known_headers)})", *fallback_conditions]
    )
    return f"NOT ({is_known})"


def _cell_by_header(header: Column) -> Column:
    return get("cells", (array_position("headers", header) - 1).cast("int"))


def _header_position(field: Field) -> str:
    position_exprs = (
        f"nullif(array_position(headers, {sql_literal(name)}), 0)"
        for name in field.headers
    )
    return f"CAST(coalesce({', '.join(position_exprs)}) AS int)"
