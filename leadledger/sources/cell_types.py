"""Cast raw string columns to the types declared by an entity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from leadledger.functions import cells
from leadledger.functions.quoting import quote_identifiers
from leadledger.schema import Entity, Kind


def parse_cells(
    df: DataFrame,
    entity: Entity,
    parsers: Mapping[Kind, Callable[[str], Column]] = cells.CELL_PARSERS,
) -> DataFrame:
    """Parse each string column as its declared field type, or as text if it is undeclared.

    Non-string columns are unchanged unless their type differs from the declared one, in which case
    they are cast to string and parsed.
    """
    field_types = {field.name: field.kind for field in entity.fields}
    dtypes = dict(df.dtypes)
    mismatched_columns = [
        name
        for name in field_types
        if dtypes[name] not in ("string", field_types[name].sql_type)
    ]
    if mismatched_columns:
        df = df.withColumns(
            {name: col(name).cast("string") for name in mismatched_columns}
        )
    columns_to_parse = {
        name: field_types.get(name, Kind.TEXT)
        for name in dtypes
        if dtypes[name] == "string" or name in mismatched_columns
    }
    parsed_df = df.withColumns(
        {
            name: parsers[field_type](name)
            for name, field_type in columns_to_parse.items()
        }
    )
    return _evaluate_once(
        parsed_df,
        [
            name
            for name, field_type in columns_to_parse.items()
            if field_type is not Kind.TEXT
        ],
    )


def _evaluate_once(df: DataFrame, expensive_columns: Sequence[str]) -> DataFrame:
    # Predicate pushdown inlines a column's expression into every filter, which would reparse the
    # same cell for each one. A single-row generator acts as a pushdown barrier.
    if not expensive_columns:
        return df
    columns = df.columns
    other_columns = quote_identifiers(
        name for name in columns if name not in expensive_columns
    )
    return df.select(*other_columns, inline(array(struct(*expensive_columns)))).select(
        *quote_identifiers(columns)
    )
