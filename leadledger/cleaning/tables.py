"""Clean one export: parse values, fill nulls, drop invalid deals and deduplicate.

Values are parsed and filled before rows are compared, so duplicates are detected even if they use
different timestamp formats, or one has a blank amount and the other a zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from leadledger.cleaning.layout import (
    conform_to_schema,
    get_missing_columns,
    mark_missing_columns,
)
from leadledger.operators.dedup import drop_duplicates
from leadledger.schema import DEALS, POSITION_COLUMN, Entity
from leadledger.sources.cell_types import parse_cells


def clean(
    raw: DataFrame,
    entity: Entity,
    position_cols: Sequence[str] | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Clean and deduplicate an export in a single shuffle. The operation is idempotent.

    Rows are duplicates if all their values match, including unknown columns but excluding the
    entity's ids. The first row by ``position_cols`` is kept, with its own ids. ``narrow`` returns
    the same rows but is cheaper when the caller reads only a few columns of a wide table.
    """
    position_cols = (
        position_columns(raw, entity) if position_cols is None else position_cols
    )
    conformed = conform_to_schema(raw, entity, position_cols)
    valid_rows = get_valid_rows(conformed, entity, position_cols)
    cleaned = drop_duplicates(valid_rows, entity.identifiers, position_cols, narrow)
    return mark_missing_columns(cleaned, get_missing_columns(conformed))


def get_valid_rows(
    raw: DataFrame, entity: Entity, position_cols: Sequence[str] | None = None
) -> DataFrame:
    """Parse rows and drop invalid deals without deduplicating. Supports streaming DataFrames."""
    parsed = parse_raw_rows(raw, entity, position_cols)
    return parsed.filter(has_valid_time_order()) if entity == DEALS else parsed


def parse_raw_rows(
    raw: DataFrame, entity: Entity, position_cols: Sequence[str] | None = None
) -> DataFrame:
    """Conform raw rows to the entity's schema, parse their values and fill nulls with defaults."""
    position_cols = (
        position_columns(raw, entity) if position_cols is None else position_cols
    )
    defaults = {
        field.name: field.fill for field in entity.fields if field.fill is not None
    }
    return parse_cells(conform_to_schema(raw, entity, position_cols), entity).fillna(
        defaults
    )


def has_valid_time_order() -> Column:
    """Check whether a deal is open or was closed no earlier than it was created."""
    return expr("closing_date IS NULL OR coalesce(created_time <= closing_date, false)")


def position_columns(raw: DataFrame, entity: Entity) -> list[str]:
    """Return ``["row_pos"]`` if the entity has ids or the export has that column, else ``[]``."""
    has_position = any(name.strip() == POSITION_COLUMN for name in raw.columns)
    return [POSITION_COLUMN] if entity.identifiers or has_position else []


def get_dedup_columns(df: DataFrame, entity: Entity) -> list[str]:
    """Return the columns that form the deduplication key for parsed rows."""
    return [
        name
        for name in df.columns
        if name not in (POSITION_COLUMN, *entity.identifiers)
    ]
