"""Map the headers of an export to the library's schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from leadledger.functions.quoting import make_unique_name, quote_identifier
from leadledger.functions.text import WHITE_SPACE
from leadledger.schema import Entity, MissingColumnsError

# Marks a column that was missing from the export, so its nulls or zeros are only placeholders.
_MISSING_METADATA_KEY = "lacking_in_export"


def conform_to_schema(
    raw: DataFrame, entity: Entity, position_cols: Sequence[str]
) -> DataFrame:
    """Select the position columns, then the entity's fields, then any unknown columns.

    Column names are trimmed, and the leftmost is kept when names are duplicated. Fields are matched
    by name or sheet header. A missing optional field becomes a null column flagged in its metadata;
    a missing required field raises ``MissingColumnsError``.
    """
    if raw.columns == [*position_cols, *entity.columns]:
        return raw
    indices = _resolve_column_indices(raw.columns, entity, position_cols)
    indexed = raw.toDF(*(f"_{index}" for index in range(len(raw.columns))))
    conformed = indexed.selectExpr(
        *(
            f"{'CAST(NULL AS string)' if index is None else f'_{index}'} AS {quote_identifier(name)}"
            for name, index in indices.items()
        )
    )
    return mark_missing_columns(
        conformed, (name for name, index in indices.items() if index is None)
    )


def mark_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Flag columns as missing from the export in their metadata, so reports can detect them."""
    for name in names:
        df = df.withMetadata(name, {_MISSING_METADATA_KEY: True})
    return df


def get_missing_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if field.metadata.get(_MISSING_METADATA_KEY)
    ]


def _resolve_column_indices(
    headers: Sequence[str], entity: Entity, position_cols: Sequence[str]
) -> dict[str, int | None]:
    unmatched: dict[str, int] = {}
    for index, header in enumerate(headers):
        unmatched.setdefault(header.strip(WHITE_SPACE), index)

    indices = {name: unmatched.pop(name, None) for name in position_cols}
    missing_columns = [name for name, index in indices.items() if index is None]
    for field in entity.fields:
        matched_header = next(
            (name for name in (field.name, *field.headers) if name in unmatched), None
        )
        indices[field.name] = unmatched.pop(matched_header, None)
        unmatched.pop(field.header, None)
        if matched_header is None and field.required:
            missing_columns.append(f"{field.name} ({field.header})")
    if missing_columns:
        raise MissingColumnsError({entity.name: missing_columns})

    for header, index in unmatched.items():
        indices[make_unique_name(header, indices)] = index
    return indices
