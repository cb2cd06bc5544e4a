"""Quote and escape arbitrary text as Spark SQL identifiers and string literals."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def make_unique_name(header: str, existing_names: Iterable[str]) -> str:
    """Append underscores until the header is non-empty and unique, ignoring case as Spark does."""
    lowercase_names = {name.lower() for name in existing_names}
    while not header or header.lower() in lowercase_names:
        header += "_"
    return header


def sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals."""
    return ", ".join(sql_literal(value) for value in values)
