"""Reference SQL implementations of the predefined queries, in DuckDB's dialect.

They share no code with the Spark jobs and favour clarity over scalability, so they serve as
readable specifications and as test oracles. A statement declares its dependencies in a comment,
e.g. ``-- uses: clean_deals, clean_spend``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^\s*-- uses: (.+)$", re.MULTILINE)


def list_definitions() -> list[str]:
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_definition(name: str) -> str:
    """Load the named statement with its dependencies inlined, ready to run on the raw tables."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_sql(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
