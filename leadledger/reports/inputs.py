"""Let a report declare the columns it reads, so that a gap is named before any job starts."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from leadledger.cleaning.enrichment import DERIVED_FROM
from leadledger.cleaning.layout import get_missing_columns
from leadledger.schema import ENTITIES, Entity, MissingColumnsError

Report = Callable[..., DataFrame]

# What becomes of a report if the export lacks a column that it reads.
EFFECT_UNAVAILABLE = "unavailable"
EFFECT_ZERO = "zero"
EFFECT_LEFT_OUT = "left_out"


def requires_columns(
    if_lacking: Mapping[str, str] | None = None, **needs: Sequence[str]
) -> Callable[[Report], Report]:
    """Name the columns needed of each table argument. They are kept as the report's ``needs``.

    A report is unavailable if the export lacked one of its dimensions, and counts a lacking
    measure as zero. ``if_lacking`` states other effects by column.
    """

    def decorate(report: Report) -> Report:
        @functools.wraps(report)
        def checked(*args: object, **kwargs: object) -> DataFrame:
            tables = inspect.signature(report).bind(*args, **kwargs).arguments
            if absent := find_missing_columns(checked, tables):
                raise MissingColumnsError({report.__name__: absent})
            return report(*args, **kwargs)

        checked.needs, checked.if_lacking = needs, if_lacking or {}
        return checked

    return decorate


def find_missing_columns(report: Report, tables: Mapping[str, DataFrame]) -> list[str]:
    """What keeps a report from running, as ``table.column``; for a derived column, its source."""
    absent = {
        f"{entity.slug}.{name}"
        for entity, name, effect in missing_field_effects(report)
        if effect == EFFECT_UNAVAILABLE
        and name in get_missing_columns(tables[entity.slug])
    }
    for table, names in report.needs.items():
        present = set(tables[table].columns)
        for name in set(names) - present:
            causes = set(DERIVED_FROM.get(name, ())) - present or {name}
            absent.update(f"{table}.{cause}" for cause in causes)
    return sorted(absent)


def missing_field_effects(report: Report) -> Iterator[tuple[Entity, str, str]]:
    """Each optional dimension or measure behind a report, and what happens if it is lacking."""
    for entity in ENTITIES:
        needed = report.needs.get(entity.slug, ())
        sources = {
            source for name in needed for source in DERIVED_FROM.get(name, (name,))
        }
        for field in entity.fields:
            if field.name in sources - set(entity.identifiers) and not field.required:
                usual = EFFECT_ZERO if field.fill == 0 else EFFECT_UNAVAILABLE
                yield entity, field.name, report.if_lacking.get(field.name, usual)
