"""Track the rows and ids that cleaning removes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, min_by, struct, when

from leadledger.cleaning.layout import conform_to_schema
from leadledger.cleaning.tables import (
    get_dedup_columns,
    has_valid_time_order,
    parse_raw_rows,
    get_valid_rows,
)
from leadledger.functions.quoting import quote_identifiers
from leadledger.functions.text import fingerprint
from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.joins import (
    build_key_prefilter,
    join_aggregates,
    with_group_aggregates,
)
from leadledger.operators.reshape import union_all
from leadledger.schema import CONTACTS, DEALS, POSITION_COLUMN, Entity


def assign_duplicate_groups(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return ``row_pos``, ``id`` and ``duplicate_group`` for each row that reaches deduplication.

    The group key is a fingerprint, which keeps long text fields out of downstream shuffles.
    """
    valid_rows = get_valid_rows(raw, entity)
    group_key = fingerprint(get_dedup_columns(valid_rows, entity))
    return valid_rows.select(POSITION_COLUMN, "id", group_key.alias("duplicate_group"))


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return rows that have duplicates, each with its group's ``kept_row_pos`` and ``kept_id``.

    Most rows have no duplicate, so the result is a small fraction of the table.
    """
    group_keys = [name for name in df.columns if name not in (POSITION_COLUMN, "id")]
    kept_row_aggs = {
        "kept_row_pos": F.min(POSITION_COLUMN),
        "kept_id": min_by("id", POSITION_COLUMN),
    }
    return with_group_aggregates(df, group_keys, kept_row_aggs, min_size=2).drop(
        "duplicate_group"
    )


def deal_rejects(raw_deals: DataFrame) -> DataFrame:
    """Return each deal row that cleaning rejects, with the reason and the row kept in its place.

    A duplicate is ``exact_duplicate`` if an earlier row in its group has the same id, and
    ``hidden_duplicate`` otherwise.
    """
    invalid_reason = expr(
        "if(created_time IS NULL, 'no_created_time', 'closed_before_created')"
    )
    parsed = parse_raw_rows(raw_deals, DEALS)
    validated = materialize_columns(
        parsed.select(
            POSITION_COLUMN,
            "id",
            fingerprint(get_dedup_columns(parsed, DEALS)).alias("duplicate_group"),
            when(~has_valid_time_order(), invalid_reason).alias("reason"),
        )
    )
    valid_rows = validated.filter("reason IS NULL").drop("reason")
    dropped = find_duplicate_rows(valid_rows).filter("row_pos > kept_row_pos")
    duplicates = with_group_aggregates(
        dropped, ["kept_row_pos", "id"], {"first": F.min(POSITION_COLUMN)}
    )
    duplicate_type = expr(
        "if(id <=> kept_id OR row_pos > first, 'exact_duplicate', 'hidden_duplicate')"
    )
    return union_all(
        [
            duplicates.select(
                POSITION_COLUMN,
                "id",
                duplicate_type.alias("reason"),
                "kept_row_pos",
                "kept_id",
            ),
            validated.filter("reason IS NOT NULL").drop("duplicate_group"),
        ]
    )


def with_raw_cells(rejects: DataFrame, raw: DataFrame, entity: Entity) -> DataFrame:
    """Attach each rejected row's original values as a ``raw`` struct.

    Raw rows are prefiltered before the join to avoid shuffling those that were not rejected.
    """
    rejects = materialize_columns(rejects)
    prefiltered = conform_to_schema(raw, entity, [POSITION_COLUMN]).transform(
        build_key_prefilter(rejects, [POSITION_COLUMN])
    )
    raw_struct = struct(
        *quote_identifiers(
            name for name in prefiltered.columns if name != POSITION_COLUMN
        )
    )
    return rejects.join(
        prefiltered.select(POSITION_COLUMN, raw_struct.alias("raw")), POSITION_COLUMN
    )


def merged_id_map(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Map each id dropped as a hidden duplicate to the id kept. The mapping is not transitive."""
    fingerprinted = union_all(
        assign_duplicate_groups(raw, entity).withColumn("table_name", lit(entity.name))
        for entity, raw in raw_tables.items()
    )
    return (
        find_duplicate_rows(fingerprinted)
        .filter("id IS NOT NULL AND NOT id <=> kept_id")
        .groupBy("table_name", col("id").alias("dropped_id"), "kept_id")
        .agg(count("*").alias("dropped_rows"))
    )


def orphan_references(
    raw_contacts: DataFrame, calls: DataFrame, deals: DataFrame
) -> DataFrame:
    """Find contact ids referenced by cleaned calls or deals but missing from cleaned contacts.

    The status is ``merged`` if deduplication dropped the id, in which case the replacement is the
    id kept for its earliest row. Otherwise the status is ``unknown``.
    """
    exported = parse_raw_rows(raw_contacts, CONTACTS).selectExpr("id", "1 AS rows")
    dropped = (
        find_duplicate_rows(assign_duplicate_groups(raw_contacts, CONTACTS))
        .filter("row_pos > kept_row_pos")
        .selectExpr("id", "-1 AS rows", POSITION_COLUMN, "kept_id")
    )
    known_ids = (
        union_all([exported, dropped])
        .groupBy(col("id").alias("contact_id"))
        .agg(
            expr("sum(rows) > 0 AS survives"),
            min_by("kept_id", POSITION_COLUMN).alias("replacement_id"),
        )
    )
    referenced_ids = join_aggregates(
        _count_contact_references(calls, "calls"),
        _count_contact_references(deals, "deals"),
        ["contact_id"],
    )
    status = when(isnull("survives"), "unknown").otherwise("merged")
    return (
        referenced_ids.join(known_ids, "contact_id", "left")
        .filter("survives IS NOT TRUE")
        .select(
            "contact_id", status.alias("status"), "replacement_id", "calls", "deals"
        )
    )


def _count_contact_references(df: DataFrame, alias: str) -> DataFrame:
    return (
        df.filter("contact_id IS NOT NULL")
        .groupBy("contact_id")
        .agg(count("*").alias(alias))
    )
