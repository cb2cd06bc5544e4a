"""Audit raw cells for values that cleaning would silently fill or coerce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from leadledger.cleaning.layout import conform_to_schema
from leadledger.functions import cells
from leadledger.functions.numbers import sum_or_zero
from leadledger.functions.quoting import sql_literal_list
from leadledger.functions.text import strip
from leadledger.operators.reshape import union_all
from leadledger.schema import DEALS, POSITION_COLUMN, Entity, Kind


def raw_field_audit(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the missing, unparseable, whitespace-padded and distinct values of each raw field.

    Cells are pre-aggregated by value, so each table is scanned once and each value is parsed once.
    """
    value_counts = union_all(
        _count_cell_values(raw, entity) for entity, raw in raw_tables.items()
    )
    is_unparseable = coalesce(
        *(
            when(col("kind") == kind.value, isnull(parse("cell")))
            for kind, parse in cells.CELL_PARSERS.items()
        )
    )
    cell, frequency = col("cell"), col("copies")
    return (
        value_counts.withColumn("cell", cells.text("cell"))
        .groupBy("table_name", "field")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(when(cell.isNull(), frequency)).alias("missing"),
            sum_or_zero(when(cell.isNotNull() & is_unparseable, frequency)).alias(
                "unreadable"
            ),
            sum_or_zero(when(strip(cell) != cell, frequency)).alias("padded"),
            count(cell).alias("distinct_values"),
        )
    )


def scrub_currency(raw_deals: DataFrame) -> DataFrame:
    """Return each non-missing amount cell with its value parsed after removing currency symbols.

    ``is_recovered`` flags amounts such as ``€ 12,5``, which regular cleaning turns into 0.
    Scrubbing also removes minus signs and parses ``1,000`` as 1, so the result is advisory and is
    not used in cleaning.
    """
    amount_columns = [field.name for field in DEALS.fields if field.kind is Kind.MONEY]
    raw_values = array(*(col(name).cast("string") for name in amount_columns))
    return (
        conform_to_schema(raw_deals, DEALS, [POSITION_COLUMN])
        .select(
            POSITION_COLUMN,
            inline(arrays_zip(lit(amount_columns), raw_values)).alias(
                "field", "raw_text"
            ),
        )
        .filter(isnotnull(cells.text("raw_text")))
        .withColumn("amount", cells.scrubbed_amount("raw_text"))
        .withColumn(
            "is_recovered", isnotnull("amount") & isnull(cells.number("raw_text"))
        )
    )


def _count_cell_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count occurrences of each value per field. Zero-count rows keep empty fields in the output."""
    string_casts = ", ".join(f"CAST({name} AS string)" for name in entity.columns)
    value_counts = (
        conform_to_schema(raw, entity, [])
        .selectExpr(f"posexplode(array({string_casts})) AS (place, cell)")
        .groupBy("place", "cell")
        .agg(count("*").alias("copies"))
    )
    zero_counts = raw.sparkSession.range(
        0, len(entity.fields), numPartitions=1
    ).selectExpr("CAST(id AS int) AS place", "0L AS copies")
    return union_all([value_counts, zero_counts]).select(
        lit(entity.name).alias("table_name"),
        expr(f"array({sql_literal_list(entity.columns)})[place] AS field"),
        expr(
            f"array({sql_literal_list(field.kind.value for field in entity.fields)})[place] AS kind"
        ),
        "cell",
        "copies",
    )
