"""Assign row positions that do not collide with those of earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadledger.cleaning.layout import conform_to_schema
from leadledger.schema import POSITION_COLUMN, Entity
from leadledger.sources.exports import has_generated_positions
from leadledger.sources.table_store import TableStore

POSITIONS_TABLE = {"positions": ("delivery",)}


def assign_delivery_positions(
    raw: DataFrame, entity: Entity, name: str, store: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Return the delivery conformed to the entity schema, and its row for the ``positions`` table.

    An explicit ``row_pos`` is preserved. Generated positions restart at 1 on each read, so they
    are offset by the highest position delivered so far.
    """
    df = conform_to_schema(raw, entity, [POSITION_COLUMN])
    offset = 0
    if has_generated_positions(raw) and not store.is_new:
        offset = store.read("positions").agg(F.max("highest")).first()[0] or 0
    df = df.withColumn(POSITION_COLUMN, col(POSITION_COLUMN).cast("bigint") + offset)
    return df, df.agg(
        lit(name).alias("delivery"),
        lit(offset).cast("bigint").alias("offset"),
        F.max(POSITION_COLUMN).alias("highest"),
    )
