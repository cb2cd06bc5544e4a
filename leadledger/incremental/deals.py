"""Merge deliveries of raw deals into a stored cleaned table without reprocessing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from leadledger.cleaning.tables import get_dedup_columns, get_valid_rows
from leadledger.functions.text import fingerprint
from leadledger.incremental.positions import POSITIONS_TABLE, assign_delivery_positions
from leadledger.operators.checkpoints import materialize
from leadledger.operators.dedup import keep_first
from leadledger.schema import DEALS, POSITION_COLUMN
from leadledger.sources.table_store import TableStore

# Duplicates share a creation time, so a delivery can only match deals created in the same months.
_DEDUP_KEYS = ("_created_month", "_duplicate_group")
_TABLE_KEYS = {"deals": _DEDUP_KEYS, "seen_rows": (POSITION_COLUMN,), **POSITIONS_TABLE}


def merge_deal_delivery(raw: DataFrame, name: str, store_dir: str) -> bool:
    """Merge a delivery unless its name is already committed. Return whether it was merged.

    The result matches a full batch run regardless of delivery order: a late-arriving duplicate
    with an earlier export position replaces the stored row. Rows are identified by ``row_pos``, so
    replaying them under another delivery name is also a no-op. Rows without ``row_pos`` are ordered
    after all earlier deliveries. Only the duplicate groups affected by the delivery are shuffled
    and written.
    """
    store = TableStore(raw.sparkSession, store_dir, _TABLE_KEYS)
    if name in store.labels:
        return False
    positioned, positions = assign_delivery_positions(raw, DEALS, name, store)
    valid_rows = get_valid_rows(positioned, DEALS)
    month = expr("coalesce(year(created_time) * 100 + month(created_time), 0)")
    key_exprs = dict(
        zip(
            _DEDUP_KEYS,
            (month, fingerprint(get_dedup_columns(valid_rows, DEALS))),
            strict=True,
        )
    )
    if not store.is_new:
        valid_rows = valid_rows.join(
            store.matching("seen_rows", positioned), POSITION_COLUMN, "left_anti"
        )
    new_rows = materialize(
        valid_rows.dropDuplicates([POSITION_COLUMN]).withColumns(
            {"copies": lit(1).cast("bigint"), **key_exprs}
        )
    )
    candidates = store.with_stored("deals", new_rows)
    merged = (
        keep_first(
            candidates, _DEDUP_KEYS, [POSITION_COLUMN], _all_copies=F.sum("copies")
        )
        .drop("copies")
        .withColumnRenamed("_all_copies", "copies")
    )
    store.commit(
        name,
        deals=merged,
        seen_rows=new_rows.select(POSITION_COLUMN),
        positions=positions,
    )
    return True


def read_deals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the cleaned deals. ``copies`` counts the raw rows deduplicated into each deal."""
    return TableStore(spark, store_dir, _TABLE_KEYS).read("deals").drop(*_DEDUP_KEYS)


def list_merged_deliveries(spark: SparkSession, store_dir: str) -> list[str]:
    return TableStore(spark, store_dir, _TABLE_KEYS).labels
