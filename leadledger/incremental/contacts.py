"""Maintain the latest record for each contact from replayed or out-of-order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadledger.cleaning.tables import parse_raw_rows
from leadledger.incremental.positions import POSITIONS_TABLE, assign_delivery_positions
from leadledger.operators.checkpoints import materialize
from leadledger.operators.dedup import keep_last
from leadledger.schema import CONTACTS, POSITION_COLUMN
from leadledger.sources.table_store import TableStore

_TABLE_KEYS = {"contacts": ("id",), "quarantine": (POSITION_COLUMN,), **POSITIONS_TABLE}
_RECENCY_ORDER = ("modified_time", POSITION_COLUMN)


def upsert_contact_delivery(raw: DataFrame, name: str, store_dir: str) -> bool:
    """Upsert a delivery unless its name is already committed. Return whether it was applied.

    The most recently modified record is kept, so late-arriving stale data never overwrites newer
    data. A null modification time sorts as the oldest. Rows without an id are quarantined.
    """
    store = TableStore(raw.sparkSession, store_dir, _TABLE_KEYS)
    if name in store.labels:
        return False
    positioned, positions = assign_delivery_positions(raw, CONTACTS, name, store)
    parsed = parse_raw_rows(positioned, CONTACTS)
    latest = materialize(
        keep_last(parsed.filter("id IS NOT NULL"), ["id"], _RECENCY_ORDER)
    )
    candidates = store.with_stored("contacts", latest.withColumn("_arrived", lit(True)))
    upserts = (
        keep_last(candidates, ["id"], _RECENCY_ORDER)
        .filter("_arrived")
        .drop("_arrived")
    )
    null_id_rows = parsed.filter("id IS NULL").dropDuplicates([POSITION_COLUMN])
    quarantine = null_id_rows.withColumn("reason", lit("no_id"))
    store.commit(name, contacts=upserts, quarantine=quarantine, positions=positions)
    return True


def read_contacts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current contacts, one row per id."""
    contacts = TableStore(spark, store_dir, _TABLE_KEYS).read("contacts")
    return contacts.selectExpr("id", "* EXCEPT (id)")


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    return TableStore(spark, store_dir, _TABLE_KEYS).read("quarantine")
