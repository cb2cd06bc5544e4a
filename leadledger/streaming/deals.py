"""Streaming jobs for current deal state and return on marketing investment (ROMI) by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, expr
from pyspark.sql.streaming import StreamingQuery

from leadledger.cleaning.enrichment import enrich
from leadledger.cleaning.tables import get_dedup_columns, get_valid_rows
from leadledger.functions.numbers import romi_percent, rounded, sum_or_zero
from leadledger.functions.text import fingerprint
from leadledger.operators.dedup import keep_last
from leadledger.operators.reshape import union_all
from leadledger.rules import DEAL_RULES, DealRules
from leadledger.schema import DEALS, POSITION_COLUMN, SPEND, Entity
from leadledger.sources.table_store import TableStore
from leadledger.streaming.runner import deduplicate_stream, start_store_writer

_STATE_TABLES = {"deal_state": ("id",)}
_ROMI_TABLES = {"romi_by_source": ("source",)}


def start_deal_state(
    raw_deals: DataFrame,
    store_dir: str,
    interval: str | None = None,
    rules: DealRules = DEAL_RULES,
) -> StreamingQuery:
    """Track each deal's latest exported owner, stage and payment, and whether it was ever paid."""
    deals = (
        enrich(get_valid_rows(raw_deals, DEALS), rules)
        .filter("id IS NOT NULL")
        .select(
            "id",
            POSITION_COLUMN,
            "deal_owner_name",
            "stage",
            "initial_amount_paid",
            "is_paid",
        )
    )
    deal_states = keep_last(
        deals,
        ["id"],
        [POSITION_COLUMN],
        ever_paid=bool_or("is_paid"),
        rows_seen=count("*"),
    )
    store = TableStore(raw_deals.sparkSession, store_dir, _STATE_TABLES)
    return start_store_writer(
        deal_states,
        store,
        lambda batch, label: store.commit(label, deal_state=batch),
        interval,
    )


def read_deal_state(spark: SparkSession, store_dir: str) -> DataFrame:
    return TableStore(spark, store_dir, _STATE_TABLES).read("deal_state")


def start_romi_by_source(
    raw_deals: DataFrame,
    raw_spend: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain revenue, spend and ROMI per source from deduplicated deal and spend rows.

    Both inputs run in one query, so every stored report is consistent. The state store holds a
    fingerprint of each distinct row instead of the full row. Totals are stored as exact decimals.
    """
    entries = union_all(
        [
            _prepare_entries(raw_deals, DEALS, "initial_amount_paid AS revenue"),
            _prepare_entries(raw_spend, SPEND, "spend"),
        ]
    )
    store = TableStore(raw_deals.sparkSession, store_dir, _ROMI_TABLES)

    def upsert_source_totals(batch: DataFrame, label: str) -> None:
        totals = _aggregate_by_source(
            store.with_stored("romi_by_source", _aggregate_by_source(batch))
        )
        store.commit(
            label, romi_by_source=totals.withColumn("romi_pct", rounded(romi_percent()))
        )

    new_entries = deduplicate_stream(entries, entries.columns).drop("duplicate_group")
    return start_store_writer(new_entries, store, upsert_source_totals, interval)


def read_romi_by_source(spark: SparkSession, store_dir: str) -> DataFrame:
    totals = TableStore(spark, store_dir, _ROMI_TABLES).read("romi_by_source")
    return totals.withColumns(
        {"revenue": rounded("revenue"), "spend": rounded("spend")}
    )


def _prepare_entries(raw_df: DataFrame, entity: Entity, amount_expr: str) -> DataFrame:
    valid_df = get_valid_rows(raw_df, entity).filter("source IS NOT NULL")
    dedup_key = fingerprint(get_dedup_columns(valid_df, entity))
    return valid_df.select(
        dedup_key.alias("duplicate_group"), "source", expr(amount_expr)
    )


def _aggregate_by_source(entries: DataFrame) -> DataFrame:
    return entries.groupBy("source").agg(
        sum_or_zero("revenue").alias("revenue"), sum_or_zero("spend").alias("spend")
    )
