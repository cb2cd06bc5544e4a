"""Input loading and output path helpers shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from leadledger.cleaning.enrichment import enrich
from leadledger.cleaning.tables import clean
from leadledger.jobs.cleaning import read_cleaned
from leadledger.operators.checkpoints import materialize_columns, new_checkpoint_path
from leadledger.schema import CALLS, CONTACTS, DEALS, SPEND, Entity
from leadledger.sources.exports import read_export


class CleanedFolder(str):
    """Marks a ``data_dir`` as containing cleaned tables, so queries can skip cleaning."""


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_cleaned(spark, data_dir, CALLS)


def materialize_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize selected columns of the cleaned calls for queries that make several passes."""
    return materialize_columns(calls(spark, data_dir).select(*columns))


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_cleaned(spark, data_dir, CONTACTS)


def deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned deals, enriched for analysis. Unused columns are not shuffled."""
    return enrich(_load_cleaned(spark, data_dir, DEALS, narrow=True))


def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_cleaned(spark, data_dir, SPEND)


def read_raw_tables(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity]
) -> dict[Entity, DataFrame]:
    return {entity: read_export(spark, data_dir, entity) for entity in entities}


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_checkpoint_path(spark, "output")


def _load_cleaned(
    spark: SparkSession, data_dir: str, entity: Entity, narrow: bool = False
) -> DataFrame:
    if isinstance(data_dir, CleanedFolder):
        return read_cleaned(spark, data_dir, entity)
    return clean(read_export(spark, data_dir, entity), entity, narrow=narrow)
