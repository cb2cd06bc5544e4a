"""Locate and read the raw exports in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from leadledger.functions.quoting import quote_identifiers
from leadledger.functions.text import WHITE_SPACE
from leadledger.operators.scans import running_sum, scan
from leadledger.schema import POSITION_COLUMN, Entity
from leadledger.sources import folders
from leadledger.sources.csv_tables import read_csv

# Set to false if CSV exports have no line breaks inside values, so that large files can be split.
MULTI_LINE_SETTING = "spark.leadledger.csvExportsMultiLine"

# Column metadata key for positions generated at read time, which are valid only within these files.
_GENERATED_POSITION_KEY = "counted_on_reading"


class MixedHeadersError(ValueError):
    """An export's files use different names for the same field, which would cause data loss."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw rows from ``<table>.parquet``, falling back to ``<table>.csv``.

    Either path may be a file or a folder.
    """
    parquet_path = table_path(data_dir, entity.table)
    csv_path = f"{data_dir}/{entity.table}.csv"
    if folders.exists(spark, csv_path) and not folders.exists(spark, parquet_path):
        return read_csv_export(spark, csv_path, entity)
    return spark.read.schema(read_export_schema(spark, parquet_path, entity)).parquet(
        parquet_path
    )


def read_export_schema(spark: SparkSession, path: str, entity: Entity) -> StructType:
    """Return the merged schema of a Parquet export. Columns missing from a file are read as null.

    Each field is read from a single column, so files that name it differently raise
    ``MixedHeadersError``. Corrupt files are skipped here but still fail the job that reads them.
    """

    def infer_schema(merge_schema: bool) -> StructType:
        reader = spark.read.options(mergeSchema=merge_schema, ignoreCorruptFiles=True)
        return reader.parquet(path).schema

    schema = infer_schema(merge_schema=True)
    for field in entity.fields:
        accepted_names = (field.name, *field.headers)
        matched_names = {
            name for name in schema.names if name.strip(WHITE_SPACE) in accepted_names
        }
        if len(matched_names) > 1 and not matched_names <= set(
            infer_schema(merge_schema=False).names
        ):
            raise MixedHeadersError(
                f"The files of {entity.name} differ in {sorted(matched_names)}"
            )
    return schema


def read_csv_export(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read a CSV export as strings, generating ``row_pos`` by file path and row order if needed."""
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true").lower() != "false"
    df = read_csv(spark, path, multi_line=multi_line)
    if POSITION_COLUMN in df.columns:
        return df.withColumn(POSITION_COLUMN, col(POSITION_COLUMN).cast("bigint"))
    if not entity.identifiers:
        return df
    with_sort_keys_df = df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("record"),
        struct(*quote_identifiers(df.columns)).alias("cells"),
    )
    numbered_df = scan(
        with_sort_keys_df,
        [],
        ["file", "split", "record"],
        {POSITION_COLUMN: running_sum(lit(1))},
    )
    return numbered_df.select(
        col(POSITION_COLUMN).alias(
            POSITION_COLUMN, metadata={_GENERATED_POSITION_KEY: True}
        ),
        "cells.*",
    )


def has_generated_positions(raw_df: DataFrame) -> bool:
    """Return whether ``row_pos`` was generated (starting at 1) because the export had none."""
    return any(field.metadata.get(_GENERATED_POSITION_KEY) for field in raw_df.schema)
