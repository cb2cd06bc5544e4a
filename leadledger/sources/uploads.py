"""Read uploaded files as one row per file, from an uploads table or a plain folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from leadledger.operators.ranking import with_position
from leadledger.schema import ENTITIES, UNKNOWN, Entity
from leadledger.sources import folders
from leadledger.sources.exports import table_path

WORKBOOK_TABLE = "crm_workbooks"
WORKBOOK_SCHEMA = "file_id bigint, file_name string, entity string, content binary"
CSV_FILE_TABLE = "deal_csv_files"
CSV_FILE_SCHEMA = "file_id bigint, file_name string, content string"


def read_workbook_uploads(
    spark: SparkSession, path: str, target_entity: Entity | None = None
) -> DataFrame:
    """Read one workbook, or a folder's workbook table, falling back to all ``.xlsx`` files under it.

    A standalone file's entity is inferred from its name prefix, as in ``north/Deals May.xlsx``.
    With ``target_entity``, other entities' files are excluded, and a single file may have any name.
    """
    uploads_path = table_path(path, WORKBOOK_TABLE)
    is_single_file = path.endswith(".xlsx")
    if not is_single_file and folders.exists(spark, uploads_path):
        uploads_df = spark.read.schema(WORKBOOK_SCHEMA).parquet(uploads_path)
    else:
        entity_matches = [
            when(col("file_name").rlike(rf"(?i)/{entity.name}[^/]*\z"), entity.name)
            for entity in ENTITIES
        ]
        entity_name = (
            lit(target_entity.name)
            if target_entity and is_single_file
            else coalesce(*entity_matches, lit(UNKNOWN))
        )
        files_df = read_files(spark, path, "*.xlsx")
        uploads_df = files_df.select(
            "file_id", "file_name", entity_name.alias("entity"), "content"
        )
    return (
        uploads_df.filter(col("entity") == target_entity.name)
        if target_entity
        else uploads_df
    )


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder's CSV uploads table, falling back to all UTF-8 ``.csv`` files under it."""
    uploads_path = table_path(data_dir, CSV_FILE_TABLE)
    if folders.exists(spark, uploads_path):
        return spark.read.schema(CSV_FILE_SCHEMA).parquet(uploads_path)
    files_df = read_files(spark, data_dir, "*.csv")
    return files_df.withColumn("content", col("content").cast("string"))


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read matching files as binary, assigning ``file_id`` by modification time and then path."""
    files_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_ids_df = with_position(
        files_df.select("path", "modificationTime"), "modificationTime", "path"
    )
    return files_df.join(file_ids_df, "path").selectExpr(
        "CAST(position AS bigint) AS file_id", "path AS file_name", "content"
    )


def ensure_min_partitions(uploads_df: DataFrame) -> DataFrame:
    """Repartition by ``file_id`` if there are fewer input files than the default parallelism.

    Decoding a file is far more expensive than its size on disk suggests.
    """
    parallelism = uploads_df.sparkSession.sparkContext.defaultParallelism
    if len(uploads_df.inputFiles()) >= parallelism:
        return uploads_df
    return uploads_df.repartition(parallelism, "file_id")
