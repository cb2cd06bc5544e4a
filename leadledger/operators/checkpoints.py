"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not base_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="leadledger-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that a query plan reads several times.

    Spark reuses a shuffle only between branches with the same columns and filters; otherwise each
    branch would scan and clean the export again.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed = df.checkpoint()
    # coalesce(1) moves no data, but tells the planner that a single partition needs no shuffle.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that large tables benefit from column pruning."""
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
