"""Store tables as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
