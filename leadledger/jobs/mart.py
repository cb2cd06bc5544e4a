"""Publish the enriched deals for BI tools, as Parquet partitioned by creation month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.types import DateType, StructField, StructType

from leadledger.functions.numbers import as_double
from leadledger.functions.periods import month_start
from leadledger.measures import paid_row_count, row_count
from leadledger.operators.checkpoints import materialize

MONTH = "month_start"

# The directory name that Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_all(deals: DataFrame, output_dir: str) -> None:
    """Overwrite the entire mart. Deals without a creation time go to the null partition."""
    _partitioned_writer(deals, "static").parquet(mart_folder(output_dir))


def publish_month(deals: DataFrame, output_dir: str, month: date | None) -> None:
    """Overwrite only the given month's partition, or the null partition if ``month`` is None."""
    first_day = month and month.replace(day=1)
    month_deals = materialize(
        deals.filter(month_start("created_time").eqNullSafe(first_day))
    )
    if month_deals.isEmpty():
        # Dynamic partition overwrite skips partitions with no new rows and would leave stale data.
        partition = f"{MONTH}={first_day or _NULL_PARTITION}"
        month_deals.write.parquet(
            f"{mart_folder(output_dir)}/{partition}", mode="overwrite"
        )
    else:
        _partitioned_writer(month_deals, "dynamic").parquet(mart_folder(output_dir))


def read_mart(
    spark: SparkSession, output_dir: str, deal_schema: StructType
) -> DataFrame:
    """Read the deals with their ``month_start`` column. Filtering on it prunes partitions."""
    schema = StructType([*deal_schema, StructField(MONTH, DateType())])
    return spark.read.schema(schema).parquet(mart_folder(output_dir))


def reconcile(mart: DataFrame) -> DataFrame:
    """Compute control totals for each month in the mart."""
    return mart.groupBy(MONTH).agg(
        row_count("row_count"),
        paid_row_count(),
        count_if("is_lost").alias("lost"),
        as_double(F.sum("initial_amount_paid")).alias("revenue"),
    )


def mart_folder(output_dir: str) -> str:
    return f"{output_dir}/deal_mart"


def _partitioned_writer(deals: DataFrame, overwrite_mode: str) -> DataFrameWriter:
    # Rebalance so that a small month is written as one file and a large one is split across tasks.
    return (
        deals.withColumn(MONTH, month_start("created_time"))
        .hint("rebalance", MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(MONTH)
    )
