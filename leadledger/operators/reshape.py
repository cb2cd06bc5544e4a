"""Union and unpivot DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, stack, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_to_rows(
    df: DataFrame,
    columns: Sequence[str],
    rows: Iterable[Sequence[Column | str | float | None]],
) -> DataFrame:
    """Unpivot a single-row aggregate into a report table with a 1-based ``position``.

    Each entry in ``rows`` gives the values of ``columns``, as expressions over ``df`` or literals.
    """
    numbered_rows = [(position, *row) for position, row in enumerate(rows, start=1)]
    values = [lit(value) for row in numbered_rows for value in row]
    return df.select(
        stack(lit(len(numbered_rows)), *values).alias("position", *columns)
    )


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small, single-partition DataFrame from literals without using a Python worker."""
    records = array(*(struct(*(lit(value) for value in row)) for row in rows))
    typed_records = records.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(typed_records))
