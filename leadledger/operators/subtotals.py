"""Ensure that rollup and cube results include a grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leadledger.operators.checkpoints import materialize


def ensure_grand_total(subtotals: DataFrame, **defaults: object) -> DataFrame:
    """Add the grand total row that Spark's rollup and cube omit for empty input.

    ``defaults`` provides that row's values; its other columns are null.
    """
    checkpointed = materialize(subtotals)
    if not checkpointed.isEmpty():
        return checkpointed
    return checkpointed.sparkSession.range(1, numPartitions=1).select(
        *(
            lit(defaults.get(name)).cast(dtype).alias(name)
            for name, dtype in checkpointed.dtypes
        )
    )
