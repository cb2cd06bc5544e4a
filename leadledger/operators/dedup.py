"""Deduplicate rows by key using an explicit sort order.

These operators use aggregations instead of ranking windows. Partial aggregation leaves one row per
group per task before the shuffle, so skewed keys are safe. The last sort column must break all
ties and must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from leadledger.functions.quoting import (
    quote_identifiers,
    make_unique_name,
    quote_identifier,
)
from leadledger.functions.text import fingerprint


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per group by ``order``, with any additional ``aggregates``."""
    return _keep_one_per_group(df, keys, order, min_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per group by ``order``. Nulls sort first."""
    return _keep_one_per_group(df, keys, order, max_by, aggregates)


def drop_duplicates(
    df: DataFrame,
    ignore_cols: Sequence[str] = (),
    order: Sequence[str] = (),
    use_fingerprint: bool = False,
) -> DataFrame:
    """Deduplicate on all columns except ``ignore_cols`` and ``order``, keeping the earliest row.

    The same shuffle also removes exact duplicates. By default, all compared columns are shuffled.
    With ``use_fingerprint``, only their fingerprint and the columns used downstream are shuffled.
    """
    if not order:
        if ignore_cols:
            raise ValueError(
                "Ignoring columns needs a position, to decide which row survives"
            )
        return df.distinct()
    keys = [name for name in df.columns if name not in (*ignore_cols, *order)]
    if not use_fingerprint:
        return keep_first(df, keys, order)
    hash_col = make_unique_name("_duplicate_group", df.columns)
    return keep_first(
        df.withColumn(hash_col, fingerprint(keys)), [hash_col], order
    ).drop(hash_col)


def _keep_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str, Column | str], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    # One aggregate per column lets Spark prune columns that a report never reads.
    columns = df.columns
    sort_key = (
        struct(*quote_identifiers(order))
        if len(order) > 1
        else quote_identifier(order[0])
    )
    value_aggs = [
        agg_func(quote_identifier(name), sort_key).alias(name)
        for name in columns
        if name not in keys
    ]
    extra_aggs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = df.groupBy(*quote_identifiers(keys)).agg(*value_aggs, *extra_aggs)
    return deduplicated.select(*quote_identifiers([*columns, *aggregates]))
