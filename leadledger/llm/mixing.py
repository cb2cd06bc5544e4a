"""Mix corpus sources according to target weights, with exact word budgets.

Each document is assigned a hash-based sampling key. A source is repeated for as many full epochs as
its budget allows, followed by a partial epoch in key order that stops when the budget is reached.
Distributed prefix sums locate this cutoff, and each document's key is then compared against it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from leadledger.functions.quoting import quote_identifiers
from leadledger.llm.expressions import truncate_words, has_word, word_count
from leadledger.operators.checkpoints import materialize_columns
from leadledger.operators.ranking import with_position
from leadledger.operators.skew import get_shuffle_partitions


@dataclass(frozen=True)
class MixConfig:
    """Output size as a multiple of the corpus size, epoch limit per source and sampling seed."""

    scale: float = 1.5
    max_epochs: int = 2
    seed: int = 0


DEFAULT_MIX_CONFIG = MixConfig()


def round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_position(
        documents.select("source").distinct(), asc_nulls_last("source")
    )
    weight = get(
        lit([float(w) for w in weight_cycle]), (col("position") - 1) % len(weight_cycle)
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each
    input row. Sizes are word counts, and are 0 for null or empty text.

    ``weights`` has columns ``source`` and ``weight``. Null is treated as a regular source, and
    sources without a positive weight get no budget. Budgets are proportional to weight and capped
    at ``max_epochs`` times the source size, with the excess redistributed to the other sources.
    Within a source, ``taken`` sums to the rounded ``target``.

    Sampling order is deterministic and depends only on ids, texts and the seed. Duplicate rows
    share a key and are treated identically. If the cutoff falls on that key, the remaining words
    are split evenly between them, rounded down.
    """
    doc_sizes = _compute_document_sizes(documents, config)
    partial_epoch_words = when(col("key") < col("cut_key"), col("size")).when(
        col("key") == col("cut_key"), least("size", "cut_words")
    )
    sampled_words = col("epochs") * col("size") + partial_epoch_words.otherwise(0)
    return doc_sizes.join(_compute_cutoffs(doc_sizes, weights, config), "group").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "group.source",
    )


def mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return one row, with all input columns, for each document copy sampled by ``plan_mix``.

    In a source's partial epoch, the text at the cutoff is truncated to fit the budget. Rows with no
    words are dropped. Texts are shuffled only if there are too many sources to broadcast the
    cutoffs.
    """
    cutoffs = _compute_cutoffs(
        _compute_document_sizes(documents, config), weights, config
    )
    full_copies = col("epochs") + expr("if(key < cut_key, 1, 0)")
    total_copies = full_copies + expr("if(key = cut_key AND cut_words > 0, 1, 0)")
    text = when(col("copy") < full_copies, col("row.text")).otherwise(
        truncate_words("row.text", col("cut_words"))
    )
    return (
        documents.filter(has_word("text"))
        .select(
            struct(*quote_identifiers(documents.columns)).alias("row"),
            *_sampling_keys(config),
        )
        .join(cutoffs, "group")
        .filter(total_copies > 0)
        .withColumn("copy", explode(sequence(lit(0), total_copies - 1)))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _sampling_keys(config: MixConfig) -> tuple[Column, Column]:
    """Return a null-safe join key (the source wrapped in a struct) and the sampling key."""
    key = xxhash64(lit(config.seed), "doc_id", "text")
    return struct("source").alias("group"), key.alias("key")


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    doc_sizes = documents.select(
        "doc_id", *_sampling_keys(config), word_count("text").alias("size")
    )
    return materialize_columns(doc_sizes)


def _compute_cutoffs(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, full ``epochs``, and cutoff key and word count."""
    # A large source spans many range partitions. Their bounds are sampled, so materialize the rows
    # to keep the partitioning stable across downstream reads and retries.
    key_sizes = materialize_columns(
        doc_sizes.groupBy("group", "key")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .repartitionByRange(
            get_shuffle_partitions(doc_sizes.sparkSession), "group", "key"
        )
        .withColumn("range", spark_partition_id())
    )
    source_window = Window.partitionBy("group")
    range_sizes = materialize_columns(
        key_sizes.groupBy("group", "range")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "before", F.sum("size").over(source_window.orderBy("range")) - col("size")
        )
    )
    budgets = _allocate_budgets(range_sizes, weights, config)
    # Materialize this small join result. Otherwise Spark estimates its size as the product of its
    # inputs and broadcasts all the keys instead.
    cutoff_ranges = materialize_columns(
        range_sizes.join(budgets, "group")
        .filter("before <= remainder AND remainder < before + size")
        .selectExpr("group", "range", "remainder - before AS wanted")
    )
    range_window = Window.partitionBy("group", "range").orderBy("key")
    cutoff_keys = (
        key_sizes.join(cutoff_ranges, ["group", "range"])
        .withColumn(
            "wanted", col("wanted") - (F.sum("size").over(range_window) - col("size"))
        )
        .filter("0 <= wanted AND wanted < size")
        .selectExpr("group", "key AS cut_key", "wanted DIV rows AS cut_words")
    )
    return materialize_columns(budgets.join(cutoff_keys, "group", "left"))


def _allocate_budgets(
    range_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    source_weights = weights.groupBy(struct("source").alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize_columns(
        range_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn("most", col("source_size") * config.max_epochs)
    )
    target = least(col("weight") * _words_per_weight(sources, config.scale), "most")
    budget = F.round("target").cast("long")
    return (
        sources.select("group", "source_size", target.alias("target"))
        .withColumn("budget", budget)
        .selectExpr(
            "* EXCEPT (budget)",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS remainder",
        )
    )


def _words_per_weight(sources: DataFrame, scale: float) -> float:
    """Compute words per unit weight by water-filling, redistributing excess from capped sources."""
    level = 0.0
    while True:
        is_capped = col("most") <= col("weight") * level
        remaining_budget = scale * F.sum("source_size") - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        )
        previous_level = level
        level = next_level.first()[0]
        if level is None or level <= previous_level:
            return previous_level
