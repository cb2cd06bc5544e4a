"""Predefined reports over a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and, for the classifiers,
``labels.parquet`` (doc_id, quality, toxic). Reports that train a model exclude a fixed holdout set
from training and flag it in the output, so that accuracy can be measured from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from leadledger.llm.language import fit_language_model, identify
from leadledger.llm.mixing import plan_mix, round_robin_weights
from leadledger.llm.packing import pack_pieces
from leadledger.llm.quality_classifier import fit_neighbour_model, neighbour_score
from leadledger.llm.quality_rules import evaluate_quality
from leadledger.llm.secret_scan import SHAPE_RULES, find_secret_spans
from leadledger.llm.simhash import near_duplicate_groups
from leadledger.llm.tokens import tokenize_into_pieces, tokenizer_file
from leadledger.llm.toxicity import fit_toxicity_model, toxicity_score

SOURCE_WEIGHTS = (5, 2, 1)

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    documents = read_table(spark, data_dir)
    return plan_mix(documents, round_robin_weights(documents, SOURCE_WEIGHTS))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    documents = read_table(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _predict_labels(documents, toxicity_score("text", model), is_held_out)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir), tokenizer_file())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and spans, training on 75% of the documents."""
    documents = read_table(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    prediction = identify("text", fit_language_model(documents.filter(~is_held_out)))
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans(col("found.spans"), "lang").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of ``SHAPE_RULES`` matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    kinds = [rule.kind for rule in SHAPE_RULES]
    findings = read_table(spark, data_dir).select(
        "doc_id", find_secret_spans("text").alias("found")
    )
    return findings.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(filter_spans(*kinds), "kind"), 256).alias("base_sha256"),
        _format_spans(col("found"), "kind").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    documents = read_table(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    model = fit_neighbour_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _predict_labels(documents, neighbour_score("text", model), is_held_out)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predict_labels(
    documents: DataFrame, score: Column, is_held_out: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",")
