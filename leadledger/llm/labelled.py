"""Sample labelled training examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from leadledger.llm.expressions import valid_utf8_or_empty


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``text`` and ``label``, deduplicated by text.

    Sampling by id hash is deterministic, and only the sampled texts are shuffled. Labels other than
    0 and 1 are ignored, and 1 takes precedence if an id or a text has both. For an id with several
    texts, the lexicographically smallest is used.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_column).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", valid_utf8_or_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
