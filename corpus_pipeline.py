"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input> <output>

Each stage takes the Spark session, the previous stage's output, and the input directory.
All stages except the last preserve the ``documents`` table schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from leadledger.llm.language import fit_language_model, identify
from leadledger.llm.mixing import DEFAULT_MIX_CONFIG, mix, round_robin_weights
from leadledger.llm.packing import pack_pieces, assemble_sequences
from leadledger.llm.queries import SOURCE_WEIGHTS, read_table
from leadledger.llm.secret_scan import redact_text
from leadledger.llm.simhash import drop_near_duplicates
from leadledger.llm.tokens import tokenize_into_pieces, tokenizer_file
from leadledger.operators.checkpoints import materialize_columns
from leadledger.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not reach ``MIN_LANGUAGE_SCORE`` for any corpus language.

    This also drops null and empty texts and texts without letters. The model is fitted on rows
    with a ``lang`` label; if there are none, every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(identify("text", model)["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Null texts and texts without secrets are unchanged."""
    return _update_char_count(docs.withColumn("text", redact_text("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its word budget. Repeated documents keep their ids."""
    return _update_char_count(mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and pack the pieces into 2,048-token sequences.

    Upsampled copies of a document go to different sequences, since packing them together would
    teach a model to repeat its context. A null or empty text yields one piece: the EOS token.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(pieces, epochs=DEFAULT_MIX_CONFIG.max_epochs).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, materializing each result, and return the packed pieces."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
