from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from leadledger.llm.tokens import ID_TYPE, tokenizer_file
from leadledger.operators.checkpoints import materialize_columns
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_words

# The password is fake.
LEAKED_SECRET_ROW = (20, f"{generate_text(20)} password=MadeUpForTheTest", "en", "a")


def test_each_stage_processes_previous_stage_output(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, LEAKED_SECRET_ROW]).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_columns(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    def count_words(rows):
        return sum(len(split_words(row.text)) for row in rows)

    assert Counter(row.doc_id for row in filtered) == Counter(
        [4, 5, 6, 7, 7, -8, None, 20]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [4, 5, 6, -8, None, 20]
    )
    assert {row.text for row in set(redacted) - set(deduplicated)} == {
        f"{generate_text(20)} password=[REDACTED]"
    }
    assert count_words(mixed) == pytest.approx(1.5 * count_words(redacted), abs=1)
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    actual = Counter()
    for row in mixed:
        expected.update(
            (row.doc_id, token_id) for token_id in [*tokenizer.encode(row.text).ids, 0]
        )
    sequence_lengths = defaultdict(int)
    for row in packed:
        actual.update(
            (row.doc_id, token_id)
            for token_id in np.frombuffer(row.ids, ID_TYPE).tolist()
        )
        sequence_lengths[row.sequence_id] += row.length
    assert actual == expected and max(sequence_lengths.values()) == 2048


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    duplicated_df = make_documents(
        spark,
        [(doc_id, generate_text(doc_id, 10 + doc_id)) for doc_id in range(50)] * 2,
    )
    packed = corpus_pipeline.pack_sequences(spark, duplicated_df, "unused").collect()
    assert len({(row.doc_id, row.sequence_id) for row in packed}) == len(packed) == 100


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [(1, "word", None), (2, "123", None), (3, None, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "unused")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.redact_secrets, set()),
        (corpus_pipeline.mix_sources, {1, 2, 3}),
        (corpus_pipeline.pack_sequences, set()),
    ],
)
def test_downstream_stages_handle_unfiltered_rows(spark, stage, lost):
    output_rows = (
        stage(spark, make_documents(spark, EDGE_CASE_ROWS), "unused")
        .select("doc_id")
        .collect()
    )
    assert {row[0] for row in EDGE_CASE_ROWS} - {
        row.doc_id for row in output_rows
    } == lost


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
