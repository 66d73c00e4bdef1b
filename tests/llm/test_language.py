from __future__ import annotations

import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from creditloom.llm import jobs, language
from creditloom.llm.samples import sample_within_budget, text_sizes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", "the thing with the thought"),
        ("en", "one more"),
        ("de", "die Schule thing schön schon schlecht"),
    ]
    rows += [("ru", "это простой текст"), (None, "unlabelled"), ("fr", None)]
    return language.fit_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir):
    predictions_df = jobs.identify_document_languages(spark, corpus_dir)
    rows = predictions_df.join(
        jobs.read_corpus_table(spark, corpus_dir), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_predict_uses_known_words_and_backs_off_to_shorter_ngrams(model):
    expected_by_text = {
        "THE": "en",
        "die": "de",
        "Schulter": "de",
        "thoughtful": "en",
        "öx": "de",
        "кот": "ru",
    }
    assert model.predict(pa.array(expected_by_text))["lang_pred"].to_pylist() == list(
        expected_by_text.values()
    )


def test_text_without_known_ngrams_falls_back_to_most_frequent_language(model):
    predictions = model.predict(pa.array(["漢字"]))
    assert (predictions["lang_pred"][0].as_py(), predictions["score"][0].as_py()) == (
        "en",
        pytest.approx(1 / 3),
    )


def test_language_is_undetermined_only_for_text_without_letters(odd_docs, model):
    rows = language.identify_languages(odd_docs, model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in rows
    ) == to_multiset(expected)
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1 for row in rows
    )


def test_handles_empty_training_data_and_empty_input(odd_docs, no_docs, model):
    empty_model = language.fit_language_model(no_docs.withColumn("lang", lit("en")))
    assert {
        row[1:] for row in language.identify_languages(odd_docs, empty_model).collect()
    } == {("und", 0.0)}
    assert language.identify_languages(no_docs, model).collect() == []


def test_sample_respects_budget_and_retains_all_minority_class_rows(spark):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(400)] + [
        (400, generate_text(400, 40))
    ] * 300

    def draw_sample(num_partitions):
        docs_df = create_documents(spark, rows, num_partitions)
        return sample_within_budget(
            docs_df, text_sizes(docs_df, (col("doc_id") < 10).alias("label")), 40_000
        )

    sample = draw_sample(2)
    sampled_rows = sample.texts.collect()
    assert sample.population == {True: 10, False: 391}
    assert sum(row.label for row in sampled_rows) == 10
    assert (
        12_000 < sum(len(row.text) for row in sampled_rows if not row.label) <= 20_000
    )
    assert to_multiset(sampled_rows) == to_multiset(draw_sample(7).texts)
