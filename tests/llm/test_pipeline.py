from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from creditloom.llm import bpe, jobs
from creditloom.sources.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents,
    generate_text,
)

# The toxic phrase and the person's name are synthetic test data.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 60)} grumpish zorgling")
    for doc_id in range(100, 140)
]
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(140, 300)]
QUESTION = generate_text(1000, 20)
DUPLICATE_DOC = (300, generate_text(140, 60).upper())
CONTAMINATED_DOC = (301, f"{generate_text(301, 60)} {QUESTION}")
PII_DOC = (302, "Ask Elizabeth Quill.")


def write_corpus(spark, data_dir, rows, labels, benchmark_items) -> str:
    docs_df = create_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    rows = [
        *EDGE_CASE_ROWS,
        *TOXIC_DOCS,
        *CLEAN_DOCS,
        DUPLICATE_DOC,
        CONTAMINATED_DOC,
        PII_DOC,
    ]
    labels = [(doc_id, int(doc_id < 140)) for doc_id in range(105, 290)]
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, QUESTION)]
    )
    results = [jobs.read_corpus_table(spark, data_dir)]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))
    return results


def test_each_stage_changes_only_expected_rows(stage_results):
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        to_multiset(df.select("doc_id", "text")) for df in stage_results[:-1]
    )
    assert raw - non_toxic == to_multiset(TOXIC_DOCS)
    assert non_toxic - deduplicated == to_multiset(
        [
            DUPLICATE_DOC,
            (7, generate_text(7, 80)),
            *(row for row in EDGE_CASE_ROWS if row[0] in (2, 3, None)),
        ]
    )
    assert deduplicated - decontaminated == to_multiset([CONTAMINATED_DOC])
    assert decontaminated - redacted == to_multiset([PII_DOC])
    assert redacted.total() == decontaminated.total()


def test_cleaning_stages_preserve_schema_and_column_invariants(stage_results):
    for result_df in stage_results[1:-1]:
        assert result_df.dtypes == stage_results[0].dtypes
        assert (
            result_df.where("not n_chars <=> length(text) or key != 'extra'").count()
            == 0
        )


def test_tokens_decode_to_cleaned_text(stage_results):
    decoded_df = bpe.decode(
        stage_results[-1],
        bpe.read_ranks(jobs.resolve_tokenizer_path(jobs.BPE_RANKS_FILE)),
    )
    expected = [
        (row.doc_id, (row.text or "").encode()) for row in stage_results[-2].collect()
    ]
    assert to_multiset(decoded_df.select("doc_id", "decoded")) == to_multiset(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
