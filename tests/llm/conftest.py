from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(spark, corpus_dir) -> list[tuple]:
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return [tuple(row) for row in docs_df.select("doc_id", "text").collect()]
