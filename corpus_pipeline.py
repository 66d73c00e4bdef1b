"""Corpus pipeline: filter toxic, near-duplicate and contaminated documents, pseudonymize PII, and tokenize.

Each stage takes a session, the previous stage's output, and the data directory containing the auxiliary tables
``labels`` and ``benchmark``. All stages except the last preserve the input columns, regardless of their names.
Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, struct, when

from creditloom.llm import decontamination, jobs, pii, simhash, toxicity
from creditloom.sources.workspace import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop rows scoring 0.3 or more. Keep null and empty texts."""
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_toxicity(
            docs, jobs.read_toxicity_training_labels(spark, data_dir)
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Duplicate rows form a cluster, as do texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or an entire shorter item. Keep empty texts."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, data_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize PII and update ``n_chars`` for the affected texts. No rows are dropped."""
    nested_df = docs.select("doc_id", "text", struct("*").alias("original"))
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(
            size("pii_kinds") > 0,
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        row = row.withField("n_chars", coalesce(length, "original.n_chars"))
    return (
        pii.pseudonymize_pii(nested_df, jobs.get_surrogate_secret(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded bytes. Treat null text as empty."""
    return jobs.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet for the next stage."""
    docs = jobs.read_corpus_table(spark, data_dir)
    for _, step in STAGES:
        docs = stage(step(spark, docs, data_dir))
    return docs
