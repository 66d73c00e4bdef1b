"""Corpus jobs. Each applies one operator to a data directory's ``documents`` table and returns per-document results."""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from creditloom.llm import (
    bpe,
    decontamination,
    language,
    pii,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from creditloom.llm.words import lengths_to_offsets
from creditloom.sources.tables import table_path

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONFIG_KEY = "spark.creditloom.surrogates.secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def fold(num_folds: int) -> Column:
    """Assign a document to a fold by the CRC32 of its ID. A null ID gives a null fold."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the 75% training split. The rest are held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").where(fold(4) != 2)


def get_surrogate_secret(spark: SparkSession) -> str | None:
    return spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode documents, returning token counts, token IDs and digests of the IDs and decoded bytes."""

    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        flat_ids = token_ids.flatten().to_numpy().astype("<u4")
        bounds = pairwise(
            lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
        )
        return pa.array(
            [hashlib.sha256(flat_ids[start:end]).hexdigest() for start, end in bounds],
            pa.string(),
        )

    ranks = bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))
    derived = [
        bpe.build_decoded_column(docs.sparkSession, ranks),
        bpe.DerivedColumn("ids_sha256", "string", hash_token_ids),
    ]
    return bpe.encode(docs, ranks, derived=derived).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with the multilingual byte-level vocabulary, and return digests of both results."""
    return encode_and_decode(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens by unigram segmentation with the 32k piece vocabulary, to budget a training mix."""
    scores = token_counts.read_piece_scores(
        resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(read_corpus_table(spark, data_dir), scores)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group's first ID, linking hashes within two bits."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, plus the shard it would get if one were added in a new region."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    tree = sharding.build_uniform_tree(shards)
    expanded_tree = [
        *tree,
        sharding.Shard(tree[-1].region + 1, tree[-1].rack + 1, shards),
    ]
    assigned_df = sharding.assign_slots(
        sharding.assign_shards(manifest, tree), ["size", "text_crc32"]
    )
    return sharding.assign_shards(assigned_df, expanded_tree, "grown_shard")


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it overlaps."""
    overlap_df = decontamination.benchmark_overlap(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def identify_document_languages(
    spark: SparkSession, data_dir: str, *, sample_bytes: int = language.SAMPLE_BYTES
) -> DataFrame:
    """Train a language classifier on 80% of the documents, and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(fold(5) != 0), sample_bytes)
    )
    return predictions.select(
        "doc_id", fold(5).eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def rate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's quality signals, and decide whether to keep it from the rules' weighted votes."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = quality.score_quality(read_corpus_table(spark, data_dir))
    return scored_df.select("doc_id", *signal_cols, "base_failed", "kept", "p_good")


def score_document_toxicity(
    spark: SparkSession, data_dir: str, *, sample_bytes: int = toxicity.SAMPLE_BYTES
) -> DataFrame:
    """Train a toxicity model on 75% of the labels, and score every document by its toxic passages."""
    docs = read_corpus_table(spark, data_dir)
    model = toxicity.fit_toxicity(
        docs, read_toxicity_training_labels(spark, data_dir), sample_bytes
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        fold(4).eqNullSafe(2).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that is duplicated in the corpus, and report what was removed and retained."""
    return repeats.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates, and report the number and kinds of replaced mentions."""
    pseudonymized_df = pii.pseudonymize_pii(
        read_corpus_table(spark, data_dir), get_surrogate_secret(spark)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        "pii_kinds",
    )


SECTIONS = {
    "Filtering": [
        identify_document_languages,
        rate_document_quality,
        score_document_toxicity,
    ],
    "Duplicates and leaks": [
        group_near_duplicates,
        remove_repeated_passages,
        find_benchmark_overlap,
    ],
    "Privacy": [pseudonymize_documents],
    "Tokens and shards": [bpe_round_trip, count_document_tokens, shard_documents],
}
