"""Parsing of experiment JSON result files. Only the latest fully written version of each file is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from creditloom.functions.json_documents import parse_json_strict, is_empty_object
from creditloom.functions.numbers import finite

# Read every number as a double so that an unexpected NaN or 256.0 does not make the whole file fail to parse.
CONFIG_SCHEMA = """struct<
    hidden_dims: array<double>, dropout: double, lr: double, batch_size: double, epochs: double, patience: double
>"""
SCORE_FIELDS = "val_auc: double, val_f1: double, test_auc: double, test_f1: double"
DOCUMENT_SCHEMAS = {
    "grid_results": f"array<struct<run_index: double, config: {CONFIG_SCHEMA}, {SCORE_FIELDS}>>",
    "grid_best_metrics": f"struct<best_config: {CONFIG_SCHEMA}, config: {CONFIG_SCHEMA}, {SCORE_FIELDS}>",
    "final_best_metrics": f"struct<test_auc: double, test_f1: double, best_threshold: double, config: {CONFIG_SCHEMA}>",
    "metrics": "struct<test_auc: double, test_f1: double>",
    "offline_rl_metrics": "struct<expected_reward_test: double, avg_action_test: double>",
}
INTEGER_FIELD_TYPES = {
    "run_index": "int",
    "hidden_dims": "array<int>",
    "batch_size": "int",
    "epochs": "int",
    "patience": "int",
}


def matches_json_file(*names: str) -> Column:
    return col("file_name").isin([f"{name}.json" for name in names])


def parse_document(name: str) -> Column:
    """Parse ``body`` with the named document's schema, returning null for other files or incomplete JSON."""
    return when(
        matches_json_file(name), parse_json_strict("body", DOCUMENT_SCHEMAS[name])
    )


def get_latest_documents(metric_files: DataFrame, *names: str) -> DataFrame:
    """Return one row per experiment with the latest complete version of each named file.

    Each file is a struct of ``version_id``, ``content`` and ``is_blank``, or null if it has no complete version.
    This uses a single aggregation, so it also works as a stateful streaming query.
    """
    parsed_df = metric_files.withColumns({name: parse_document(name) for name in names})
    parsed_df = parsed_df.withColumn("is_blank", is_empty_object(col("body")))
    ordering_key = struct("written_at", "version_id")
    return parsed_df.groupBy("experiment_id").agg(
        *(
            max_by(
                struct("version_id", col(name).alias("content"), "is_blank"),
                when(col(name).isNotNull(), ordering_key),
            ).alias(name)
            for name in names
        )
    )


def extract_typed_fields(parent: Column | str, *keys: str) -> list[Column]:
    """Extract struct fields as typed columns; missing and non-finite values become null."""
    parent = col(parent) if isinstance(parent, str) else parent
    return [
        (
            parent[key].try_cast(INTEGER_FIELD_TYPES[key])
            if key in INTEGER_FIELD_TYPES
            else finite(parent[key])
        ).alias(key)
        for key in keys
    ]
