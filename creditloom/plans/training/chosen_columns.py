"""Logistic default model on user-selected columns, with support for high-cardinality categorical features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    lit,
    size,
    struct,
    transform,
)

from creditloom.functions.draws import SEED
from creditloom.functions.labels import LabelRule
from creditloom.models.classifiers import Holdout
from creditloom.models.linear import fit_logistic
from creditloom.operators.encoding import Encoder, Vocabulary
from creditloom.operators.splits import TRAIN_TEST, stratified_split
from creditloom.plans.features.cleaning import (
    MODEL_COLUMNS,
    build_model_table,
    split_features_by_type,
)
from creditloom.plans.features.splits import filter_splits
from creditloom.plans.features.vectors import KEY_COLUMNS
from creditloom.sources import files
from creditloom.sources.tables import read_loans
from creditloom.sources.versions import publish
from creditloom.sources.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

WIDE_COLUMNS = (
    *MODEL_COLUMNS,
    "installment",
    "credit_score",
    "revol_util",
    "sub_grade",
    "zip_code",
    "emp_title",
)
MAX_ITERATIONS = 1000


def train_on_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = WIDE_COLUMNS,
    categories: Sequence[str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Encode the selected columns, including free text, fit a logistic default model and score the loans.

    Uses the same loans and split as ``encode_and_split``. Missing ``columns`` are ignored. Columns in ``categories``
    (by default, all string columns) are one-hot encoded with no minimum frequency. The vocabulary stays in a Spark
    table and the feature vectors stay sparse. Saves the numeric encoder, a ``categories`` table with each one-hot
    feature's index, the ``weights`` in index order with the intercept last, and the test metrics.
    """
    parsed_df = build_model_table(
        read_loans(spark, data_dir), columns, LabelRule.NARROW, categories
    )
    numeric_cols, categorical_cols = split_features_by_type(
        parsed_df, columns, categories
    )
    split_df, scaler, vocabulary = run_concurrently(
        spark,
        lambda: stratified_split(parsed_df, "loan_id", "target", TRAIN_TEST, seed),
        lambda: Encoder.fit(parsed_df, numeric_cols),
        lambda: Vocabulary.fit(parsed_df, categorical_cols),
    )
    encoded_df = stage(_encode_sparse_features(split_df, scaler, vocabulary))
    n_features = scaler.width + vocabulary.width
    model = fit_logistic(
        filter_splits(encoded_df, "train"), "target", n_features, MAX_ITERATIONS
    )
    (metrics,) = Holdout.of(filter_splits(encoded_df, "test")).measure([model.layers])
    log.info("Test ROC-AUC %s, F1 %s after %d iterations", *metrics, model.iterations)

    with publish(spark, output_dir) as folder:
        scaler.save(spark, folder)
        vocabulary.table.withColumn(
            "position", col("position") + scaler.width
        ).write.parquet(f"{folder}/categories")
        files.write_json(
            spark,
            f"{folder}/weights.json",
            [*model.coefficients.tolist(), model.intercept],
        )
        files.write_json(
            spark,
            f"{folder}/metrics.json",
            {"test_auc": metrics.auc, "test_f1": metrics.f1},
        )
    return encoded_df.select(
        *KEY_COLUMNS,
        lit(n_features).cast("bigint").alias("width"),
        model.probability().alias("p_default"),
    )


def _encode_sparse_features(
    loans: DataFrame, scaler: Encoder, vocabulary: Vocabulary
) -> DataFrame:
    """Build sparse ``features`` vectors, with numeric features followed by one-hot categorical features."""
    numeric_vector = scaler.sparse_vector(loans)
    positions = concat(
        numeric_vector["positions"],
        transform("positions", lambda pos: (pos + scaler.width).cast("int")),
    )
    values = concat(numeric_vector["values"], array_repeat(lit(1.0), size("positions")))
    features = struct(positions.alias("positions"), values.alias("values"))
    return vocabulary.sparse_positions(loans, "loan_id").select(
        *KEY_COLUMNS, features.alias("features")
    )
