"""Linear default and reward models trained on the features from ``prepare_features``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.functions.draws import random_bucket
from creditloom.functions.loan_fields import require_features
from creditloom.functions.rewards import money_gain
from creditloom.models.linear import (
    SingleClassError,
    fit_logistic,
    out_of_fold_regression,
)
from creditloom.models.network import Network
from creditloom.plans.features.cleaning import fit_encoder, build_model_table
from creditloom.sources import files
from creditloom.sources.tables import create_local_table, read_loans
from creditloom.sources.versions import publish

log = logging.getLogger(__name__)

COEFFICIENTS_SCHEMA = "feature string, coefficient double"


def logistic_default_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the regularised logistic default model to convergence on all labelled loans and return its coefficients.

    The model is saved as a classifier with no hidden layers. Returns an empty DataFrame if either class is missing.
    """
    parsed_df = build_model_table(read_loans(spark, data_dir))
    encoder = fit_encoder(parsed_df)
    try:
        model = fit_logistic(
            parsed_df.withColumn("features", encoder.sparse_vector(parsed_df)),
            "target",
            encoder.width,
        )
    except SingleClassError as error:
        log.warning("%s", error)
        return create_local_table(spark, [], COEFFICIENTS_SCHEMA)

    named_coefficients = zip(
        [*encoder.names, "intercept"], [*model.coefficients.tolist(), model.intercept]
    )
    rows = [
        {"feature": name, "coefficient": value} for name, value in named_coefficients
    ]
    summary = {"iterations": model.iterations, "objective": model.objective}
    log.info("Logistic fit: %s", summary)
    with publish(spark, output_dir) as folder:
        Network(1, "classifier", encoder, model.layers).save(spark, folder)
        files.write_json(spark, f"{folder}/fit.json", summary | {"coefficients": rows})
    return create_local_table(spark, rows, COEFFICIENTS_SCHEMA)


def cross_fitted_reward_model(
    spark: SparkSession, data_dir: str, folds: int = 5, penalty: float = 30.0
) -> DataFrame:
    """Compute an out-of-fold profit prediction for each loan, and approve loans with positive predicted profit.

    Doubly robust evaluation requires out-of-fold predictions. Profit is proportional to the loan amount, so a ridge
    regression is fitted on the return per unit lent and its prediction is multiplied by the amount.
    """
    loans = read_loans(spark, data_dir)
    require_features(loans, ["loan_amnt", "int_rate"], "value loans")
    parsed_df = build_model_table(loans)
    encoder = fit_encoder(parsed_df)
    target = col("target")
    amount = col("loan_amnt")
    rate = col("int_rate")
    priced_loans = parsed_df.dropna(subset=["loan_amnt", "int_rate"]).withColumns(
        {
            "features": encoder.sparse_vector(parsed_df),
            "gain": money_gain(target, amount, rate),
            "unit_return": money_gain(target, lit(1.0), rate),
            "fold": random_bucket(folds, "fold", "loan_id"),
        }
    )
    predicted_gain = amount * out_of_fold_regression(
        priced_loans, "unit_return", "fold", folds, encoder.width, penalty
    )
    predictions_df = priced_loans.select(
        "loan_id", "gain", "fold", predicted_gain.alias("predicted_gain")
    )
    return predictions_df.withColumn("action", (col("predicted_gain") > 0).cast("int"))
