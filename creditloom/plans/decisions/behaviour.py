"""The behaviour policy behind logged decisions: simulation, behaviour cloning and propensity calibration checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, floor, lit, when

from creditloom.functions.actions import (
    approval_propensity,
    action_probability,
    sample_action,
)
from creditloom.functions.draws import SEED
from creditloom.functions.loan_fields import category
from creditloom.models.linear import fit_logistic
from creditloom.operators.rows import deduplicate
from creditloom.operators.splits import TRAIN_TEST, stratified_split
from creditloom.plans.book import (
    decisions,
    join_decisions_to_loans,
    has_valid_propensity,
    model_scores,
)
from creditloom.plans.features.cleaning import (
    MODEL_FEATURES,
    fit_encoder,
    parse_feature_columns,
)
from creditloom.plans.features.splits import filter_splits
from creditloom.sources.tables import read_loans, read_table
from creditloom.sources.workspace import run_concurrently, stage, stage_with_metrics

log = logging.getLogger(__name__)


def sample_behaviour_actions(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Convert each default score to an approval propensity in [0.01, 0.99] and sample a reproducible action from it."""
    p_approve = approval_propensity(col("p_default"))
    action = sample_action(p_approve, "model_id", "loan_id", seed=seed)
    scores_df = model_scores(spark, data_dir)
    return scores_df.select(
        "model_id", "loan_id", p_approve.alias("p_approve"), action.alias("action")
    )


def clone_logged_behaviour(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Fit a logistic regression that predicts logged actions from loan features, and measure its test accuracy.

    Loans of any status are included, since no outcome is needed. The job fails if only one action occurs.
    """
    loans = read_loans(spark, data_dir)
    applications_df = loans.select(
        "loan_id", *parse_feature_columns(loans, MODEL_FEATURES)
    )
    applications_df = deduplicate(applications_df, "loan_id", for_join=True)
    decisions_df = stage(
        join_decisions_to_loans(
            read_table(spark, data_dir, "decision_log"), applications_df
        )
    )
    examples_df, encoder = run_concurrently(
        spark,
        lambda: stratified_split(
            decisions_df, "decision_id", "action", TRAIN_TEST, seed
        ),
        lambda: fit_encoder(decisions_df.select(*applications_df.columns).distinct()),
    )
    examples_df = examples_df.withColumn("features", encoder.sparse_vector(examples_df))
    model = fit_logistic(filter_splits(examples_df, "train"), "action", encoder.width)

    predictions_df = examples_df.select(
        "decision_id",
        "loan_id",
        "action",
        "split",
        model.probability().alias("p_clone"),
    )
    is_correct = (col("cloned_action") == col("action")).cast("int")
    predictions_df, metrics = stage_with_metrics(
        predictions_df.withColumn("cloned_action", (col("p_clone") > 0.5).cast("int")),
        accuracy=avg(when(col("split") == "test", is_correct)),
    )
    log.info("Test accuracy of the cloned behaviour: %s", metrics["accuracy"])
    return predictions_df.withColumn(
        "test_accuracy", lit(metrics["accuracy"]).cast("double")
    )


def propensity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged propensities with the observed approval rate, per desk and propensity band of width 0.1.

    ``max_weight`` is the largest inverse propensity, which shows where off-policy estimates will be noisy. Decisions
    without a propensity strictly between 0 and 1 are assigned to band -1.
    """
    propensity = when(has_valid_propensity(), col("p_approve")).alias("p_approve")
    decisions_df = decisions(
        read_table(spark, data_dir, "decision_log"),
        category("desk").alias("desk"),
        propensity,
    )
    band = coalesce(floor(10 * col("p_approve")).cast("int"), lit(-1))
    return decisions_df.groupBy("desk", band.alias("band")).agg(
        count("*").alias("n"),
        avg("action").alias("approval_rate"),
        avg("p_approve").alias("mean_propensity"),
        F.max(1 / action_probability(col("action"), col("p_approve"))).alias(
            "max_weight"
        ),
    )
