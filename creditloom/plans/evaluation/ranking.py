"""Risk ranking metrics: ROC-AUC and score deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from creditloom.functions.loan_fields import category
from creditloom.operators.ranking import add_row_numbers
from creditloom.operators.roc import roc_auc, sketched_roc_auc
from creditloom.plans.book import HOLDOUTS, read_scored_outcomes


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC separately on the validation and test sets."""
    return roc_auc(
        read_scored_outcomes(spark, data_dir, holdouts=HOLDOUTS),
        ["model_id", "holdout"],
    )


def roc_auc_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC, mean score and default rate per model and state."""
    scored_df = read_scored_outcomes(
        spark, data_dir, category("addr_state").alias("addr_state")
    )
    n = col("n_paid") + col("n_default")
    return roc_auc(
        scored_df, ["model_id", "addr_state"], scores=col("p_default")
    ).select(
        "model_id",
        "addr_state",
        n.alias("n"),
        (col("scores") / n).alias("mean_score"),
        (col("n_default") / n).alias("default_rate"),
        "auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every model's ROC-AUC to within 0.002, without sorting or shuffling by score."""
    return sketched_roc_auc(
        read_scored_outcomes(spark, data_dir), ["model_id"]
    ).withColumnRenamed("auc", "auc_estimate")


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates per model and score decile to check calibration.

    Ties are broken by loan id, so deciles differ in size by at most one loan even for a constant model.
    """
    ranked_df = add_row_numbers(
        read_scored_outcomes(spark, data_dir),
        ["p_default", "loan_id"],
        within=["model_id"],
    )
    return ranked_df.groupBy(
        "model_id", expr("int(10 * place DIV group_rows) + 1").alias("decile")
    ).agg(
        count("*").alias("n"),
        F.min("p_default").alias("min_score"),
        F.max("p_default").alias("max_score"),
        avg("p_default").alias("mean_score"),
        avg("target").alias("default_rate"),
    )
