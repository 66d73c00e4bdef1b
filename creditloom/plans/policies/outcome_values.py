"""Evaluate policies directly on loans whose outcome is known regardless of the decision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from creditloom.functions.actions import (
    APPROVAL_THRESHOLD,
    profit_action,
    threshold_action,
)
from creditloom.functions.loan_fields import category
from creditloom.functions.rewards import realised_reward, rate_reward
from creditloom.operators.bootstrap import bootstrap_mean_intervals
from creditloom.operators.rows import deduplicate
from creditloom.operators.thresholds import totals_at_thresholds
from creditloom.plans.book import model_scores, read_policy_actions, priced_outcomes
from creditloom.sources.tables import read_loans


def _compute_policy_profits(
    spark: SparkSession, data_dir: str, columns: Sequence[Column] = ()
) -> DataFrame:
    loans = priced_outcomes(read_loans(spark, data_dir), columns)
    actions_with_outcomes = read_policy_actions(spark, data_dir).join(loans, "loan_id")
    return actions_with_outcomes.withColumn(
        "earning", realised_reward(col("policy_action"), col("gain"))
    )


def _join_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_scores(spark, data_dir).join(
        priced_outcomes(read_loans(spark, data_dir)), "loan_id"
    )


def greedy_policy_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's mean realised reward alongside an approve-all baseline.

    ``rate_value`` rewards a repaid loan with its interest rate instead of the interest amount.
    """
    rate_based_reward = rate_reward(col("target"), col("loan_amnt"), col("int_rate"))
    return (
        _compute_policy_profits(spark, data_dir)
        .groupBy("policy_id")
        .agg(
            count("*").alias("n"),
            avg("policy_action").alias("approval_rate"),
            avg("earning").alias("money_value"),
            avg(realised_reward(col("policy_action"), rate_based_reward)).alias(
                "rate_value"
            ),
            avg("gain").alias("approve_all_value"),
        )
    )


def policy_value_by_segment(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("grade", "purpose", "addr_state"),
) -> DataFrame:
    """Aggregate each policy's approvals, approved defaults and profit per loan by each segment in ``columns``."""
    return (
        _compute_policy_profits(
            spark, data_dir, [category(name).alias(name) for name in columns]
        )
        .unpivot(
            ["policy_id", "policy_action", "target", "earning"],
            list(columns),
            "segment_column",
            "segment",
        )
        .groupBy("policy_id", "segment_column", "segment")
        .agg(
            count("*").alias("n"),
            F.sum("policy_action").alias("n_approved"),
            F.sum(col("policy_action") * col("target")).alias("n_approved_defaults"),
            avg("earning").alias("money_value"),
        )
    )


def policy_value_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 1000
) -> DataFrame:
    """Compute a reproducible 95% bootstrap confidence interval for each policy's mean monetary reward."""
    intervals = bootstrap_mean_intervals(
        _compute_policy_profits(spark, data_dir),
        "policy_id",
        "loan_id",
        "earning",
        resamples,
    )
    return intervals.withColumnRenamed("mean", "money_value")


def threshold_policy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approval count and profit per loan when approving below each threshold from 1% to 99%."""
    totals = totals_at_thresholds(
        _join_scores_with_outcomes(spark, data_dir),
        ["model_id"],
        loans=lit(1),
        gain=col("gain"),
    )
    n_loans = col("loans_below") + col("loans_above")
    return totals.select(
        "model_id",
        "percent",
        n_loans.alias("n"),
        col("loans_below").alias("n_approved"),
        (col("gain_below") / n_loans).alias("money_value"),
    )


def expected_profit_policy(
    spark: SparkSession, data_dir: str, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Compare two approval rules per model: expected interest exceeding expected loss, and a fixed threshold."""
    rules = {
        "profit": profit_action(col("p_default"), col("int_rate")),
        "threshold": threshold_action(col("p_default"), threshold),
    }
    agg_exprs = [count("*").alias("n")]
    for name, action in rules.items():
        agg_exprs.append(F.sum(action).alias(f"{name}_approved"))
        agg_exprs.append(
            avg(realised_reward(action, col("gain"))).alias(f"{name}_value")
        )
    return (
        _join_scores_with_outcomes(spark, data_dir).groupBy("model_id").agg(*agg_exprs)
    )


def policy_disagreement(
    spark: SparkSession, data_dir: str, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Return the applications on which a classifier's threshold rule and a learned policy disagree.

    Every model is compared with every policy. Both sets are small and fixed, so the join fan-out per loan is bounded.
    ``advantage`` is the policy's Q-value for approving minus its Q-value for denying.
    """
    model_actions = model_scores(spark, data_dir).withColumn(
        "model_action", threshold_action(col("p_default"), threshold)
    )
    policy_actions = read_policy_actions(spark, data_dir).withColumn(
        "advantage", col("q_approve") - col("q_deny")
    )
    loan_details = read_loans(spark, data_dir).select("loan_id", "grade", "loan_status")
    disagreements = (
        model_actions.join(policy_actions, "loan_id")
        .where(col("model_action") != col("policy_action"))
        .join(deduplicate(loan_details, "loan_id", for_join=True), "loan_id", "left")
    )
    decision_columns = ["model_action", "policy_action", "p_default", "advantage"]
    return disagreements.select(
        "model_id", "policy_id", "loan_id", *decision_columns, "grade", "loan_status"
    )
