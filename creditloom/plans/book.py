"""Cleaned views of the input tables, shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.functions.actions import greedy_action
from creditloom.functions.labels import LabelRule, default_label, has_outcome
from creditloom.functions.loan_fields import parse_numeric_features, require_features
from creditloom.functions.numbers import finite
from creditloom.functions.rewards import money_gain
from creditloom.operators.joins import skew_aware_join
from creditloom.operators.rows import deduplicate
from creditloom.sources.tables import read_loans, read_table

HOLDOUTS = ("val", "test")


def filter_labelled(loans: DataFrame, rule: LabelRule = LabelRule.WIDE) -> DataFrame:
    """Keep rows with a known outcome and add the ``target`` label. Duplicates are not removed."""
    require_features(loans, ["loan_status"], "label loans")
    return loans.where(has_outcome(rule=rule)).withColumn(
        "target", default_label(rule=rule)
    )


def outcomes(
    loans: DataFrame,
    *columns: Column | str,
    rule: LabelRule = LabelRule.WIDE,
    for_join: bool = False,
) -> DataFrame:
    """Return one row per loan with a known outcome: ``loan_id``, ``target`` and the given columns."""
    return deduplicate(
        filter_labelled(loans, rule).select("loan_id", "target", *columns),
        "loan_id",
        for_join=for_join,
    )


def priced_outcomes(
    loans: DataFrame, columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Return outcomes with a parseable ``loan_amnt`` and ``int_rate``, adding the monetary ``gain`` from approval."""
    require_features(loans, ["loan_amnt", "int_rate"], "value loans")
    priced_df = outcomes(
        loans,
        *parse_numeric_features(loans, ["loan_amnt", "int_rate"]),
        *columns,
        for_join=True,
    )
    gain = money_gain(col("target"), col("loan_amnt"), col("int_rate"))
    return priced_df.dropna(subset=["loan_amnt", "int_rate"]).withColumn("gain", gain)


def model_scores(
    spark: SparkSession, data_dir: str, holdouts: Sequence[str] = ()
) -> DataFrame:
    """Read one valid ``p_default`` per model and loan. If ``holdouts`` is given, filter to them and keep ``holdout``."""
    scores_df = read_table(spark, data_dir, "model_scores").where(
        col("p_default").between(0, 1)
    )
    if not holdouts:
        return deduplicate(scores_df.drop("holdout"), "loan_id", "model_id")
    return deduplicate(
        scores_df.where(col("holdout").isin(*holdouts)), "loan_id", "model_id"
    )


def read_scored_outcomes(
    spark: SparkSession,
    data_dir: str,
    *columns: Column | str,
    holdouts: Sequence[str] = (),
) -> DataFrame:
    """Join model scores to loan outcomes. Each loan has one score per model, so the join key is not skewed."""
    outcomes_df = outcomes(read_loans(spark, data_dir), *columns, for_join=True)
    return model_scores(spark, data_dir, holdouts).join(outcomes_df, "loan_id")


def read_policy_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per policy and loan with finite Q-values, and add the greedy ``policy_action``."""
    scores_df = read_table(spark, data_dir, "policy_scores")
    valid_df = scores_df.where(
        finite("q_deny").isNotNull() & finite("q_approve").isNotNull()
    )
    action = greedy_action(col("q_deny"), col("q_approve"))
    return deduplicate(valid_df, "loan_id", "policy_id").withColumn(
        "policy_action", action
    )


def has_valid_action() -> Column:
    """Check whether a decision log row has a valid action: 1 (approve) or 0 (deny)."""
    return col("action").isin(0, 1)


def has_valid_propensity() -> Column:
    """Check whether the logged approval propensity is strictly between 0 and 1, so both actions are possible."""
    return (col("p_approve") > 0) & (col("p_approve") < 1)


def decisions(decision_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per valid decision: ``decision_id``, ``action`` and the given columns."""
    return deduplicate(
        decision_log.where(has_valid_action()).select(
            "decision_id", "action", *columns
        ),
        "decision_id",
    )


def join_decisions_to_loans(
    decision_log: DataFrame, loans: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join each valid decision to its loan, handling skew when one loan accounts for a large share of decisions."""
    decisions_df = decisions(decision_log, "loan_id", *columns)
    return skew_aware_join(
        decisions_df, loans, "loan_id", identity="decision_id", key_source=decision_log
    )
