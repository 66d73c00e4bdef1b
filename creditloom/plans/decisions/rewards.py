"""Reward calculations for logged decisions and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from creditloom.functions.loan_fields import parse_numeric_features, parse_month_index
from creditloom.functions.rewards import (
    MONTHLY_DISCOUNT,
    realised_reward,
    money_gain,
    present_value,
    rate_reward,
    unit_reward,
)
from creditloom.plans.book import join_decisions_to_loans, outcomes
from creditloom.sources.tables import read_loans, read_table


def logged_decision_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged decision to its loan outcome and compute the rate, monetary, binary and normalised (per unit
    lent) rewards. Missing values are not imputed: a reward is null if any required input is null.
    """
    loans = read_loans(spark, data_dir)
    loan_outcomes = outcomes(
        loans, *parse_numeric_features(loans, ["loan_amnt", "int_rate"])
    )
    target = col("target")
    amount = col("loan_amnt")
    rate = col("int_rate")
    gains = {
        "reward_rate": rate_reward(target, amount, rate),
        "reward_money": money_gain(target, amount, rate),
        "reward_unit": unit_reward(target).cast("double"),
        "reward_normalised": try_divide(money_gain(target, amount, rate), amount),
    }
    reward_cols = (
        realised_reward(col("action"), gain).alias(name) for name, gain in gains.items()
    )
    decisions = join_decisions_to_loans(
        read_table(spark, data_dir, "decision_log"), loan_outcomes
    )
    return decisions.select("decision_id", "loan_id", "action", "target", *reward_cols)


def discounted_cashflow_reward(
    spark: SparkSession, data_dir: str, discount: float = MONTHLY_DISCOUNT
) -> DataFrame:
    """Compute each completed loan's net present value (discounted payments minus principal), in total and per unit lent.

    The total paid is treated as equal monthly instalments from the month after issue to the month of the last payment.
    """
    loans = read_loans(spark, data_dir)
    elapsed_months = parse_month_index("last_pymnt_d") - parse_month_index("issue_d")
    payment_months = (
        when(col("last_pymnt_d").isNull(), 1).otherwise(elapsed_months).alias("months")
    )
    loan_outcomes = outcomes(
        loans,
        payment_months,
        *parse_numeric_features(loans, ["loan_amnt", "total_pymnt"]),
    )
    months = when(col("months") < 1, 1).otherwise(col("months"))
    reward = present_value(col("total_pymnt"), months, discount) - col("loan_amnt")
    return loan_outcomes.select(
        "loan_id",
        "target",
        months.alias("months"),
        reward.alias("reward"),
        try_divide(reward, "loan_amnt").alias("reward_normalised"),
    )
