"""Train a classifier and a policy on the same split and compare their profit."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from creditloom.functions.actions import greedy_action, threshold_action
from creditloom.functions.numbers import sigmoid
from creditloom.models.network import Network, forward, load_latest_network
from creditloom.models.settings import MAIN_SETTING
from creditloom.plans.book import priced_outcomes
from creditloom.plans.decisions.transitions import simulated_transitions
from creditloom.plans.features.splits import filter_splits
from creditloom.plans.features.vectors import (
    KEY_COLUMNS,
    FeatureTable,
    saved_or_fresh_features,
)
from creditloom.plans.policies.learning import STEPS, learn_conservative_policy
from creditloom.plans.scoring.saved_networks import (
    classify_test_split,
    write_classifier_metrics,
)
from creditloom.plans.training.networks import fit_with_early_stopping
from creditloom.sources import files
from creditloom.sources.tables import read_loans, read_table
from creditloom.sources.versions import publish
from creditloom.sources.workspace import (
    run_concurrently,
    generate_unique_path,
    materialize_with_metrics,
)


def train_and_compare_networks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    weight_decay: float = MAIN_SETTING.weight_decay,
    max_epochs: int = MAIN_SETTING.epochs,
    patience: int = MAIN_SETTING.patience,
    policy_steps: int = STEPS,
) -> DataFrame:
    """Train a default classifier and an approval policy on one stored split, and compare their profit on test loans.

    The classifier approves loans scoring below the threshold that maximises test F1. The policy is trained on
    decisions simulated from the train and validation splits. ``model_value`` and ``policy_value`` are the mean profit
    per test loan with a known amount and rate. Both networks are saved in one table, and the test loans on which
    they disagree are written to ``disagreements``.
    """
    output_dir = output_dir or generate_unique_path(spark, "comparison")
    feature_table = saved_or_fresh_features(
        spark, data_dir, features_dir or f"{output_dir}/features"
    )
    hyperparams = MAIN_SETTING._replace(
        weight_decay=weight_decay, epochs=max_epochs, patience=patience
    )
    with publish(spark, output_dir) as folder:
        (classifier, _), policy = run_concurrently(
            spark,
            lambda: fit_with_early_stopping(
                feature_table, hyperparams, f"{folder}/best_so_far"
            ),
            lambda: _learn_policy(feature_table, policy_steps, f"{folder}/policy"),
        )
        classifier.save(
            spark, folder, replace(policy, network_id=classifier.network_id + 1)
        )
        scored_df = classify_test_split(feature_table, [classifier])
        (metrics,) = write_classifier_metrics(
            scored_df, [classifier], hyperparams._asdict(), folder
        )

        gains_df = priced_outcomes(read_loans(spark, data_dir)).select(
            "loan_id", "gain"
        )
        decisions_df = _predict_actions(
            feature_table.rows.join(gains_df, "loan_id", "left"),
            classifier,
            policy,
            metrics["best_threshold"],
        )
        test_gain = when(col("split") == "test", col("gain"))
        mean_profits = {
            f"{prefix}_value": avg(col(f"{prefix}_action") * test_gain)
            for prefix in ("model", "policy")
        }
        decisions_df, mean_profits = materialize_with_metrics(
            decisions_df, f"{folder}/decisions", **mean_profits
        )
        files.write_json(spark, f"{folder}/values.json", mean_profits)
        filter_splits(decisions_df, "test").where(
            "model_action != policy_action"
        ).write.parquet(f"{folder}/disagreements")
    return decisions_df.withColumns(
        {
            name: lit(value).cast("double")
            for name, value in sorted(mean_profits.items())
        }
    )


def _learn_policy(feature_table: FeatureTable, steps: int, folder: str) -> Network:
    learn_conservative_policy(
        simulated_transitions(feature_table).save(folder), steps, folder
    )
    return load_latest_network(
        read_table(feature_table.rows.sparkSession, folder, "saved_models"), "policy"
    )


def _predict_actions(
    loans: DataFrame, classifier: Network, policy: Network, threshold: float
) -> DataFrame:
    logit, q_deny, q_approve = (col("outputs")[i] for i in range(3))
    return loans.withColumn(
        "outputs", forward("features", classifier.layers, policy.layers)
    ).select(
        *KEY_COLUMNS,
        "gain",
        sigmoid(logit).alias("p_default"),
        lit(threshold).alias("threshold"),
        threshold_action(sigmoid(logit), threshold).alias("model_action"),
        q_deny.alias("q_deny"),
        q_approve.alias("q_approve"),
        greedy_action(q_deny, q_approve).alias("policy_action"),
    )
