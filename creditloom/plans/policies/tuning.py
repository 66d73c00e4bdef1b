"""Hyperparameter tuning for the conservative Q-learning (CQL) policy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from creditloom.functions.actions import greedy_action
from creditloom.functions.loan_fields import require_features
from creditloom.functions.rewards import realised_reward
from creditloom.models.network import Layer, forward
from creditloom.models.objectives import ConservativeQ
from creditloom.models.settings import POLICY_RATE, policy_recipe
from creditloom.operators.off_policy import decision_terms, importance_sampling
from creditloom.operators.splits import stratified_split
from creditloom.plans.book import has_valid_propensity
from creditloom.plans.decisions.transitions import REWARD_SCALINGS
from creditloom.plans.features.splits import filter_splits
from creditloom.plans.policies.learning import (
    STEPS,
    save_policy,
    load_or_create_transitions,
    train_policies,
)
from creditloom.sources import files
from creditloom.sources.tables import create_local_table
from creditloom.sources.versions import publish

SPLIT_FRACTIONS = {"test": 0.2, "val": 0.25}
RESULTS_SCHEMA = """
    run_index int, alpha double, lr double, reward_scaling string, train_loss double, val_value double,
    val_effective_n double, test_value double, is_best boolean
"""


def _estimate_off_policy_values(
    holdout_df: DataFrame, policies: Sequence[Sequence[Layer]]
) -> dict[tuple[int, str], dict]:
    """Compute importance-sampling estimates for all policies in one pass, keyed by (policy index, split)."""
    outputs = col("outputs")
    actions = (
        greedy_action(outputs[2 * i], outputs[2 * i + 1]) for i in range(len(policies))
    )
    actions_df = (
        holdout_df.where(has_valid_propensity())
        .withColumns({"outputs": forward("observation", *policies), **decision_terms()})
        .select("*", posexplode(array(*actions)).alias("policy", "policy_action"))
    )
    estimates = importance_sampling(actions_df, ["policy", "split"]).collect()
    return {(row.policy, row.split): row.asDict() for row in estimates}


def tune_conservative_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transitions_dir: str | None = None,
    alphas: Sequence[float] = (0.05, 1.0),
    rates: Sequence[float] = (POLICY_RATE, 3e-4),
    steps: int = STEPS,
) -> DataFrame:
    """Grid-search the CQL penalty weight, learning rate and reward scaling, and save the best policy.

    All configurations are trained together on 60% of the logged decisions. Regardless of reward scaling, each is
    ranked by its self-normalised importance-sampling (SNIPS) estimate of profit per decision on a 20% validation
    split. The remaining 20% provide ``test_value``, which is not used for model selection. Ties go to the lowest
    ``run_index``.
    """
    transitions = load_or_create_transitions(spark, data_dir, transitions_dir)
    require_features(transitions.rows, ["target"], "compare policies in money")
    rewards = {
        scaling: realised_reward(col("action"), transitions.gain(scaling))
        for scaling in REWARD_SCALINGS
    }
    transitions_df = transitions.rows.withColumns(
        rewards | {"gain": transitions.money_gain()}
    )
    transitions_df = stratified_split(
        transitions_df, "decision_id", "action", SPLIT_FRACTIONS, purpose="policy"
    )
    param_grid = list(product(alphas, rates, REWARD_SCALINGS))
    training_configs = [
        policy_recipe(
            ConservativeQ(alpha, reward_label=1 + REWARD_SCALINGS.index(scaling)), lr
        )
        for alpha, lr, scaling in param_grid
    ]
    histories = train_policies(
        transitions_df,
        transitions.encoder.width,
        training_configs,
        steps,
        REWARD_SCALINGS,
    )
    estimates = _estimate_off_policy_values(
        filter_splits(transitions_df, "val", "test"),
        [history[-1].layers() for history in histories],
    )

    results = [
        {
            "run_index": i + 1,
            **dict(zip(("alpha", "lr", "reward_scaling"), hyperparams)),
            "train_loss": history[-1].mean_losses()["loss"],
            "val_value": estimates.get((i, "val"), {}).get("snips_value"),
            "val_effective_n": estimates.get((i, "val"), {}).get("effective_n"),
            "test_value": estimates.get((i, "test"), {}).get("snips_value"),
        }
        for i, (hyperparams, history) in enumerate(zip(param_grid, histories))
    ]
    best_run = max(
        results,
        key=lambda result: (
            result["val_value"] is not None,
            result["val_value"],
            -result["run_index"],
        ),
    )
    with publish(spark, output_dir) as folder:
        save_policy(spark, transitions, histories[best_run["run_index"] - 1], folder)
        files.write_json(
            spark, f"{folder}/tuning_results.json", {"best": best_run, "runs": results}
        )
    return create_local_table(
        spark,
        [result | {"is_best": result is best_run} for result in results],
        RESULTS_SCHEMA,
    )
