"""Train approval policies on logged decisions with offline reinforcement learning."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, raise_error, when

from creditloom.functions.actions import greedy_action
from creditloom.functions.numbers import sigmoid
from creditloom.functions.rewards import realised_reward
from creditloom.models.minibatch import TrainingConfig
from creditloom.models.network import Layer, Network, forward
from creditloom.models.objectives import ConservativeQ, ImplicitQ
from creditloom.models.settings import POLICY_RATE, policy_recipe
from creditloom.models.trainer import Epoch, Fit, sharded, train
from creditloom.operators.splits import TRAIN_TEST, stratified_split
from creditloom.plans.decisions.transitions import (
    Transitions,
    decision_dataset,
    logged_transitions,
)
from creditloom.plans.experiments.training_logs import (
    GRADIENT_FILE_SUFFIX,
    write_log_files,
)
from creditloom.plans.features.splits import filter_splits
from creditloom.sources import files
from creditloom.sources.tables import read_loans, read_table
from creditloom.sources.versions import get_current_version, publish
from creditloom.sources.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

EPOCHS = 5
STEPS = 10_000
LOGGED_COLUMNS = ("decision_id", "loan_id", "logged_action", "logged_reward", "split")


def load_or_create_transitions(
    spark: SparkSession, data_dir: str, transitions_dir: str | None
) -> Transitions:
    """Load transitions from ``transitions_dir``. If none exist, build them from the decision log and save them."""
    if current_version := get_current_version(spark, transitions_dir):
        return Transitions.load(spark, current_version)
    transitions = logged_transitions(
        read_table(spark, data_dir, "decision_log"), read_loans(spark, data_dir)
    )
    with publish(spark, transitions_dir) as version_dir:
        return transitions.save(version_dir)


def train_policies(
    df: DataFrame,
    n_features: int,
    configs: Sequence[TrainingConfig],
    steps: int,
    reward_columns: Sequence[str] = ("reward",),
) -> list[Sequence[Fit]]:
    """Train on the 'train' split for at least ``steps`` sequential updates and one pass. Return the per-epoch fits."""
    terminal_observation = when(col("terminal"), col("observation")).otherwise(
        raise_error(
            "Policies are learned from one-step decisions, but a transition is not terminal"
        )
    )
    examples = filter_splits(df, "train").withColumn("features", terminal_observation)
    epoch = Epoch(
        passes=1 / EPOCHS, min_steps=math.ceil(steps / EPOCHS), watch_gradients=True
    )
    rows_per_epoch = epoch.min_steps * configs[0].batch_size
    with sharded(
        examples, "decision_id", ["action", *reward_columns], n_features, rows_per_epoch
    ) as shards:
        return list(zip(*train(shards, configs, EPOCHS, epoch)))


def save_policy(
    spark: SparkSession,
    transitions: Transitions,
    history: Sequence[Fit],
    version_dir: str,
) -> None:
    """Save the final network, truncated to its two action outputs, with the training config and per-epoch logs."""
    *hidden, head = history[-1].layers()
    Network(
        1,
        "policy",
        transitions.encoder,
        [*hidden, Layer(head.weight[:2], head.bias[:2])],
    ).save(spark, version_dir)
    config = history[-1].recipe
    files.write_json(
        spark,
        f"{version_dir}/params.json",
        {"method": type(config.objective).__name__, **asdict(config)},
    )

    logs = defaultdict(list)
    for fit, global_step in zip(
        history, accumulate(fit.totals["steps"] for fit in history)
    ):
        sample_time, update_time = (
            fit.totals[f"{phase}_seconds"] / fit.totals["steps"]
            for phase in ("sample", "update")
        )
        timings = {
            "time_sample_batch": sample_time,
            "time_algorithm_update": update_time,
            "time_step": sample_time + update_time,
        }
        log.info("Epoch %d: %s", fit.epoch, fit.mean_losses())
        for name, value in (fit.mean_losses() | timings).items():
            logs[f"{name}.csv"].append((fit.epoch, global_step, value))
        for tensor_name, statistics in fit.gradient_statistics().items():
            logs[tensor_name + GRADIENT_FILE_SUFFIX].append(
                (fit.epoch, global_step, *statistics)
            )
    write_log_files(spark, f"{version_dir}/training_logs/1", logs)


def learn_policy(
    transitions: Transitions, config: TrainingConfig, steps: int, version_dir: str
) -> DataFrame:
    """Train a policy on 80% of the decisions, save it, and evaluate it on the remaining 20%.

    Returns every decision with the network ``outputs``, the ``policy_action`` and the resulting ``policy_reward``.
    Without outcomes the reward is null, and the metrics file reports the approval rate instead of the mean reward.
    """
    spark = transitions.rows.sparkSession
    splits = stratified_split(
        transitions.rows, "decision_id", "action", TRAIN_TEST, purpose="policy"
    )
    (history,) = train_policies(splits, transitions.encoder.width, [config], steps)
    save_policy(spark, transitions, history, version_dir)

    if transitions.has_outcomes:
        reward = realised_reward(col("policy_action"), transitions.gain())
        metric_name = "expected_reward_test"
        metric_column = "policy_reward"
    else:
        reward = lit(None).cast("double")
        metric_name = "avg_action_test"
        metric_column = "policy_action"
    decisions = (
        splits.withColumnsRenamed(
            {"action": "logged_action", "reward": "logged_reward"}
        )
        .withColumn("outputs", forward("observation", history[-1].layers()))
        .withColumn(
            "policy_action", greedy_action(col("outputs")[0], col("outputs")[1])
        )
        .select(
            *LOGGED_COLUMNS, "outputs", "policy_action", reward.alias("policy_reward")
        )
    )
    test_mean = avg(when(col("split") == "test", col(metric_column)))
    decisions, metrics = materialize_with_metrics(
        decisions, f"{version_dir}/decisions", **{metric_name: test_mean}
    )
    files.write_json(spark, f"{version_dir}/offline_rl_metrics.json", metrics)
    return decisions


def learn_conservative_policy(
    transitions: Transitions,
    steps: int,
    version_dir: str,
    alpha: float = 1.0,
    lr: float = POLICY_RATE,
) -> DataFrame:
    decisions = learn_policy(
        transitions, policy_recipe(ConservativeQ(alpha), lr), steps, version_dir
    )
    q_values = col("outputs")[0].alias("q_deny"), col("outputs")[1].alias("q_approve")
    return decisions.select(
        *LOGGED_COLUMNS, *q_values, "policy_action", "policy_reward"
    )


def train_conservative_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transitions_dir: str | None = None,
    steps: int = STEPS,
    alpha: float = 1.0,
    lr: float = POLICY_RATE,
    reward_scaling: str = "standardised",
) -> DataFrame:
    """Train a conservative Q-learning (CQL) approval policy on logged decisions, save it and evaluate it on a holdout.

    The loss is the Huber loss on the logged action's Q-value plus a penalty, weighted by ``alpha``, on the other
    action's Q-value. The penalty keeps the policy close to actions supported by the log. By default rewards are
    standardised rather than monetary; use ``tune_conservative_policy`` to find more profitable hyperparameters.
    """
    transitions = load_or_create_transitions(spark, data_dir, transitions_dir).rescaled(
        reward_scaling
    )
    with publish(spark, output_dir) as version_dir:
        return learn_conservative_policy(transitions, steps, version_dir, alpha, lr)


def train_policy_on_simulated_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    steps: int = STEPS,
) -> DataFrame:
    """Train a CQL policy on simulated decisions from ``build_decision_dataset`` when there is no decision log."""
    with publish(spark, output_dir) as version_dir:
        transitions = decision_dataset(spark, data_dir, features_dir).save(version_dir)
        return learn_conservative_policy(transitions, steps, version_dir).drop(
            "decision_id"
        )


def train_implicit_q_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transitions_dir: str | None = None,
    steps: int = STEPS,
    lr: float = 3e-4,
) -> DataFrame:
    """Train an implicit Q-learning (IQL) approval policy on logged decisions, as an alternative to CQL.

    IQL never queries the Q-value of an action that was not logged. It uses the same transitions, rewards and split as
    ``train_conservative_policy``, so results are comparable row by row. ``p_policy`` is the approval probability.
    """
    transitions = load_or_create_transitions(spark, data_dir, transitions_dir)
    with publish(spark, output_dir) as version_dir:
        decisions = learn_policy(
            transitions, policy_recipe(ImplicitQ(), lr, outputs=5), steps, version_dir
        )
    outputs = col("outputs")
    value_columns = (
        outputs[index].alias(name)
        for index, name in enumerate(("q_deny", "q_approve", "state_value"), 2)
    )
    p_policy = sigmoid(outputs[1] - outputs[0]).alias("p_policy")
    return decisions.select(
        *LOGGED_COLUMNS, *value_columns, p_policy, "policy_action", "policy_reward"
    )
