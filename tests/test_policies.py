"""Tests for policy training and policy value confidence intervals."""

from __future__ import annotations

import inspect
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from creditloom import jobs
from creditloom.plans.decisions.transitions import Transitions
from creditloom.plans.policies import sql
from creditloom.plans.policies.learning import load_or_create_transitions
from creditloom.sources.files import read_json
from creditloom.sources.versions import get_current_version, publish
from tests import brute_force, odd_book
from tests.tables import NAN, DataFolder, index_by_key, day, records, run_sql


@pytest.fixture(scope="module")
def coin_flip_dir(spark, tmp_path_factory):
    """Create edge-case loans with random logged actions, so a policy can learn only from the rewards."""
    rng = Random(4)
    data = DataFolder(tmp_path_factory.mktemp("coin_flips"))
    data.add("loans", odd_book.loans(rng, 3000))
    decisions = [
        (key, key, "core", None, day(0), rng.randrange(2), 0.5 if key % 50 else NAN)
        for key in range(3010)
    ]
    return data.add("decision_log", decisions + decisions[:20])


def conservative_loss(pdf, q_deny, q_approve) -> float:
    q_logged = np.where(pdf.logged_action == 1, q_approve, q_deny)
    error = np.abs(q_logged - pdf.logged_reward)
    return np.mean(
        np.where(error < 1, error**2 / 2, error - 0.5)
        + np.logaddexp(q_deny, q_approve)
        - q_logged
    )


def test_conservative_policy(spark, sample_dir, output):
    data_dir = sample_dir("sf0.01")
    pdf = jobs.train_conservative_policy(spark, data_dir, output).toPandas()
    version_dir = get_current_version(spark, output)
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    brute_force.assert_stratified(pdf.to_dict("records"), "logged_action", test=5)
    q_grid = np.linspace(-1, 1, 41)
    baseline_loss = min(
        conservative_loss(train, q_deny, q_approve)
        for q_deny in q_grid
        for q_approve in q_grid
    )
    assert (
        conservative_loss(train, train.q_deny, train.q_approve) < baseline_loss - 0.01
    )

    loans = brute_force.read_labelled_loans(data_dir)
    inputs = brute_force.fit_inputs(loans.values(), ["loan_amnt", "int_rate"], [])
    amount, rate = brute_force.to_matrix(
        brute_force.encode(loans[loan_id], inputs) for loan_id in pdf.loan_id
    ).T
    gain = np.where(
        [loans[loan_id]["target"] for loan_id in pdf.loan_id], -amount, rate
    )
    assert (pdf.policy_action == (pdf.q_approve > pdf.q_deny)).all()
    assert np.allclose(pdf.logged_reward, pdf.logged_action * gain)
    assert np.allclose(pdf.policy_reward, pdf.policy_action * gain)
    metrics = read_json(spark, f"{version_dir}/offline_rl_metrics.json")
    assert metrics == {"expected_reward_test": pytest.approx(test.policy_reward.mean())}

    reloaded = index_by_key(
        jobs.decide_with_saved_policy(spark, data_dir, models_dir=output), "loan_id"
    )
    assert np.allclose(
        pdf.q_approve, [reloaded[loan_id]["q_approve"] for loan_id in pdf.loan_id]
    )
    assert [
        row.status for row in jobs.loss_identity_audit(spark, version_dir).collect()
    ] == ["ok"] * 5
    assert (
        jobs.read_training_logs(spark, version_dir).agg(F.max("step")).first()[0]
        >= 10_000
    )
    gradients = jobs.gradient_log_summary(spark, version_dir).collect()
    assert len(gradients) == 6 and all(
        row.grad_min < row.grad_mean < row.grad_max for row in gradients
    )


def test_conservative_policy_beats_constant_baselines_on_large_holdout(
    spark, sample_dir
):
    test = (
        jobs.train_conservative_policy(spark, sample_dir("sf0.1"))
        .where("split = 'test'")
        .toPandas()
    )
    q_grid = np.linspace(-1, 1, 41)
    baseline_loss = min(
        conservative_loss(test, q_deny, q_approve)
        for q_deny in q_grid
        for q_approve in q_grid
    )
    assert len(test) >= 4000
    assert conservative_loss(test, test.q_deny, test.q_approve) < baseline_loss - 0.1


def test_tuning_and_training_have_same_default_steps():
    train_sig, tune_sig = map(
        inspect.signature,
        (jobs.train_conservative_policy, jobs.tune_conservative_policy),
    )
    assert (
        tune_sig.parameters["steps"].default
        == train_sig.parameters["steps"].default
        == 10_000
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.train_implicit_q_policy,
        jobs.train_policy_on_simulated_decisions,
        partial(
            jobs.train_conservative_policy,
            alpha=0.05,
            lr=3e-4,
            reward_scaling="per_unit",
        ),
    ],
)
def test_policy_reward_exceeds_logged_reward_on_holdout(
    spark, coin_flip_dir, output, job
):
    test = (
        job(spark, coin_flip_dir, output, steps=1000).where("split = 'test'").toPandas()
    )
    assert test.policy_reward.mean() > test.logged_reward.mean()
    reloaded = index_by_key(
        jobs.decide_with_saved_policy(spark, coin_flip_dir, models_dir=output),
        "loan_id",
    )
    assert list(test.policy_action) == [
        reloaded[loan_id]["action"] for loan_id in test.loan_id
    ]


def test_stored_transitions_without_outcomes_report_approval_rate(
    spark, odd_dir, data, tmp_path, output
):
    logged = load_or_create_transitions(spark, odd_dir, None)
    transitions_dir = str(tmp_path / "transitions")
    with publish(spark, transitions_dir) as version_dir:
        Transitions(logged.rows.drop("target"), logged.encoder).save(version_dir)
    pdf = jobs.train_conservative_policy(
        spark, data.path, output, transitions_dir, steps=5
    ).toPandas()
    metrics = read_json(
        spark, f"{get_current_version(spark, output)}/offline_rl_metrics.json"
    )
    assert metrics == {
        "avg_action_test": pytest.approx(pdf[pdf.split == "test"].policy_action.mean())
    }

    with publish(spark, transitions_dir) as version_dir:
        Transitions(
            logged.rows.withColumn("terminal", col("decision_id") > 50), logged.encoder
        ).save(version_dir)
    with pytest.raises(Exception, match="not terminal"):
        jobs.train_conservative_policy(
            spark, data.path, output, transitions_dir, steps=5
        )


def test_tuning_saves_policy_more_profitable_than_logging_policy(
    spark, coin_flip_dir, output
):
    runs = records(
        jobs.tune_conservative_policy(
            spark, coin_flip_dir, output, rates=[3e-4], steps=300
        )
    )
    (best_run,) = (run for run in runs if run["is_best"])
    assert len(runs) == 6 and best_run["val_value"] == max(
        run["val_value"] for run in runs
    )
    assert best_run["reward_scaling"] != "standardised"

    actions = index_by_key(
        jobs.decide_with_saved_policy(spark, coin_flip_dir, models_dir=output),
        "loan_id",
    )
    gains = {
        key: brute_force.money_gain(loan) or 0
        for key, loan in brute_force.read_labelled_loans(coin_flip_dir).items()
    }
    random_policy_value = np.mean(list(gains.values())) / 2
    assert (
        np.mean([actions[key]["action"] * gain for key, gain in gains.items()])
        > random_policy_value + 500
    )
    assert best_run["test_value"] > random_policy_value + 500


def test_confidence_intervals_contain_exact_values(spark, odd_dir):
    intervals = index_by_key(jobs.policy_value_intervals(spark, odd_dir), "policy_id")
    for expected in run_sql(sql.GREEDY_POLICY_VALUE, odd_dir).to_pylist():
        row = intervals.pop(expected["policy_id"])
        assert (row["n"], row["money_value"]) == (
            expected["n"],
            pytest.approx(expected["money_value"]),
        )
        assert row["ci_low"] <= row["money_value"] <= row["ci_high"]
        assert (row["ci_low"] < row["ci_high"]) == (expected["approval_rate"] > 0)
    assert not intervals
