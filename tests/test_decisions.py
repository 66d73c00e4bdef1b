"""Tests for decision datasets and the behaviour policies that generate them."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from creditloom import jobs
from creditloom.sources.files import read_json
from creditloom.sources.versions import get_current_version
from tests import brute_force, odd_book
from tests.tables import NAN, index_by_key, day, records


def assert_actions_match_probabilities(pdf) -> None:
    std_dev = np.sqrt((pdf.p_approve * (1 - pdf.p_approve)).sum())
    assert pdf.action.sum() == pytest.approx(pdf.p_approve.sum(), abs=5 * std_dev)


def test_decision_dataset(spark, odd_dir, output):
    dataset_df = jobs.build_decision_dataset(spark, odd_dir, output)
    rows = index_by_key(dataset_df, "loan_id")
    loans = brute_force.read_labelled_loans(odd_dir)
    inputs = brute_force.fit_inputs(loans.values())
    assert rows.keys() == loans.keys()
    for loan_id, row in rows.items():
        observation = brute_force.encode(loans[loan_id], inputs)
        assert row["observation"] == pytest.approx(observation)
        assert row["reward"] == pytest.approx(
            row["action"] * (-observation[0] if row["target"] else observation[2])
        )
        assert row["terminal"] and 0.01 <= row["p_approve"] <= 0.99
    pdf = dataset_df.toPandas()
    assert_actions_match_probabilities(pdf)
    assert brute_force.auc(-pdf.p_approve, pdf.target) > brute_force.auc(
        pdf.observation.str[2], pdf.target
    )
    assert len(
        read_json(spark, f"{get_current_version(spark, output)}/feature_names.json")
    ) == len(inputs)


def test_decision_dataset_excludes_saved_test_split(spark, odd_dir, output):
    splits = index_by_key(jobs.prepare_features(spark, odd_dir, output), "loan_id")
    dataset = index_by_key(
        jobs.build_decision_dataset(spark, odd_dir, features_dir=output), "loan_id"
    )
    assert dataset.keys() == {
        loan_id for loan_id, row in splits.items() if row["split"] != "test"
    }


def test_behaviour_policy_falls_back_to_target_mean(spark, data):
    data.add(
        "loans",
        [
            loan | {"loan_status": "Fully Paid"}
            for loan in odd_book.loans(Random(1), 30)
        ],
    )
    assert [
        row.p_approve for row in jobs.build_decision_dataset(spark, data.path).collect()
    ] == [0.99] * 30
    assert (
        jobs.build_decision_dataset(spark, data.path, smoothing=0.5).first().p_approve
        == 0.75
    )


def test_missing_interest_rate_column(spark, data):
    data.add("loans", odd_book.loans(Random(1), 30), without=["int_rate"])
    with pytest.raises(ValueError, match="lack int_rate"):
        jobs.build_decision_dataset(spark, data.path)
    transitions = records(jobs.build_approve_all_transitions(spark, data.path))
    assert {
        (row["target"], row["reward"], len(row["state_numbers"])) for row in transitions
    } == {(0, 1, 7), (1, 0, 7)}


def test_sampled_actions_are_unbiased_independent_and_deterministic(spark, data):
    scores = [
        (loan_id, model_id, None, loan_id % 11 / 10)
        for loan_id in range(22_000)
        for model_id in (1, 2)
    ]
    data.add(
        "model_scores",
        [*scores[:500], (-1, 1, None, NAN), (-2, 1, None, -1.0), (-3, 1, None, None)],
    )
    initial_pdf = jobs.sample_behaviour_actions(spark, data.path).toPandas()
    full_pdf = jobs.sample_behaviour_actions(
        spark, data.add("model_scores", scores)
    ).toPandas()
    assert len(initial_pdf) == len(initial_pdf.merge(full_pdf)) == 500 and len(
        full_pdf
    ) == len(scores)
    assert (full_pdf.p_approve.min(), full_pdf.p_approve.max()) == (0.01, 0.99)
    for _, group_pdf in full_pdf.groupby(["model_id", "p_approve"]):
        assert_actions_match_probabilities(group_pdf)
    equiprobable_actions = full_pdf[full_pdf.p_approve == 0.5].pivot(
        index="loan_id", columns="model_id", values="action"
    )
    assert abs(equiprobable_actions[1].corr(equiprobable_actions[2])) < 0.1


def test_behaviour_cloning_beats_majority_class_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    rows = index_by_key(jobs.clone_logged_behaviour(spark, data_dir), "decision_id")
    decisions = brute_force.table(data_dir, "decision_log")
    loans = brute_force.read_distinct_loans(data_dir)
    assert rows.keys() == {
        row["decision_id"]
        for row in decisions
        if row["action"] in (0, 1) and row["loan_id"] in loans
    }
    brute_force.assert_stratified(list(rows.values()), "action", test=5)
    assert all(row["cloned_action"] == (row["p_clone"] > 0.5) for row in rows.values())

    test_rows = [row for row in rows.values() if row["split"] == "test"]
    (accuracy,), approval_rate = {
        row["test_accuracy"] for row in rows.values()
    }, np.mean([row["action"] for row in test_rows])
    assert accuracy == pytest.approx(
        np.mean([row["action"] == row["cloned_action"] for row in test_rows])
    )
    assert accuracy > max(approval_rate, 1 - approval_rate)


def test_behaviour_cloning_learns_threshold_rule_and_requires_both_actions(spark, data):
    loans = odd_book.loans(Random(1))
    dti_by_loan = {
        loan["loan_id"]: brute_force.parse_numeric_feature(loan, "dti")
        for loan in loans
    }
    decisions = [
        {
            "decision_id": loan_id,
            "loan_id": loan_id,
            "received_at": day(0),
            "action": int((dti or 0) < 25),
        }
        for loan_id, dti in dti_by_loan.items()
    ]
    data.add("loans", loans + loans[:9])
    with pytest.raises(ValueError, match="action must take both"):
        jobs.clone_logged_behaviour(
            spark, data.add("decision_log", [row for row in decisions if row["action"]])
        )
    assert (
        jobs.clone_logged_behaviour(spark, data.add("decision_log", decisions))
        .first()
        .test_accuracy
        > 0.9
    )
