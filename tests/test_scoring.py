"""Tests comparing saved network scoring with a row-by-row Python reference implementation."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from creditloom import jobs
from creditloom.sources.files import read_json
from creditloom.sources.versions import get_current_version
from tests import brute_force, odd_book
from tests.tables import assert_same_rows, index_by_key, records


@pytest.fixture
def networks(odd_dir):
    return {
        network["network_id"]: network
        for network in brute_force.table(odd_dir, "saved_models")
    }


def test_classifier_scores_match_reference(spark, odd_dir, networks, output):
    expected = [
        {
            "network_id": network_id,
            "loan_id": loan_id,
            "p_default": brute_force.default_probability(loan, networks[network_id]),
        }
        for loan_id, loan in brute_force.read_distinct_loans(odd_dir).items()
        for network_id in (4, 9)
    ]
    assert_same_rows(
        records(jobs.score_saved_classifiers(spark, odd_dir, output)), expected
    )
    assert (
        spark.read.parquet(
            f"{get_current_version(spark, output)}/scores/network_id=4"
        ).count()
        == odd_book.NUM_LOANS
    )


def test_network_batch_size_does_not_affect_scores_or_metrics(
    spark, odd_dir, monkeypatch
):
    expected = [
        records(job(spark, odd_dir))
        for job in (jobs.score_saved_classifiers, jobs.evaluate_saved_classifiers)
    ]
    monkeypatch.setattr("creditloom.models.network.NETWORKS_PER_PASS", 1)
    assert_same_rows(records(jobs.score_saved_classifiers(spark, odd_dir)), expected[0])
    assert_same_rows(
        records(jobs.evaluate_saved_classifiers(spark, odd_dir)), expected[1]
    )


def test_policy_decisions_match_reference(spark, odd_dir, networks):
    decisions = index_by_key(jobs.decide_with_saved_policy(spark, odd_dir), "loan_id")
    assert len(decisions) == odd_book.NUM_LOANS
    for loan_id, loan in brute_force.read_distinct_loans(odd_dir).items():
        q_deny, q_approve = brute_force.compute_network_outputs(loan, networks[12])
        assert list(decisions[loan_id].values()) == pytest.approx(
            [12, loan_id, q_deny, q_approve, int(q_approve > q_deny)]
        )


def test_evaluation_metrics_match_reference(spark, odd_dir, networks, output):
    actual = index_by_key(
        jobs.evaluate_saved_classifiers(spark, odd_dir, output), "network_id"
    )
    loans = brute_force.read_labelled_loans(odd_dir).values()
    targets = [loan["target"] for loan in loans]
    assert {
        network_id: (row["hidden_dims"], row["n"]) for network_id, row in actual.items()
    } == {
        4: ([], len(loans)),
        9: ([6, 4], len(loans)),
    }
    for network_id, row in actual.items():
        scores = [
            brute_force.default_probability(loan, networks[network_id])
            for loan in loans
        ]
        f1_scores = [
            brute_force.f1(scores, targets, percent / 100) for percent in range(1, 100)
        ]
        expected = [
            brute_force.auc(scores, targets),
            max(f1_scores),
            (np.argmax(f1_scores) + 1) / 100,
        ]
        saved_metrics = read_json(
            spark,
            f"{get_current_version(spark, output)}/experiments/{network_id}/final_best_metrics.json",
        )
        for metrics in (row, saved_metrics):
            assert [
                metrics[name] for name in ("test_auc", "test_f1", "best_threshold")
            ] == pytest.approx(expected)


def test_classifier_policy_comparison_matches_reference(spark, odd_dir, networks):
    rows_by_actions = defaultdict(list)
    for loan in brute_force.read_labelled_loans(odd_dir).values():
        if (gain := brute_force.money_gain(loan)) is not None:
            score = brute_force.default_probability(loan, networks[9])
            q_deny, q_approve = brute_force.compute_network_outputs(loan, networks[12])
            rows_by_actions[int(score < 0.5), int(q_approve > q_deny)].append(
                (score, loan["target"], gain)
            )
    actual = {
        row[:2]: row[2:]
        for row in jobs.compare_saved_networks(spark, odd_dir, threshold=0.5).collect()
    }
    assert actual == {
        actions: pytest.approx((len(rows), *np.mean(rows, axis=0)))
        for actions, rows in rows_by_actions.items()
    }


def test_approx_auc_is_close_to_exact_auc(spark, odd_dir):
    loans = brute_force.read_labelled_loans(odd_dir)
    scores_by_model = defaultdict(dict)
    for loan_id, model_id, _, score in map(
        dict.values, brute_force.table(odd_dir, "model_scores")
    ):
        if loan_id in loans and score is not None and 0 <= score <= 1:
            scores_by_model[model_id][loan_id] = (score, loans[loan_id]["target"])
    actual = index_by_key(jobs.approx_roc_auc(spark, odd_dir), "model_id")
    assert actual.keys() == scores_by_model.keys()
    for model_id, pairs in scores_by_model.items():
        scores, targets = zip(*pairs.values())
        expected = [
            model_id,
            targets.count(0),
            targets.count(1),
            brute_force.auc(scores, targets),
        ]
        assert list(actual[model_id].values()) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize(
    "job",
    [
        jobs.apply_saved_preprocessing,
        jobs.score_saved_classifiers,
        jobs.evaluate_saved_classifiers,
        jobs.decide_with_saved_policy,
        jobs.stream_score_loans,
    ],
)
def test_raises_when_required_network_is_missing(spark, data, job):
    data.add("loans", [{"loan_id": 1}])
    with pytest.raises(LookupError, match="No saved (classifier|policy)"):
        job(spark, data.add("saved_models", []))


def test_raises_when_source_columns_are_missing(spark, data):
    data.add("saved_models", odd_book.saved_models(Random(1)))
    with pytest.raises(ValueError, match="lacks annual_inc, purpose"):
        jobs.apply_saved_preprocessing(
            spark,
            data.add("loans", [{"loan_id": 1}], without=["purpose", "annual_inc"]),
        )
