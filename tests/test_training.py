"""Tests for training jobs: holdout performance, consistency of results with saved artifacts, and resuming runs."""

from __future__ import annotations

import numpy as np
import pytest

from creditloom import jobs
from creditloom.sources.files import read_json
from creditloom.sources.versions import get_current_version, list_published_versions
from tests import brute_force
from tests.tables import index_by_key, records


@pytest.fixture(scope="module")
def book_dir(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def features_dir(spark, book_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features"))
    jobs.prepare_features(spark, book_dir, path)
    return path


def assert_model_quality_and_artifacts(
    spark, rows: list[dict], book_dir: str, version_dir: str
) -> None:
    loans, (network,) = brute_force.read_distinct_loans(book_dir), brute_force.table(
        version_dir, "saved_models"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    scores, targets = (
        np.array([row[name] for row in test_rows]) for name in ("p_default", "target")
    )
    interest_rates = [
        brute_force.encode(loans[row["loan_id"]], network["inputs"])[2]
        for row in test_rows
    ]
    base_rate = np.mean([row["target"] for row in rows if row["split"] == "train"])
    assert brute_force.auc(scores, targets) > brute_force.auc(interest_rates, targets)
    assert (
        np.log(np.abs(1 - targets - scores)).mean()
        > np.log(np.abs(1 - targets - base_rate)).mean()
    )

    saved_model_scores = [
        brute_force.default_probability(loans[row["loan_id"]], network)
        for row in test_rows[:20]
    ]
    assert scores[:20] == pytest.approx(saved_model_scores)
    metrics = {
        "test_auc": brute_force.auc(scores, targets),
        "test_f1": brute_force.f1(scores, targets),
    }
    assert read_json(spark, f"{version_dir}/metrics.json") == pytest.approx(metrics)


def test_small_network(spark, book_dir, output):
    rows = records(jobs.train_small_network(spark, book_dir, output))
    version_dir = get_current_version(spark, output)
    assert {row["loan_id"] for row in rows} == brute_force.read_labelled_loans(
        book_dir, "Charged Off"
    ).keys()
    brute_force.assert_stratified(rows, "target", test=5)
    assert_model_quality_and_artifacts(spark, rows, book_dir, version_dir)
    losses = [
        epoch["train_loss"] for epoch in read_json(spark, f"{version_dir}/epochs.json")
    ]
    assert len(losses) == 5 and losses[-1] < losses[0]


def test_small_network_handles_edge_case_rows_with_row_cap(spark, odd_dir):
    rows = index_by_key(
        jobs.train_small_network(spark, odd_dir, row_cap=100, epochs=1), "loan_id"
    )
    assert rows.keys() == {
        loan_id
        for loan_id in brute_force.read_labelled_loans(odd_dir, "Charged Off")
        if loan_id <= 100
    }
    assert all(0 <= row["p_default"] <= 1 for row in rows.values())


def test_early_stopped_network(spark, book_dir, features_dir, data, output):
    rows = records(
        jobs.train_early_stopped_network(spark, data.path, output, features_dir)
    )
    version_dir = get_current_version(spark, output)
    assert_model_quality_and_artifacts(spark, rows, book_dir, version_dir)

    val_aucs = [
        epoch["val_auc"] for epoch in read_json(spark, f"{version_dir}/epochs.json")
    ]
    best_epoch = int(np.argmax(val_aucs)) + 1
    assert {(row["best_epoch"], row["epochs_run"]) for row in rows} == {
        (best_epoch, min(20, best_epoch + 5))
    }
    val_pairs = [
        (row["p_default"], row["target"]) for row in rows if row["split"] == "val"
    ]
    assert brute_force.auc(*zip(*val_pairs)) == pytest.approx(max(val_aucs))
    assert len(list_published_versions(spark, f"{output}/best_so_far")) == len(
        set(np.maximum.accumulate(val_aucs))
    )


def test_all_grid_runs_reach_interest_rate_baseline_auc_within_tolerance(
    spark, book_dir, features_dir
):
    runs = index_by_key(
        jobs.grid_search_networks(spark, book_dir, None, features_dir), "run_index"
    )
    test = spark.read.parquet(
        f"{get_current_version(spark, features_dir)}/splits/split=test"
    ).toPandas()
    (best_run,) = (run for run in runs.values() if run["is_best"])
    assert sorted(runs) == list(range(1, 25)) and len(test) >= 1000
    assert best_run["val_auc"] == max(run["val_auc"] for run in runs.values())
    test_aucs = [
        best_run["refit_test_auc"],
        *(run["test_auc"] for run in runs.values()),
    ]
    assert min(test_aucs) >= brute_force.auc(test.int_rate, test.target) - 0.05


def test_logistic_coefficients_minimise_the_objective(spark, odd_dir, output):
    coefficients = dict(
        jobs.logistic_default_coefficients(spark, odd_dir, output).collect()
    )
    loans = brute_force.read_labelled_loans(odd_dir).values()
    inputs = brute_force.fit_inputs(loans)
    feature_names = [
        x["source"] if x["category"] is None else f"{x['source']}_{x['category']}"
        for x in inputs
    ]
    assert list(coefficients) == [*feature_names, "intercept"]

    design_matrix = brute_force.to_matrix(
        [*brute_force.encode(loan, inputs), 1] for loan in loans
    )
    targets = np.array([loan["target"] for loan in loans])
    weights = np.array(list(coefficients.values()))
    logits = design_matrix @ weights
    penalised_weights = np.append(weights[:-1], 0)
    assert (
        np.abs(
            (1 / (1 + np.exp(-logits)) - targets) @ design_matrix + penalised_weights
        ).max()
        < 1e-3
    )
    objective = (
        np.logaddexp(0, logits) - targets * logits
    ).sum() + penalised_weights @ penalised_weights / 2
    assert read_json(spark, f"{get_current_version(spark, output)}/fit.json")[
        "objective"
    ] == pytest.approx(objective)


@pytest.mark.parametrize("book", ["odd_dir", "book_dir"])
def test_reward_model_beats_mean_baseline_out_of_fold(spark, request, book):
    data_dir = request.getfixturevalue(book)
    pdf = jobs.cross_fitted_reward_model(spark, data_dir).toPandas()
    gains = {
        key: brute_force.money_gain(loan)
        for key, loan in brute_force.read_labelled_loans(data_dir).items()
    }
    assert dict(zip(pdf.loan_id, pdf.gain)) == {
        key: gain for key, gain in gains.items() if gain is not None
    }
    assert set(pdf.fold) == set(range(5))
    assert (pdf.action == (pdf.predicted_gain > 0)).all()
    assert ((pdf.predicted_gain - pdf.gain) ** 2).mean() < pdf.gain.var()
    assert (pdf.action * pdf.gain).mean() > pdf.gain.mean()
