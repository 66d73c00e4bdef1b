"""Tests for wide models, backtests, feature importance and network comparison against a NumPy reference."""

from __future__ import annotations

from collections import Counter
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from creditloom import jobs
from creditloom.models import linear, matrices
from creditloom.models.network import Layer, Network
from creditloom.operators.encoding import Encoder, EncodedFeature
from creditloom.plans.scoring import importance
from creditloom.sources.files import read_json
from creditloom.sources.versions import get_current_version
from tests import brute_force, odd_book
from tests.tables import index_by_key, records


def exact_probabilities(
    train_loans: list[dict], eval_loans: list[dict], feature_specs: list[dict]
) -> np.ndarray:
    vectors = brute_force.to_matrix(
        [*brute_force.encode(loan, feature_specs), 1]
        for loan in train_loans + eval_loans
    )
    x_train, x_eval = np.split(vectors, [len(train_loans)])
    targets = np.array([loan["target"] for loan in train_loans])
    penalty = np.diag([1.0] * len(feature_specs) + [0.0])
    weights = np.zeros(len(feature_specs) + 1)
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * probabilities * (1 - probabilities) @ x_train + penalty
        weights -= np.linalg.solve(
            hessian, (probabilities - targets) @ x_train + penalty @ weights
        )
    return 1 / (1 + np.exp(-x_eval @ weights))


def test_sparse_model_on_selected_columns_converges_to_exact_optimum(
    spark, data, output, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_SUMMED_WIDTH", 0)
    monkeypatch.setattr(matrices, "WIDEST_EXPANDED", 0)
    data.add(
        "loans",
        [
            loan | {"zip_code": f"{loan['loan_id'] % 150}xx"}
            for loan in odd_book.loans(Random(1), 400)
        ],
    )
    numeric_cols = ["int_rate", "dti", "hardship_amount"]
    categorical_cols = ["term", "zip_code", "emp_title"]
    selected_cols = [*numeric_cols, "unheard_of", *categorical_cols]
    rows = index_by_key(
        jobs.train_on_chosen_columns(
            spark, data.path, output, selected_cols, categorical_cols
        ),
        "loan_id",
    )
    splits = dict(
        jobs.encode_and_split(spark, data.path).select("loan_id", "split").collect()
    )
    assert {loan_id: row["split"] for loan_id, row in rows.items()} == splits

    loans = list(brute_force.read_labelled_loans(data.path, "Charged Off").values())
    feature_specs = brute_force.fit_inputs(loans, numeric_cols, categorical_cols)
    expected = exact_probabilities(
        [loan for loan in loans if splits[loan["loan_id"]] == "train"],
        loans,
        feature_specs,
    )
    assert [rows[loan["loan_id"]]["p_default"] for loan in loans] == pytest.approx(
        expected, abs=1e-3
    )
    assert {row["width"] for row in rows.values()} == {len(feature_specs)}
    version_dir = get_current_version(spark, output)
    assert (
        len(read_json(spark, f"{version_dir}/weights.json")) == len(feature_specs) + 1
    )
    positions_df = spark.read.parquet(f"{version_dir}/categories").dropna(
        subset="position"
    )
    assert sorted(index_by_key(positions_df, "position")) == list(
        range(len(numeric_cols), len(feature_specs))
    )


def test_backtest_trains_only_on_prior_years(spark, data):
    months = ["Dec-2014", "Jan-2015", "Aug-2017", "aug-2015", None]
    raw_loans = [
        loan | {"issue_d": months[loan["loan_id"] % 5]}
        for loan in odd_book.loans(Random(1))
    ]
    raw_loans.append(
        raw_loans[0]
        | {"loan_id": -1, "issue_d": "May-2013", "loan_status": "Fully Paid"}
    )
    rows = index_by_key(
        jobs.backtest_by_issue_year(
            spark, data.add("loans", raw_loans + raw_loans[:9])
        ),
        "loan_id",
    )
    loans = [
        loan
        for loan in brute_force.read_labelled_loans(data.path).values()
        if loan["issue_d"] not in months[3:]
    ]
    for year in ("2015", "2017"):
        train_loans = [loan for loan in loans if loan["issue_d"][4:] < year]
        eval_loans = [loan for loan in loans if loan["issue_d"][4:] == year]
        year_rows = [rows.pop(loan["loan_id"]) for loan in eval_loans]
        scores = [row["p_default"] for row in year_rows]
        assert scores == pytest.approx(
            exact_probabilities(
                train_loans, eval_loans, brute_force.fit_inputs(train_loans)
            ),
            abs=1e-4,
        )
        (summary,) = {
            (row["issue_year"], row["n_history"], row["year_auc"]) for row in year_rows
        }
        expected_auc = brute_force.auc(scores, [loan["target"] for loan in eval_loans])
        assert summary == pytest.approx((int(year), len(train_loans), expected_auc))
    assert not rows


def test_shuffled_copies_permute_one_column_each_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(importance, "RING_LOANS", 50)
    loans_df = spark.range(300).selectExpr(
        "id AS loan_id", "id AS target", "nullif(id, 7) AS a", "string(id) AS b"
    )
    copies = importance.shuffled_copies(loans_df, 300, {"a": 1, "b": 2}).collect()
    assert Counter(copies) == Counter(
        importance.shuffled_copies(
            loans_df.repartition(5), 300, {"a": 1, "b": 2}
        ).collect()
    )
    permuted_a_rows = [row for row in copies if row.feature == "a"]
    assert Counter(row.a for row in permuted_a_rows) == Counter(
        row.a for row in loans_df.collect()
    )
    assert all(row.moved and row.b == str(row.target) for row in permuted_a_rows)
    assert (
        abs(
            np.corrcoef(
                [(row.a or 7, row.target) for row in permuted_a_rows], rowvar=False
            )[0, 1]
        )
        < 0.25
    )


def test_feature_importances_are_consistent_with_random_permutations(spark, odd_dir):
    actual = index_by_key(
        jobs.permutation_feature_importance(spark, odd_dir).where("network_id = 9"),
        "feature",
    )
    (network,) = (
        model
        for model in brute_force.table(odd_dir, "saved_models")
        if model["network_id"] == 9
    )
    loans = list(brute_force.read_labelled_loans(odd_dir).values())
    rng = Random(1)
    assert actual.keys() == {
        spec["source"].removeprefix("log_") for spec in network["inputs"]
    }

    def compute_auc(eval_loans):
        scores = [brute_force.default_probability(loan, network) for loan in eval_loans]
        return brute_force.auc(scores, [loan["target"] for loan in loans])

    for name, row in actual.items():
        permutations = (rng.sample(loans, len(loans)) for _ in range(15))
        aucs = [
            compute_auc(
                loan | {name: source[name]} for loan, source in zip(loans, permuted)
            )
            for permuted in permutations
        ]
        assert (row["n"], row["base_auc"]) == (
            len(loans),
            pytest.approx(compute_auc(loans)),
        )
        assert row["shuffled_auc"] == pytest.approx(
            np.mean(aucs), abs=5 * np.std(aucs) + 1e-6
        )
        assert row["auc_drop"] == row["base_auc"] - row["shuffled_auc"]


def test_classifier_and_policy_are_trained_and_compared_on_same_splits(
    spark, odd_dir, data, tmp_path, output
):
    features_dir = str(tmp_path / "features")
    splits = dict(
        jobs.load_or_make_splits(spark, odd_dir, features_dir)
        .select("loan_id", "split")
        .collect()
    )
    result_pdf = jobs.train_and_compare_networks(
        spark, odd_dir, output, features_dir, max_epochs=2, policy_steps=50
    ).toPandas()
    version_dir = get_current_version(spark, output)
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert dict(zip(result_pdf.loan_id, result_pdf.split)) == splits
    policy_train_ids = {
        row["loan_id"]
        for row in records(spark.read.parquet(f"{version_dir}/policy/transitions"))
    }
    assert policy_train_ids == set(result_pdf.loan_id) - set(test_pdf.loan_id)

    loans, (classifier, policy) = brute_force.read_labelled_loans(
        odd_dir
    ), brute_force.table(version_dir, "saved_models")
    scored_loans = [loans[loan_id] for loan_id in result_pdf.loan_id]
    assert np.allclose(
        result_pdf.p_default,
        [brute_force.default_probability(loan, classifier) for loan in scored_loans],
    )
    assert np.allclose(
        result_pdf[["q_deny", "q_approve"]],
        [brute_force.compute_network_outputs(loan, policy) for loan in scored_loans],
    )
    assert np.allclose(
        result_pdf.gain,
        np.array(list(map(brute_force.money_gain, scored_loans)), float),
        equal_nan=True,
    )
    assert (
        result_pdf.model_action == (result_pdf.p_default < result_pdf.threshold)
    ).all()
    for prefix in ("model", "policy"):
        assert np.allclose(
            result_pdf[f"{prefix}_value"],
            (test_pdf[f"{prefix}_action"] * test_pdf.gain).mean(),
        )
    disagreements = index_by_key(
        spark.read.parquet(f"{version_dir}/disagreements"), "loan_id"
    )
    assert disagreements.keys() == set(
        test_pdf.loan_id[test_pdf.model_action != test_pdf.policy_action]
    )

    (eval_without_loans,) = jobs.evaluate_saved_classifiers(
        spark, data.path, None, output, features_dir
    ).collect()
    metrics = read_json(spark, f"{version_dir}/experiments/1/final_best_metrics.json")
    assert (
        eval_without_loans.test_auc
        == metrics["test_auc"]
        == pytest.approx(brute_force.auc(test_pdf.p_default, test_pdf.target))
    )
    assert {eval_without_loans.best_threshold} == set(result_pdf.threshold)
    assert (metrics["config"]["epochs"], metrics["config"]["weight_decay"]) == (2, 1e-5)
    same_dir_df = jobs.compare_saved_networks(spark, odd_dir, output)
    separate_dirs_df = jobs.compare_saved_networks(
        spark, odd_dir, f"{version_dir}/best_so_far", policy_dir=f"{version_dir}/policy"
    )
    assert {row[:3] for row in same_dir_df.collect()} == {
        row[:3] for row in separate_dirs_df.collect()
    }


def test_numeric_columns_are_parsed_before_permutation_unless_also_categorical(
    spark, data, output, monkeypatch
):
    data.add("loans", odd_book.loans(Random(1), 100))
    numeric_features = (
        EncodedFeature(name, None, 10.0, 10.0, 30.0) for name in ("int_rate", "term")
    )
    encoder = Encoder((*numeric_features, EncodedFeature("term", " 60 months")))
    Network(
        1, "classifier", encoder, [Layer(np.array([[1.0, 0.3, -2.0]]), np.zeros(1))]
    ).save(spark, output)
    monkeypatch.setattr(
        importance,
        "shuffled_copies",
        shuffled_copies_spy := Mock(wraps=importance.shuffled_copies),
    )
    actual = jobs.permutation_feature_importance(spark, data.path, output).first()
    dtypes = dict(shuffled_copies_spy.call_args.args[0].dtypes)
    assert (dtypes["int_rate"], dtypes["term"]) == ("double", "string")

    loans, (network,) = brute_force.read_labelled_loans(
        data.path
    ).values(), brute_force.table(output, "saved_models")
    scores = [brute_force.default_probability(loan, network) for loan in loans]
    assert actual.base_auc == pytest.approx(
        brute_force.auc(scores, [loan["target"] for loan in loans])
    )
