"""Tests for feature vectors and dataset splits against a brute-force reference."""

from __future__ import annotations

import math
import shutil
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from creditloom import jobs
from creditloom.operators.encoding import Encoder
from creditloom.plans.features.splits import select_train_and_val
from creditloom.sources.versions import get_current_version
from tests import brute_force, odd_book
from tests.tables import index_by_key, close


def assert_encoded(rows: dict, loans: dict, feature_specs: list[dict]) -> None:
    assert rows.keys() == loans.keys()
    for loan_id, loan in loans.items():
        assert rows[loan_id]["target"] == loan["target"]
        assert close(rows[loan_id]["features"], brute_force.encode(loan, feature_specs))


def test_prepare_features_encodes_splits_and_saves(spark, odd_dir, output):
    rows = index_by_key(jobs.prepare_features(spark, odd_dir, output), "loan_id")
    loans = brute_force.read_labelled_loans(odd_dir)
    assert_encoded(rows, loans, brute_force.fit_inputs(loans.values()))
    brute_force.assert_stratified(list(rows.values()), "target", test=5, val=10)

    version_dir = get_current_version(spark, output)
    val_rows = index_by_key(
        spark.read.parquet(f"{version_dir}/splits/split=val"), "loan_id"
    )
    assert val_rows.keys() == {
        loan_id for loan_id, row in rows.items() if row["split"] == "val"
    }
    assert all(
        row["purpose_house"] == (loans[loan_id]["purpose"] == "house")
        for loan_id, row in val_rows.items()
    )
    assert Encoder.load(spark, version_dir).names[8:10] == [
        "log_annual_inc",
        "home_ownership_RENT",
    ]


def test_missing_columns_are_skipped_and_all_null_columns_stay_null(spark, data):
    loans = [loan | {"dti": None} for loan in odd_book.loans(Random(1), 30)]
    missing_cols = [
        "annual_inc",
        "term",
        "emp_length",
        "inq_last_6mths",
        *brute_force.CATEGORY_COLUMNS,
    ]
    rows = index_by_key(
        jobs.prepare_features(spark, data.add("loans", loans, without=missing_cols)),
        "loan_id",
    )
    labelled_loans = brute_force.read_labelled_loans(data.path)
    feature_specs = brute_force.fit_inputs(
        labelled_loans.values(), ["loan_amnt", "int_rate", "dti", "delinq_2yrs"], []
    )
    assert_encoded(rows, labelled_loans, feature_specs)
    assert {tuple(row["features"][2:]) for row in rows.values()} == {(None, 0.0)}


def test_categorical_only_encoder_is_fitted_on_training_split(spark, odd_dir):
    rows = index_by_key(
        jobs.prepare_features(spark, odd_dir, columns=["emp_title"], fit_on_train=True),
        "loan_id",
    )
    loans = brute_force.read_labelled_loans(odd_dir)
    train_loans = [
        loans[loan_id] for loan_id, row in rows.items() if row["split"] == "train"
    ]
    assert_encoded(rows, loans, brute_force.fit_inputs(train_loans, [], ["emp_title"]))


def test_basic_features_use_narrow_label_rule(spark, odd_dir, output):
    rows = index_by_key(
        jobs.encode_and_split(spark, odd_dir, output, test_share=0.25, seed=1),
        "loan_id",
    )
    loans = brute_force.read_labelled_loans(odd_dir, "Charged Off")
    feature_specs = brute_force.fit_inputs(loans.values(), brute_force.NUMERIC_COLUMNS)
    assert_encoded(rows, loans, feature_specs)
    brute_force.assert_stratified(list(rows.values()), "target", test=4)
    assert Encoder.load(spark, get_current_version(spark, output)).to_records()[
        0
    ] == pytest.approx(feature_specs[0])


def test_scaling_on_training_split_ignores_test_loans(spark, odd_dir, output):
    rows = index_by_key(jobs.scale_on_training_split(spark, odd_dir, output), "loan_id")
    loans = brute_force.read_labelled_loans(odd_dir)
    feature_specs = brute_force.fit_inputs(
        [loans[loan_id] for loan_id, row in rows.items() if row["split"] == "train"],
        categories=[],
    )
    assert_encoded(rows, loans, feature_specs)
    brute_force.assert_stratified(list(rows.values()), "target", test=5)
    assert Encoder.load(spark, get_current_version(spark, output)).to_records()[
        0
    ] == pytest.approx(feature_specs[0])


def test_fitted_statistics_can_be_loaded(spark, odd_dir, output):
    fitted_stats = jobs.fit_imputer_and_scaler(spark, odd_dir, output).collect()
    assert Encoder.load(
        spark, get_current_version(spark, output)
    ) == Encoder.from_statistics(fitted_stats)


def test_cleaning_preserves_requested_column_order(spark, odd_dir):
    cleaned_df = jobs.select_and_clean(
        spark, odd_dir, columns=["grade", "unheard_of", "revol_bal", "term"]
    )
    assert cleaned_df.dtypes[1:-1] == [
        ("grade", "string"),
        ("revol_bal", "double"),
        ("term", "double"),
    ]


def test_saved_splits_are_reused_only_when_complete(spark, odd_dir, data, output):
    with pytest.raises(FileNotFoundError, match="loans.parquet"):
        jobs.load_or_make_splits(spark, data.path, output)
    assignments = index_by_key(
        jobs.load_or_make_splits(spark, odd_dir, output), "loan_id"
    )
    assert assignments.keys() == brute_force.read_labelled_loans(odd_dir).keys()
    brute_force.assert_stratified(list(assignments.values()), "target", test=5, val=8)

    reloaded_df = jobs.load_or_make_splits(spark, data.path, output)
    first_version = get_current_version(spark, output)
    assert index_by_key(reloaded_df, "loan_id") == assignments
    assert select_train_and_val(reloaded_df).count() == sum(
        row["split"] != "test" for row in assignments.values()
    )

    incomplete_dir = f"{output}-damaged"
    shutil.copytree(output, incomplete_dir, ignore=shutil.ignore_patterns("split=val"))
    assert (
        index_by_key(
            jobs.load_or_make_splits(spark, odd_dir, incomplete_dir), "loan_id"
        )
        == assignments
    )
    assert (
        Path(get_current_version(spark, incomplete_dir)).name
        != Path(first_version).name
    )


def test_saved_splits_are_reused_for_training_evaluation_and_decisions(
    spark, odd_dir, tmp_path, output
):
    assignments = index_by_key(
        jobs.load_or_make_splits(spark, odd_dir, output), "loan_id"
    )
    test_ids = {
        loan_id for loan_id, row in assignments.items() if row["split"] == "test"
    }
    version = get_current_version(spark, output)
    decisions = index_by_key(
        jobs.build_decision_dataset(spark, odd_dir, features_dir=output), "loan_id"
    )
    assert decisions.keys() == assignments.keys() - test_ids
    predictions_df = jobs.train_early_stopped_network(
        spark, odd_dir, f"{tmp_path}/model", output, max_epochs=1
    )
    assert (
        index_by_key(predictions_df.select("loan_id", "target", "split"), "loan_id")
        == assignments
    )
    for models_dir in (f"{tmp_path}/model", None):
        assert jobs.evaluate_saved_classifiers(
            spark, odd_dir, None, models_dir, output
        ).first().n == len(test_ids)
    assert (
        index_by_key(jobs.load_or_make_splits(spark, odd_dir, output), "loan_id")
        == assignments
    )
    assert get_current_version(spark, output) == version


@pytest.mark.parametrize("job", [jobs.prepare_features, jobs.encode_and_split])
def test_one_hot_encodes_over_ten_thousand_categories(spark, data, job):
    data.add(
        "loans",
        [
            {"loan_id": i, "loan_status": "Fully Paid", "purpose": f"{i:05}"}
            for i in range(10_100)
        ],
    )
    encoded_df = job(spark, data.path, columns=["purpose"])
    actual = encoded_df.selectExpr(
        "loan_id", "size(features)", "array_position(features, 1D)"
    ).collect()
    assert sorted(actual) == [(i, 10_099, i) for i in range(10_100)]


def test_feature_and_categorical_columns_are_configurable(spark, odd_dir):
    encoded_df = jobs.encode_and_split(
        spark, odd_dir, columns=["dti", "term", "emp_length"], categories=["term"]
    )
    loans = brute_force.read_labelled_loans(odd_dir, "Charged Off")
    feature_specs = brute_force.fit_inputs(
        loans.values(), ["dti", "emp_length"], ["term"]
    )
    assert_encoded(index_by_key(encoded_df, "loan_id"), loans, feature_specs)


def test_stable_split_preserves_ratios_and_assignments_as_data_grows(spark, data):
    loans = [
        {"loan_id": loan_id, "loan_status": "Fully Paid"} for loan_id in range(20_000)
    ]
    initial_splits = index_by_key(
        jobs.approx_stable_split(spark, data.add("loans", loans[::7])), "loan_id"
    )
    full_splits = index_by_key(
        jobs.approx_stable_split(spark, data.add("loans", loans)), "loan_id"
    )
    assert all(full_splits[loan_id] == row for loan_id, row in initial_splits.items())
    sizes = Counter(row["split"] for row in full_splits.values())
    for name, ratio in {"train": 0.72, "val": 0.08, "test": 0.2}.items():
        assert sizes[name] == pytest.approx(
            len(loans) * ratio, abs=5 * math.sqrt(len(loans) * ratio * (1 - ratio))
        )
