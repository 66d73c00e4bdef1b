"""Tests that model training is numerically correct and independent of Spark partitioning."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from creditloom.models import linear
from creditloom.models.linear import (
    SingleClassError,
    fit_logistic,
    out_of_fold_regression,
)
from creditloom.models.matrices import iter_matrices
from creditloom.models.minibatch import shuffled_batches
from creditloom.operators.encoding import Encoder, EncodedFeature
from creditloom.sources.tables import create_local_table

ROWS, WIDTH = 600, 4
RNG = np.random.default_rng(11)
FEATURES = RNG.normal(size=(ROWS, WIDTH))
LABELS = np.column_stack(
    [FEATURES @ [2, -1, 0, 0] + RNG.normal(size=ROWS) > 1, 2 * RNG.normal(size=ROWS)]
)


@pytest.fixture
def examples(spark):
    rows = [
        {
            "id": i,
            "features": list(FEATURES[i]),
            "target": int(target),
            "reward": reward,
            "fold": i % 3,
        }
        for i, (target, reward) in enumerate(LABELS)
    ]
    return create_local_table(
        spark,
        rows,
        "id bigint, features array<double>, target int, reward double, fold int",
    )


def test_batches_continue_across_epochs_and_cover_every_row():
    batches = [
        batch
        for start in (0, 3, 6)
        for batch in shuffled_batches(100, 16, range(start, start + 3), (1,))
    ]
    assert [len(batch) for batch in batches] == [16] * 6 + [4, 16, 16]
    assert sorted(np.concatenate(batches[:7])) == list(range(100))


def test_sparse_and_dense_vectors_produce_same_matrix(spark):
    feature_specs = [
        EncodedFeature("kind", "0"),
        EncodedFeature("x", None, 1.0, 2.0, 4.0),
        EncodedFeature("gap"),
        *(EncodedFeature("kind", k) for k in "2131"),
    ]
    loans_df = spark.range(0, 2500, 1, 1).selectExpr(
        "string(id % 5) AS kind", "nullif(id, 7) AS x", "double(NULL) AS gap"
    )
    encoder = Encoder(tuple(feature_specs))
    arrow_table = loans_df.select(
        encoder.vector(loans_df).alias("dense"),
        encoder.sparse_vector(loans_df).alias("sparse"),
    ).toArrow()
    dense, sparse = (
        np.concatenate(list(iter_matrices([column.combine_chunks()], 7)))
        for column in arrow_table.columns
    )
    assert np.array_equal(dense, sparse)
    assert dense[6:8].tolist() == [[0, 1, 0, 0, 1, 0, 1], [0, -0.25, 0, 1, 0, 0, 0]]


def test_logistic_fit_matches_mllib(examples, monkeypatch):
    model = fit_logistic(examples, "target", WIDTH)
    monkeypatch.setattr(linear, "MAX_SUMMED_WIDTH", 0)
    mllib_model = fit_logistic(examples, "target", WIDTH)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-4
    )
    assert model.objective == pytest.approx(mllib_model.objective)
    assert model.iterations <= 10
    with pytest.raises(SingleClassError):
        fit_logistic(examples.where("target = 1"), "target", WIDTH)


def test_out_of_fold_regression_excludes_held_out_fold(examples):
    prediction_col = out_of_fold_regression(
        examples, "reward", "fold", 3, WIDTH, penalty=0.0
    )
    actual = np.array([row[0] for row in examples.select(prediction_col).collect()])
    design_matrix = np.column_stack([FEATURES, np.ones(ROWS)])
    folds = np.arange(ROWS) % 3
    for fold in range(3):
        weights, *_ = np.linalg.lstsq(
            design_matrix[folds != fold], LABELS[folds != fold, 1]
        )
        assert actual[folds == fold] == pytest.approx(
            design_matrix[folds == fold] @ weights, abs=1e-9
        )


def test_ridge_fit_matches_mllib(examples, monkeypatch):
    normal_equation_prediction = out_of_fold_regression(
        examples, "reward", "fold", 3, WIDTH, penalty=200.0
    )
    monkeypatch.setattr(linear, "MAX_SUMMED_WIDTH", 0)
    mllib_prediction = out_of_fold_regression(
        examples, "reward", "fold", 3, WIDTH, penalty=200.0
    )
    assert (
        np.abs(
            examples.select(normal_equation_prediction - mllib_prediction).collect()
        ).max()
        < 1e-5
    )
