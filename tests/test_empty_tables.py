"""On empty input, training jobs raise a descriptive error and other jobs return a fixed number of rows or none."""

from __future__ import annotations

import pytest

from creditloom.jobs import JOBS

FIXED_ROW_COUNTS = {
    "approx_category_cardinality": 14,
    "approx_numeric_quantiles": 22 * 5,
    "column_completeness": 36,
    "correlation_matrix": 23 * 22 // 2,
    "evaluate_saved_classifiers": 2,
    "explore_loans": 8,
    "fit_imputer_and_scaler": 9,
    "numeric_profile": 5,
    "permutation_feature_importance": 6 + 2,
    "preview_transposed": 35,
    "strongest_risk_features": 3,
    "target_correlation": 20,
}
TRAINING_JOBS = [
    name
    for name in JOBS
    if name.startswith(("train_", "tune_", "clone_", "grid_search", "run_whole"))
]


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in (*TRAINING_JOBS, "import_csv_export")]
)
def test_job_returns_fixed_row_count_on_empty_input(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_job_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(ValueError, match="^Cannot"):
        JOBS[name](spark, empty_dir)
