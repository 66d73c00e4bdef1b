"""Small test cases with hand-calculated expected results."""

from __future__ import annotations

import json
import math

import pytest

from creditloom import jobs
from tests.tables import NAN, DataFolder, index_by_key, day


@pytest.fixture(scope="module")
def four_loans(spark, tmp_path_factory) -> str:
    """Write loans 1 to 4 with approval rewards of 100, -500, 400 and -1000. The policy approves the first two."""
    data = DataFolder(tmp_path_factory.mktemp("four_loans"))
    loans = [
        (1, "Fully Paid", 1000.0, "10%", "A"),
        (2, "Charged Off", 500.0, "20%", "A"),
    ]
    loans += [
        (3, "Fully Paid", 2000.0, "20%", "B"),
        (4, "Default", 1000.0, "30%", None),
    ]
    columns = ["loan_id", "loan_status", "loan_amnt", "int_rate", "grade"]
    data.add("loans", [dict(zip(columns, loan)) for loan in loans + loans[:1]])
    data.add(
        "policy_scores",
        [(1, 1, 0.0, 50.0), (2, 1, 0.0, 20.0), (3, 1, 0.0, -10.0), (4, 1, 10.0, 10.0)],
    )
    data.add(
        "model_scores",
        [
            (1, 1, "val", 0.05),
            (2, 1, "val", 0.3),
            (3, 1, "test", 0.2),
            (4, 1, "test", 0.6),
        ],
    )
    decisions = [(1, 1, 0.5), (2, 1, 0.25), (3, 1, 0.5), (4, 0, 0.75)]
    return data.add(
        "decision_log",
        [
            (loan_id, loan_id, "core", day(0), day(0), *fields)
            for loan_id, *fields in decisions
        ],
    )


def values(df, *sort_columns: str) -> list:
    return [
        pytest.approx(tuple(row))
        for row in (df.orderBy(*sort_columns) if sort_columns else df).collect()
    ]


def test_off_policy_value_estimates(spark, four_loans):
    # The logged actions for loans 1, 2 and 4 match the policy, with importance weights 2, 4 and 4.
    assert values(jobs.matched_action_value(spark, four_loans)) == [(1, 4, 3, 2, -200)]
    assert values(jobs.importance_sampling_value(spark, four_loans)) == [
        (1, 4, -450, -180, 100 / 36)
    ]
    # The per-loan doubly robust estimates are 50 + 2 * 50, 20 + 4 * -520, 0 and 10 + 4 * -10.
    std_error = math.sqrt((635**2 + 1575**2 + 485**2 + 455**2) / 3 / 4)
    assert values(jobs.doubly_robust_value(spark, four_loans)) == [
        (1, 4, 20, -485, std_error)
    ]


def test_propensity_bands(spark, four_loans):
    expected = [
        ("core", 2, 1, 1, 0.25, 4),
        ("core", 5, 2, 1, 0.5, 2),
        ("core", 7, 1, 0, 0.75, 4),
    ]
    assert values(jobs.propensity_check(spark, four_loans), "band") == expected


def test_threshold_and_expected_profit_policies(spark, four_loans):
    curve_df = jobs.threshold_policy_curve(spark, four_loans).where(
        "percent in (5, 6, 21, 31, 61)"
    )
    expected = [(5, 0, 0), (6, 1, 25), (21, 2, 125), (31, 3, 0), (61, 4, -250)]
    assert (
        values(curve_df.select("percent", "n_approved", "money_value"), "percent")
        == expected
    )
    # Only loan 1 has expected interest (0.95 * 0.1) greater than its expected loss.
    assert values(jobs.expected_profit_policy(spark, four_loans)) == [
        (1, 4, 1, 25, 2, 125)
    ]
    assert values(jobs.threshold_from_validation(spark, four_loans)) == [
        (1, 0.06, 1, 2 / 3, 1)
    ]


def test_policy_disagreement_and_value_by_segment(spark, four_loans):
    disagreements = [
        (1, 1, 2, 0, 1, 0.3, 20, "A", "Charged Off"),
        (1, 1, 3, 1, 0, 0.2, -10, "B", "Fully Paid"),
    ]
    assert (
        values(jobs.policy_disagreement(spark, four_loans), "loan_id") == disagreements
    )
    by_grade_df = jobs.policy_value_by_segment(spark, four_loans, ["grade"]).drop(
        "policy_id", "segment_column"
    )
    assert values(by_grade_df, "segment") == [
        ("A", 2, 2, 1, -200),
        ("B", 1, 0, 0, 0),
        ("missing", 1, 0, 0, 0),
    ]


def test_deciles_of_four_scores(spark, four_loans):
    deciles_df = jobs.score_deciles(spark, four_loans).select(
        "decile", "n", "mean_score", "default_rate"
    )
    assert values(deciles_df, "decile") == [
        (1, 1, 0.05, 0),
        (3, 1, 0.2, 0),
        (6, 1, 0.3, 1),
        (8, 1, 0.6, 1),
    ]


def test_box_plot_stats_and_kernel_density(spark, data):
    loans = [("Fully Paid", "car", amount) for amount in (1.0, 2.0, 3.0, 4.0, 100.0)]
    loans += [("Charged Off", "house", amount) for amount in (10.0, 12.0)]
    columns = ["loan_id", "loan_status", "purpose", "loan_amnt"]
    data.add(
        "loans",
        [
            dict(zip(columns, (loan_id, *fields)))
            for loan_id, fields in enumerate(loans)
        ],
    )
    paid = (5, 2, 3, 4, 1, 4, 1)
    defaulted = (2, 10.5, 11, 11.5, 10, 12, 0)
    overall = (7, 2.5, 4, 11, 1, 12, 1)
    by_target_df = jobs.box_stats_by_target(spark, data.path).drop("feature")
    assert values(by_target_df, "outcome") == [
        ("all", *overall),
        ("default", *defaulted),
        ("paid", *paid),
    ]
    by_purpose_df = jobs.loan_amount_box_by_purpose(spark, data.path)
    assert values(by_purpose_df, "rank") == [
        ("car", 1, *paid),
        ("house", 2, *defaulted),
    ]

    # The sample standard deviation of 10 and 12 is sqrt(2), which Scott's rule multiplies by 2 ** -0.2.
    bandwidth = 2**0.3
    endpoint_density = (
        (math.exp(-2) + math.exp(-((2 + 2 / bandwidth) ** 2) / 2))
        / 2
        / (bandwidth * math.sqrt(2 * math.pi))
    )
    endpoints_df = jobs.density_by_target(spark, data.path).where(
        "target = 1 and point in (0, 99)"
    )
    assert values(endpoints_df.select("x", "density"), "x") == [
        (10 - 2 * bandwidth, endpoint_density),
        (12 + 2 * bandwidth, endpoint_density),
    ]


def test_grid_search_metric_files(spark, data):
    def make_run(index, val_auc):
        return {
            "run_index": index,
            "val_auc": val_auc,
            "test_auc": index / 10,
            "config": {"hidden_dims": [index]},
        }

    documents = [
        (
            1,
            "grid_results.json",
            json.dumps([make_run(1, NAN), make_run(2, 0.7), make_run(5, 0.7)]),
        ),
        (1, "grid_results.json", '[{"run_index": 9, "val_auc": 0.9'),
        (
            1,
            "grid_best_metrics.json",
            '{"best_config": {"dropout": 0.1}, "config": {"hidden_dims": [4]}}',
        ),
        (
            2,
            "grid_best_metrics.json",
            '{"best_config": null, "config": {"hidden_dims": [4]}, "val_auc": 0.6}',
        ),
        (3, "metrics.json", "{}"),
    ]
    data.add(
        "metric_files",
        [
            (i, experiment_id, name, day(i), body)
            for i, (experiment_id, name, body) in enumerate(documents)
        ],
    )
    assert jobs.best_grid_run(spark, data.path).collect() == [
        (1, 3, 2, 0.7, 0.2, [2], None, None, None)
    ]
    pending_runs = (
        jobs.pending_grid_runs(spark, data.path)
        .orderBy("experiment_id", "run_index")
        .collect()
    )
    assert len(pending_runs) == 21 + 24 + 24
    assert pending_runs[1:3] == [
        (1, 4, [128, 64], 0.1, 0.0005, 512),
        (1, 6, [128, 64], 0.2, 0.001, 512),
    ]
    assert sorted(jobs.resolve_best_config(spark, data.path).collect()) == [
        (1, "best_config", [256, 128], 0.1, None, None),
        (2, "config", [4], 0.2, 0.6, None),
        (3, "missing", None, None, None, None),
    ]


def test_step_timings_use_only_complete_epochs(spark, data):
    logs = {
        "time_step": [0.01, 0.03, 9],
        "time_sample_batch": [0.002, 0.004],
        "time_algorithm_update": [0.008, 0.02],
    }
    lines = [
        (1, f"{name}.csv", epoch, f"{epoch},{epoch}00,{duration}")
        for name in logs
        for epoch, duration in enumerate(logs[name], 1)
    ]
    (timing,) = index_by_key(
        jobs.training_step_timings(spark, data.add("training_log_lines", lines)),
        "run_id",
    ).values()
    assert list(timing.values()) == pytest.approx([1, 2, 0.02, 0.003, 0.014, 50])
