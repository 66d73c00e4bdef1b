"""Tests for the side outputs of the experiment jobs. The malformed files are synthetic."""

from __future__ import annotations

from pathlib import Path

from creditloom import jobs
from creditloom.sources.versions import get_current_version
from tests.tables import NAN, day


def test_reports_are_written_and_replaced(spark, data, output):
    final_metrics = '{"test_auc": 0.73665, "test_f1": NaN, "best_threshold": 0.125, "config": {"hidden_dims": [8, 4]}}'
    jobs.build_final_report(
        spark,
        data.add(
            "metric_files", [(1, 7, "final_best_metrics.json", day(0), final_metrics)]
        ),
        output,
    )
    data.add(
        "metric_files",
        [
            (
                2,
                7,
                "offline_rl_metrics.json",
                day(0),
                '{"expected_reward_test": -0.00001}',
            ),
            (3, 7, "final_best_metrics.json", day(1), '{"test_auc": 0.9'),
            (4, 8, "final_best_metrics.json", day(0), "{}"),
        ],
    )
    lines = (
        jobs.build_final_report(spark, data.path, output)
        .orderBy("experiment_id", "line_no")
        .collect()
    )
    assert [row.text for row in lines] == [
        "- Test AUC: 0.7367",
        "- Best Test F1: nan at threshold 0.13",
        "- Estimated policy value (mean reward per case on test): -0.0000",
        "- No final supervised metrics found.",
        "- No offline RL metrics found.",
    ]
    (report_path,) = Path(
        get_current_version(spark, output), "reports", "experiment_id=7"
    ).glob("part-*")
    report_lines = report_path.read_text().splitlines()
    assert report_lines[0] == "# Final report of experiment 7"
    bullets = [line for line in report_lines if line.startswith("- ")]
    assert bullets == [
        '- Chosen setting: {"hidden_dims":[8,4]}',
        *(row.text for row in lines[:3]),
    ]


def test_unreadable_grid_files_are_listed(spark, data, output):
    payloads = [
        '[{"run_index": 1.0}]',
        '[{"run_index": 1}, {"run',
        None,
        "",
        '{"run_index": 2}',
    ]
    data.add(
        "metric_files",
        [
            (i, 1, "grid_results.json", day(i), payload)
            for i, payload in enumerate(payloads)
        ]
        * 2,
    )
    assert [
        row.run_index
        for row in jobs.read_grid_results(spark, data.path, output).collect()
    ] == [1]
    unreadable_df = spark.read.parquet(
        f"{get_current_version(spark, output)}/unreadable_versions"
    )
    assert sorted(row.version_id for row in unreadable_df.collect()) == [1, 2, 3, 4]


def test_invalid_log_lines_are_quarantined(spark, data, output):
    lines = [
        "epoch,step,min,max,mean,std",
        "1,10,0,1,0.5,nan",
        "",
        "2,20,0",
        "2,20,0,1,0.5,0.1 ",
    ]
    data.add(
        "training_log_lines",
        [(1, "w_grad.csv", line_no, line) for line_no, line in enumerate(lines, 1)] * 2,
    )
    metrics_df = jobs.read_training_logs(spark, data.path, output)
    assert dict(metrics_df.select("stat", "value").collect()) == {
        "min": 0,
        "max": 1,
        "mean": 0.5,
        "std": None,
    }
    quarantine_df = spark.read.parquet(
        f"{get_current_version(spark, output)}/quarantine"
    )
    assert sorted(row.line_no for row in quarantine_df.collect()) == [4, 5]


def test_early_stopping_reaches_late_improvement_only_with_enough_patience(spark, data):
    scores = [0.6, 0.7, 0.7, NAN, None, 0.8, 0.1]
    data.add(
        "training_steps",
        [(1, epoch, epoch, day(0), 8, 0.5, auc) for epoch, auc in enumerate(scores, 1)],
    )
    assert sorted(
        map(tuple, jobs.early_stopping_replay(spark, data.path).collect())
    ) == [
        (1, 3, True, 5, 2, 0.7, 2),
        (1, 5, False, 7, 6, 0.8, 0),
    ]
