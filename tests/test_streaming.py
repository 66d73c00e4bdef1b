"""Tests for streaming jobs with out-of-order and duplicate input, restarts between batches and mid-batch failures."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from creditloom import jobs
from creditloom.sources.versions import list_published_versions
from creditloom.streaming import runner, sql
from creditloom.streaming.delayed_rewards import RewardLedger
from tests import brute_force, odd_book
from tests.tables import assert_matches_sql, index_by_key, day, crash_at_upsert

ROW_GENERATORS = {
    "loans": odd_book.loans,
    "loan_updates": odd_book.updates,
    "decision_log": odd_book.decisions,
    "metric_files": odd_book.metric_files,
    "training_steps": odd_book.training_steps,
}


def make_overlapping_batches(table_name: str) -> list[list]:
    rows = ROW_GENERATORS[table_name](Random(1))
    Random(2).shuffle(rows)
    return [rows[0::3], rows[1::3] + rows[:40], rows[2::3] + rows[-40:]]


@pytest.mark.parametrize(
    "job, tables, stored",
    [
        (jobs.stream_loan_outcomes, ["loan_updates"], "outcomes"),
        (jobs.stream_daily_approvals, ["decision_log"], "daily_approvals"),
        (jobs.stream_delayed_rewards, ["decision_log", "loan_updates"], "rewards"),
        (jobs.stream_grid_leaderboard, ["metric_files"], "leaderboard"),
        (jobs.stream_training_progress, ["training_steps"], "progress"),
    ],
)
def test_result_is_unaffected_by_ordering_batching_and_failures(
    spark, data, output, job, tables, stored
):
    for batch_index in range(3):
        for table_name in tables:
            data.add(table_name, make_overlapping_batches(table_name)[batch_index])
        if batch_index:
            with crash_at_upsert(stored, after=batch_index == 1), pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                job(spark, data.path, output)
        assert_matches_sql(
            job(spark, data.path, output), getattr(sql, job.__name__.upper()), data.path
        )


def test_late_files_are_processed_regardless_of_modification_time(spark, data, output):
    first_batch, second_batch, _ = make_overlapping_batches("training_steps")
    jobs.stream_training_progress(
        spark, data.add("training_steps", first_batch), output
    )
    for path in Path(data.add("training_steps", second_batch)).glob("*/*.parquet"):
        os.utime(path, (day(0).timestamp(),) * 2)
    assert_matches_sql(
        jobs.stream_training_progress(spark, data.path, output),
        sql.STREAM_TRAINING_PROGRESS,
        data.path,
    )


def test_each_loan_gets_one_decision_across_micro_batches(
    spark, data, output, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    data.add("saved_models", odd_book.saved_models(Random(3)))
    first_batch, *remaining_batches = make_overlapping_batches("loans")
    jobs.stream_score_loans(spark, data.add("loans", first_batch), output)
    for rows in remaining_batches:
        data.add("loans", rows)
    decisions = index_by_key(
        jobs.stream_score_loans(spark, data.path, output), "loan_id"
    )
    network = brute_force.table(data.path, "saved_models")[0]
    loans = brute_force.read_distinct_loans(data.path)
    assert decisions.keys() == loans.keys()
    for loan_id, loan in loans.items():
        score = brute_force.default_probability(loan, network)
        assert list(decisions[loan_id].values()) == pytest.approx(
            [loan_id, 9, score, int(score < 0.26)]
        )


def test_updates_with_null_loan_id_or_timestamp_are_quarantined_once(
    spark, odd_dir, output
):
    jobs.stream_loan_outcomes(spark, odd_dir, output)
    updates = brute_force.table(odd_dir, "loan_updates")
    expected = {
        row["update_id"]
        for row in updates
        if row["loan_id"] is None or row["changed_at"] is None
    }
    assert (
        index_by_key(spark.read.parquet(f"{output}/quarantine"), "update_id").keys()
        == expected
    )


def test_reward_is_deferred_updated_and_retracted_as_status_changes(
    spark, data, output
):
    def apply_update_and_get_rewards(
        update_id: int, changed_day: int, status: str
    ) -> list[int]:
        data.add(
            "loan_updates", [(update_id, 5, day(changed_day), day(900), status, None)]
        )
        return [
            row.reward
            for row in jobs.stream_delayed_rewards(spark, data.path, output).collect()
        ]

    data.add("decision_log", [(1, 5, "core", day(0), day(0), 1, 0.5)])
    assert apply_update_and_get_rewards(1, 10, "Current") == []
    assert RewardLedger(spark, output).waiting_decisions().count() == 1
    assert apply_update_and_get_rewards(2, 30, "Default") == [0]
    assert apply_update_and_get_rewards(3, 20, "Fully Paid") == [0]
    assert apply_update_and_get_rewards(4, 30, "Fully Paid") == [1]
    assert apply_update_and_get_rewards(5, 40, "Current") == []


def test_small_reward_batch_reads_and_writes_only_affected_data(
    spark, data, output, ranged_reads
):
    data.add(
        "decision_log",
        [(key, key, "core", day(0), day(0), 1, 0.5) for key in range(1000)],
    )
    data.add(
        "loan_updates",
        [(key, key, day(1), day(1), "Fully Paid", None) for key in range(1000)],
    )
    jobs.stream_delayed_rewards(spark, data.path, output)
    ranged_reads.clear()
    data.add("loan_updates", [(1000, 555, day(2), day(2), "Default", None)])
    rewards = index_by_key(
        jobs.stream_delayed_rewards(spark, data.path, output), "decision_id"
    )
    assert [key for key in range(1000) if not rewards[key]["reward"]] == [555]
    assert len(ranged_reads) == 3 and all(
        spark.read.parquet(path).count() <= 100 for path in ranged_reads
    )
    assert (
        spark.read.parquet(
            RewardLedger(spark, output).rewards.live_folders()[-1]
        ).count()
        == 1
    )


def test_state_partitions_are_configurable_with_default_minimum_on_clusters(
    spark, odd_dir, output
):
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn", defaultParallelism=2)
    )
    assert runner.get_state_partitions(cluster_session) == 200
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(runner.STATE_PARTITIONS_SETTING, 3)
    try:
        jobs.stream_grid_leaderboard(spark, odd_dir, output)
    finally:
        spark.conf.unset(runner.STATE_PARTITIONS_SETTING)
    assert len(list(Path(output).glob("checkpoints/leaderboard/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_daily_approvals_use_utc_regardless_of_session_time_zone(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_matches_sql(
            jobs.stream_daily_approvals(spark, odd_dir),
            sql.STREAM_DAILY_APPROVALS,
            odd_dir,
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stream_with_trigger_interval_runs_until_stopped(spark, data, output):
    def await_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(list_published_versions(spark, f"{output}/progress")) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    first_batch, second_batch, _ = make_overlapping_batches("training_steps")
    data.add("training_steps", first_batch)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_training_progress, spark, data.path, output, "1 second"
        )
        try:
            await_batches(1)
            data.add("training_steps", second_batch)
            await_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), sql.STREAM_TRAINING_PROGRESS, data.path)
