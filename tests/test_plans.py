"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from creditloom import jobs
from creditloom.models.network import iter_network_batches
from creditloom.operators import joins
from creditloom.plans.features.splits import filter_splits
from creditloom.plans.policies.learning import load_or_create_transitions
from creditloom.plans.scoring.saved_networks import classify, read_saved_models
from creditloom.sources.tables import read_loans


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_summary_prunes_columns_and_shuffles_once(spark, odd_dir, plan_of):
    plan = plan_of(jobs.default_rate_by_purpose(spark, odd_dir))
    assert "ReadSchema: struct<loan_status:string,purpose:string>" in plan
    assert count_plan_nodes(plan, "Exchange") == 1


def test_filters_are_pushed_down(spark, odd_dir, plan_of):
    assert "EqualTo(holdout,test)" in plan_of(jobs.threshold_sweep(spark, odd_dir))
    assert "EqualTo(file_name,grid_results.json)" in plan_of(
        jobs.best_grid_run(spark, odd_dir)
    )


def test_label_filter_is_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(jobs.default_rate_by_purpose(spark, odd_dir))
    assert re.search(r"PushedFilters: .*StringContains\(loan_status,Fully Paid\)", plan)


def test_salt_buckets_scale_with_row_count_of_each_skewed_key(spark):
    counts_df = spark.range(3000).selectExpr(
        "id AS key", f"id * {joins.ROWS_PER_SLICE} AS n"
    )
    assert sorted(
        row._slices for row in joins.salt_buckets_per_key(counts_df, "key").collect()
    ) == list(range(2, 3000))


def test_policy_observations_stay_sparse(spark, odd_dir):
    transitions = load_or_create_transitions(spark, odd_dir, None)
    assert (
        len(transitions.rows.first().observation["values"])
        == 12
        < transitions.encoder.width
    )


def test_split_filter_prunes_partitions(spark, odd_dir, plan_of):
    plan = plan_of(filter_splits(jobs.load_or_make_splits(spark, odd_dir), "val"))
    assert re.search(r"PartitionFilters: .*split#\d+ = val", plan)


def test_top_categories_applies_partial_limit_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"row_number\(\), 15, Partial", plan_of(jobs.top_categories(spark, odd_dir))
    )


def test_json_parsing_and_udfs_are_evaluated_once(spark, odd_dir, plan_of):
    assert (
        plan_of(jobs.grid_setting_comparison(spark, odd_dir)).count("from_json(") == 1
    )
    assert (
        count_plan_nodes(
            plan_of(jobs.compare_saved_networks(spark, odd_dir)), "ArrowEvalPython"
        )
        == 1
    )
    loans_df, (networks,) = read_loans(spark, odd_dir), iter_network_batches(
        read_saved_models(spark, odd_dir), "classifier"
    )
    assert (
        count_plan_nodes(
            plan_of(classify(loans_df.distinct(), networks, "loan_id")),
            "ArrowEvalPython",
        )
        == 1
    )


@pytest.mark.parametrize(
    "job, tables, shuffles",
    [
        (jobs.greedy_policy_value, 2, 4),
        (jobs.policy_value_by_segment, 2, 4),
        (jobs.policy_disagreement, 3, 5),
        (jobs.doubly_robust_value, 3, 6),
        (jobs.roc_auc_by_state, 2, 7),
    ],
)
def test_large_joins_scan_each_table_once_without_broadcast(
    spark, odd_dir, as_if_large, plan_of, job, tables, shuffles
):
    plan = plan_of(job(spark, odd_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (tables, shuffles)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)
