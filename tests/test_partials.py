from __future__ import annotations

import pytest
from pyspark import TaskContext

from creditloom.models import partials
from creditloom.models.partials import MERGED_UNIONS, tree_aggregate
from creditloom.session import temporary_setting


def test_single_partition_tasks_run_separately_and_session_config_is_restored(spark):
    tasks = [
        lambda partition_id, batches, key=key: [
            (key, TaskContext.get().taskAttemptId())
        ]
        for key in range(3)
    ]
    attempt_ids = tree_aggregate(spark.range(10).repartition(1), tasks, len(tasks), min)
    assert len(set(attempt_ids.values())) == 3
    assert spark.conf.get(MERGED_UNIONS, None) is None


def test_temporary_setting_restores_previous_value_on_error(spark):
    with temporary_setting(spark, MERGED_UNIONS, "true"):
        with pytest.raises(RuntimeError), temporary_setting(
            spark, MERGED_UNIONS, "false"
        ):
            raise RuntimeError
        assert spark.conf.get(MERGED_UNIONS, None) == "true"


@pytest.mark.parametrize("parts", [3, 9])
def test_partial_results_are_merged_in_order_before_collect(spark, monkeypatch, parts):
    monkeypatch.setattr(partials, "FAN_IN", 4)
    driver_merge_sizes = []

    def merge(results):
        driver_merge_sizes.append(len(results))
        return sum(results, [])

    actual = tree_aggregate(
        spark.range(0, parts, 1, parts),
        [lambda partition_id, batches: [(0, [partition_id])]],
        1,
        merge,
    )
    assert (actual, driver_merge_sizes) == ({0: list(range(parts))}, [1])
