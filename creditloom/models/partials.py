"""Tree aggregation of model-sized partial results, with a bounded fan-in so that no task receives too many."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from creditloom.session import get_shuffle_partitions, temporary_setting

FAN_IN = 32
MERGED_UNIONS = "spark.sql.unionOutputPartitioning"
PARTIALS = "key int, part int, payload binary"

# Takes a partition id and that partition's record batches, and yields (key, result) pairs.
Task = Callable[[int, Iterator[pa.RecordBatch]], Iterable[tuple[int, Any]]]


def tree_aggregate(
    table: DataFrame, tasks: Sequence[Task], keys: int, merge: Callable[[list], Any]
) -> dict[int, Any]:
    """Run every task on every non-empty partition of a stored or cached table, and merge the results per key.

    Results are merged in partition order, so that the output does not depend on task completion order.
    ``keys`` is the number of distinct keys that the tasks emit. All merging happens on the executors, so the driver
    collects one result per key regardless of the partition count.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        merged = merge(
            [pickle.loads(payload) for payload in group["payload"].to_pylist()]
        )
        return pa.table(
            {
                "key": group["key"][:1],
                "part": group["group"][:1],
                "payload": [pickle.dumps(merged)],
            }
        )

    num_parts = table.rdd.getNumPartitions()
    tagged_df = table.withColumn("part", spark_partition_id())
    partials_df = reduce(
        DataFrame.union,
        (tagged_df.mapInArrow(_wrap_task(task), PARTIALS) for task in tasks),
    )
    while num_parts > 1:
        num_parts = math.ceil(num_parts / FAN_IN)
        grouped_df = partials_df.withColumn("group", (col("part") / FAN_IN).cast("int"))
        grouped_df = grouped_df.repartition(
            min(num_parts * keys, get_shuffle_partitions(table.sparkSession)),
            "key",
            "group",
        )
        partials_df = grouped_df.groupBy("key", "group").applyInArrow(
            merge_group, PARTIALS
        )

    # Spark would otherwise run the branches of a union of single partitions sequentially in one task.
    with temporary_setting(table.sparkSession, MERGED_UNIONS, "false"):
        merged = partials_df.toArrow()
    return {
        row["key"]: merge([pickle.loads(row["payload"])]) for row in merged.to_pylist()
    }


def _wrap_task(task: Task):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        part = first.column("part")[:1]
        for key, result in task(
            part[0].as_py(),
            (batch.drop_columns("part") for batch in chain([first], batches)),
        ):
            yield pa.record_batch(
                {
                    "key": pa.array([key], pa.int32()),
                    "part": part,
                    "payload": [pickle.dumps(result)],
                }
            )

    return run
