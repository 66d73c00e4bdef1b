"""Staging of intermediate tables in the cluster's shared folder, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from creditloom.sources import files

SHARED_FOLDER_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_KEY} to a folder that every executor can reach"
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='creditloom-')}"
    files.remove_at_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/creditloom-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table to a new path as Parquet and read it back."""
    table.write.parquet(path, partitionBy=list(partition_by))
    stored_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return stored_df.select(*table.columns) if partition_by else stored_df


def materialize_with_metrics(
    table: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a table and collect aggregate metrics, such as its row count, in the same pass."""
    observation = Observation()
    stored_df = materialize(
        table.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return stored_df, observation.get


def stage(table: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Materialize a table in a temporary folder to truncate its lineage. Later reads benefit from column pruning."""
    with _scratch_folder(table.sparkSession) as path:
        stored_df = materialize(table, path)
        return (
            table.sparkSession.read.schema(read_as).parquet(path)
            if read_as
            else stored_df
        )


def stage_with_metrics(
    table: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    with _scratch_folder(table.sparkSession) as path:
        return materialize_with_metrics(table, path, **metrics)


@contextmanager
def _scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path for a temporary folder that is deleted when the application exits."""
    path = generate_unique_path(spark, "staged")
    yield path
    files.remove_at_exit(spark, path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
