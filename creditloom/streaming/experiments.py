"""Streaming jobs that monitor grid searches and training runs in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, when

from creditloom.functions.numbers import finite
from creditloom.models.settings import GRID
from creditloom.plans.experiments.grid_files import parse_grid_searches
from creditloom.plans.experiments.training_steps import row_weighted_loss
from creditloom.streaming.runner import (
    deduplicate_stream,
    upsert_streaming_aggregation,
    read_stream,
)


def stream_grid_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each experiment's progress and best run as its grid-search file is rewritten.

    A truncated file or a late-arriving older version never replaces the latest complete version.
    """
    leaderboard = parse_grid_searches(
        read_stream(spark, data_dir, "metric_files")
    ).select(
        "experiment_id",
        "version_id",
        size("runs").alias("n_runs"),
        (size("runs") >= len(GRID)).alias("finished"),
        col("leader.run_index").try_cast("int").alias("best_run_index"),
        "best_val_auc",
    )
    return upsert_streaming_aggregation(
        leaderboard, ["experiment_id"], "leaderboard", output_dir, every
    )


def stream_training_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each training run's progress, row-weighted loss, best validation ROC-AUC and first non-finite loss."""
    steps = deduplicate_stream(
        read_stream(spark, data_dir, "training_steps").drop("logged_at"),
        "fit_id",
        "step",
    )
    diverged = col("loss").isNotNull() & finite("loss").isNull()
    progress = steps.groupBy("fit_id").agg(
        count("*").alias("n_steps"),
        F.max("step").alias("last_step"),
        F.max("epoch").alias("last_epoch"),
        row_weighted_loss().alias("running_loss"),
        F.max(finite("val_auc")).alias("best_val_auc"),
        F.min(when(diverged, col("step"))).alias("diverged_step"),
    )
    return upsert_streaming_aggregation(
        progress, ["fit_id"], "progress", output_dir, every
    )
