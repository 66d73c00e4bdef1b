"""Queries over grid-search result files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from creditloom.functions.json_documents import nested_literal
from creditloom.functions.numbers import finite
from creditloom.models.settings import GRID, MAIN_SETTING
from creditloom.plans.experiments.documents import (
    parse_document,
    matches_json_file,
    get_latest_documents,
    extract_typed_fields,
)
from creditloom.sources.tables import read_table
from creditloom.sources.versions import publish

HYPERPARAMETER_KEYS = ("hidden_dims", "dropout", "lr", "batch_size")
PARAM_GRID_SCHEMA = "array<struct<run_index: int, hidden_dims: array<int>, dropout: double, lr: double, batch_size: int>>"


def parse_grid_searches(metric_files: DataFrame) -> DataFrame:
    """Return one row per experiment with readable grid results: ``version_id``, ``runs``, ``best_val_auc`` (the
    highest finite validation ROC-AUC) and ``leader`` (the first run with that score).
    """
    return (
        get_latest_documents(
            metric_files.where(matches_json_file("grid_results")), "grid_results"
        )
        .where(col("grid_results").isNotNull())
        .select(
            "experiment_id",
            "grid_results.version_id",
            col("grid_results.content").alias("runs"),
        )
        .withColumn("best_val_auc", array_max(transform("runs.val_auc", finite)))
        .withColumn(
            "leader",
            get(F.filter("runs", lambda run: run["val_auc"] == col("best_val_auc")), 0),
        )
    )


def read_grid_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each experiment's latest readable grid-search file into a typed table of runs.

    Truncated, empty or null versions are skipped and listed in the side output ``unreadable_versions``.
    """
    metric_files = read_table(spark, data_dir, "metric_files")
    unreadable_df = metric_files.where(
        matches_json_file("grid_results") & parse_document("grid_results").isNull()
    )
    with publish(spark, output_dir) as folder:
        unreadable_df.drop("body").distinct().write.parquet(
            f"{folder}/unreadable_versions"
        )
    runs = parse_grid_searches(metric_files).select(
        "experiment_id", posexplode("runs").alias("place", "run")
    )
    return runs.select(
        "experiment_id",
        (col("place") + 1).alias("position"),
        *extract_typed_fields("run", "run_index"),
        *extract_typed_fields("run.config", *HYPERPARAMETER_KEYS, "epochs", "patience"),
        *extract_typed_fields("run", "val_auc", "val_f1", "test_auc", "test_f1"),
    )


def best_grid_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each search's best run by validation ROC-AUC, taking the first on ties or if no run has a score."""
    non_empty_searches = parse_grid_searches(
        read_table(spark, data_dir, "metric_files")
    ).where(size("runs") > 0)
    return non_empty_searches.withColumn(
        "winner", coalesce("leader", get("runs", 0))
    ).select(
        "experiment_id",
        size("runs").alias("n_runs"),
        *extract_typed_fields("winner", "run_index", "val_auc", "test_auc"),
        *extract_typed_fields("winner.config", *HYPERPARAMETER_KEYS),
    )


def pending_grid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each experiment's pending grid runs with their hyperparameters."""
    grid = nested_literal(
        [{"run_index": index, **config._asdict()} for index, config in GRID.items()],
        PARAM_GRID_SCHEMA,
    )

    def is_pending(run: Column) -> Column:
        return ~array_contains(
            "grid_results.content.run_index", run["run_index"]
        ).eqNullSafe(True)

    experiments = get_latest_documents(
        read_table(spark, data_dir, "metric_files"), "grid_results"
    )
    return experiments.select("experiment_id", inline(F.filter(grid, is_pending)))


def grid_setting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare grid configs across experiments by mean validation ROC-AUC, gap to the best run and win count."""

    def is_comparable(run: Column) -> Column:
        return finite(run["run_index"]).isNotNull() & finite(run["val_auc"]).isNotNull()

    auc_gap = col("highest") - col("val_auc")
    return (
        parse_grid_searches(read_table(spark, data_dir, "metric_files"))
        .select(F.filter("runs", is_comparable).alias("runs"))
        .withColumn("highest", array_max("runs.val_auc"))
        .select("highest", explode("runs").alias("run"))
        .select(
            "highest", *extract_typed_fields("run", "run_index", "val_auc", "test_auc")
        )
        .groupBy("run_index")
        .agg(
            count("*").alias("n_runs"),
            avg("val_auc").alias("mean_val_auc"),
            avg(auc_gap).alias("mean_shortfall"),
            count_if(auc_gap == 0).alias("n_wins"),
            avg("test_auc").alias("mean_test_auc"),
        )
    )


def resolve_best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the config needed to rebuild the network from each experiment's best-metrics file.

    ``source`` is the key it was found under ('best_config' or 'config'), 'defaults' if the file has neither, or
    'missing' if there is no file. Values missing from the config fall back to those of the main classifier.
    """
    experiments = get_latest_documents(
        read_table(spark, data_dir, "metric_files"), "grid_best_metrics"
    )
    best_metrics = col("grid_best_metrics.content")
    source = (
        when(best_metrics.isNull(), "missing")
        .when(best_metrics["best_config"].isNotNull(), "best_config")
        .when(best_metrics["config"].isNotNull(), "config")
        .otherwise("defaults")
    )
    defaults = {
        "hidden_dims": list(MAIN_SETTING.hidden_dims),
        "dropout": MAIN_SETTING.dropout,
    }
    config_cols = extract_typed_fields(
        coalesce(best_metrics["best_config"], best_metrics["config"]), *defaults
    )
    resolved_cols = (
        when(best_metrics.isNotNull(), coalesce(value, lit(default))).alias(key)
        for value, (key, default) in zip(config_cols, defaults.items())
    )
    return experiments.select(
        "experiment_id",
        source.alias("source"),
        *resolved_cols,
        *extract_typed_fields(best_metrics, "val_auc", "test_auc"),
    )
