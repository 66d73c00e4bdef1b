"""Parse and analyse the CSV logs of policy training runs.

Files named '<tensor>_grad.csv' have a header and the fields epoch, step, min, max, mean and std. All other '.csv' files
have epoch, step and value. If an epoch was logged again after a restart, its last valid line is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    left,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    split,
    try_divide,
    when,
)

from creditloom.functions.numbers import DECIMAL_PATTERN, finite, anchor_pattern
from creditloom.sources import files
from creditloom.sources.tables import read_table
from creditloom.sources.versions import publish
from creditloom.sources.workspace import run_concurrently, materialize

GRADIENT_FILE_SUFFIX = "_grad.csv"
GRADIENT_STATS = ("min", "max", "mean", "std")
GRADIENT_HEADER = "epoch,step,min,max,mean,std"
LOSS_METRICS = ("loss", "td_loss", "conservative_loss")
LOSS_TOLERANCE = 1e-6


def write_log_files(
    spark: SparkSession, log_dir: str, logs: Mapping[str, Sequence[Sequence[float]]]
) -> None:
    """Write the CSV logs of one training run. ``logs`` maps each file name to rows of epoch, step and metric values."""
    for file_name, rows in logs.items():
        lines = [GRADIENT_HEADER] if file_name.endswith(GRADIENT_FILE_SUFFIX) else []
        lines += [",".join(map(str, row)) for row in rows]
        files.write_text(spark, f"{log_dir}/{file_name}", "\n".join(lines) + "\n")


def _is_gradient_file() -> Column:
    return col("file_name").endswith(GRADIENT_FILE_SUFFIX)


def _is_valid_line() -> Column:
    def matches_format(n_values: int) -> Column:
        return col("line").rlike(
            anchor_pattern(
                f"[0-9]{{1,9}},[0-9]{{1,9}}(?:,(?:{DECIMAL_PATTERN}|nan|inf|-inf)){{{n_values}}}"
            )
        )

    return when(_is_gradient_file(), matches_format(len(GRADIENT_STATS))).otherwise(
        matches_format(1)
    )


def _strip_file_suffix(suffix: str) -> Column:
    return left("file_name", length("file_name") - len(suffix))


def parse_epoch_logs(lines: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Parse log lines into one row per run, file and ``epoch``, with ``step`` and the given value columns."""
    split_lines = lines.where(_is_valid_line()).withColumn("fields", split("line", ","))
    values = {
        name: finite(get("fields", i).try_cast("double"))
        for i, name in enumerate(value_columns, 2)
    }
    values["step"] = get("fields", 1).try_cast("bigint")
    return split_lines.groupBy(
        "run_id", "file_name", get("fields", 0).try_cast("int").alias("epoch")
    ).agg(*(max_by(value, "line_no").alias(name) for name, value in values.items()))


def read_training_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse both log formats and materialize a long-format table of metrics per run and epoch.

    'nan' and 'inf' become null. Invalid lines, except headers and empty lines, are written to ``quarantine``.
    """
    lines = read_table(spark, data_dir, "training_log_lines").where(
        col("file_name").endswith(".csv")
    )
    stat_names = when(_is_gradient_file(), lit(list(GRADIENT_STATS))).otherwise(
        lit(["value"])
    )
    metrics = (
        parse_epoch_logs(lines, GRADIENT_STATS)
        .select("*", posexplode(stat_names).alias("place", "stat"))
        .withColumns(
            {
                "metric": _strip_file_suffix(".csv"),
                "value": get(array(*GRADIENT_STATS), col("place")),
            }
        )
        .select("run_id", "metric", "epoch", "stat", "step", "value")
    )
    invalid = lines.where(
        ~_is_valid_line() & ~col("line").isin("", GRADIENT_HEADER, "epoch,step,value")
    ).distinct()
    with publish(spark, output_dir) as version_dir:
        materialized_metrics, _ = run_concurrently(
            spark,
            lambda: materialize(metrics, f"{version_dir}/metrics"),
            lambda: materialize(invalid, f"{version_dir}/quarantine"),
        )
    return materialized_metrics


def _pivot_metrics(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot to one row per run and epoch with a column per metric. ``files`` counts the files containing the epoch."""
    epochs = parse_epoch_logs(
        lines.where(col("file_name").isin([f"{name}.csv" for name in metrics])),
        ["value"],
    )
    return epochs.groupBy("run_id", "epoch").agg(
        *(
            F.max(when(col("file_name") == f"{name}.csv", col("value"))).alias(name)
            for name in metrics
        ),
        count("*").alias("files"),
    )


def loss_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each epoch's logged loss equals its temporal-difference (TD) loss plus its conservative loss.

    ``status`` is 'incomplete' if a file lacks the epoch, 'diverged' if a loss is not finite, else 'ok' or 'mismatch'.
    """
    abs_error = F.abs(col("loss") - (col("td_loss") + col("conservative_loss")))
    status = (
        when(col("files") < len(LOSS_METRICS), "incomplete")
        .when(abs_error.isNull(), "diverged")
        .when(abs_error <= LOSS_TOLERANCE, "ok")
        .otherwise("mismatch")
    )
    losses = _pivot_metrics(
        read_table(spark, data_dir, "training_log_lines"), LOSS_METRICS
    )
    return losses.select("run_id", "epoch", *LOSS_METRICS, status.alias("status"))


def gradient_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise logged gradients per training run and tensor, to detect vanishing or exploding gradients."""
    lines = read_table(spark, data_dir, "training_log_lines").where(_is_gradient_file())
    return (
        parse_epoch_logs(lines, GRADIENT_STATS)
        .groupBy("run_id", _strip_file_suffix(GRADIENT_FILE_SUFFIX).alias("tensor"))
        .agg(
            count("*").alias("n_epochs"),
            F.min("min").alias("grad_min"),
            F.max("max").alias("grad_max"),
            avg("mean").alias("grad_mean"),
            min_by("std", "epoch").alias("first_std"),
            max_by("std", "epoch").alias("last_std"),
        )
    )


def training_step_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training run's throughput and the time spent on batch sampling and weight updates.

    Seconds per step are averaged over the epochs for which all three timings were logged.
    """
    prefix_by_metric = {
        "time_step": "step",
        "time_sample_batch": "sample",
        "time_algorithm_update": "update",
    }
    return (
        _pivot_metrics(
            read_table(spark, data_dir, "training_log_lines"), list(prefix_by_metric)
        )
        .dropna()
        .groupBy("run_id")
        .agg(
            count("*").alias("n_epochs"),
            *(
                avg(metric).alias(f"{prefix}_seconds")
                for metric, prefix in prefix_by_metric.items()
            ),
        )
        .withColumn("steps_per_second", try_divide(lit(1.0), "step_seconds"))
    )
