"""Analyse the per-batch training records of classifier fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from creditloom.functions.numbers import finite, sum_where
from creditloom.operators.rows import deduplicate
from creditloom.sources.tables import read_table

EPOCH_BLOCK_BITS = 16


def is_valid_step() -> Column:
    return finite("loss").isNotNull() & (coalesce("batch_rows", lit(0)) > 0)


def row_weighted_loss() -> Column:
    """Aggregate valid steps into a mean loss weighted by batch size, so a partial final batch has less weight."""
    is_valid = is_valid_step()
    return try_divide(
        sum_where(is_valid, col("loss") * col("batch_rows")),
        sum_where(is_valid, "batch_rows"),
    )


def epoch_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch losses into row-weighted and unweighted means per fit and epoch.

    Steps without a finite loss or without rows are excluded and counted in ``n_skipped``.
    """
    steps = read_table(spark, data_dir, "training_steps").select(
        "fit_id", "step", "epoch", "batch_rows", "loss"
    )
    is_valid = is_valid_step()
    return (
        deduplicate(steps, "fit_id", "step")
        .groupBy("fit_id", "epoch")
        .agg(
            count_if(is_valid).alias("n_steps"),
            count_if(~is_valid).alias("n_skipped"),
            sum_where(is_valid, "batch_rows").alias("n_rows"),
            row_weighted_loss().alias("weighted_loss"),
            avg(when(is_valid, col("loss"))).alias("mean_loss"),
        )
    )


def _compute_running_best_epoch(steps: DataFrame) -> DataFrame:
    """Return the 1-based position (``place``) and running best epoch (``record``) for each fit and logged ``epoch``.

    Ties go to the earliest epoch. Running values are computed within blocks of epochs and then propagated across
    blocks, so no window partition exceeds 65,536 rows regardless of the number of epochs.
    """

    def build_sort_key(score: Column, position: Column, epoch: Column) -> Column:
        """Build a struct whose maximum is the highest score, with ties broken by earliest epoch."""
        fields = (
            score.alias("score"),
            (-position).alias("earliness"),
            position.alias("place"),
            epoch.alias("epoch"),
        )
        return when(score.isNotNull(), struct(*fields))

    last_score = max_by("val_auc", when(col("val_auc").isNotNull(), col("step")))
    block_window = Window.partitionBy("fit_id", "block").orderBy("epoch")
    epochs = (
        steps.groupBy("fit_id", "epoch")
        .agg(finite(last_score).alias("score"))
        .withColumn("block", shiftright("epoch", EPOCH_BLOCK_BITS))
        .withColumn("place", row_number().over(block_window))
        .withColumn(
            "record",
            F.max(build_sort_key(col("score"), col("place"), col("epoch"))).over(
                block_window
            ),
        )
    )

    preceding_window = (
        Window.partitionBy("fit_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fit_sort_key = build_sort_key(
        col("record.score"), col("record.place") + col("offset"), col("record.epoch")
    )
    block_prefixes = (
        epochs.groupBy("fit_id", "block")
        .agg(count("*").alias("epochs"), F.max("record").alias("record"))
        .withColumn("offset", coalesce(F.sum("epochs").over(preceding_window), lit(0)))
        .select(
            "fit_id",
            "block",
            "offset",
            F.max(fit_sort_key).over(preceding_window).alias("earlier_record"),
        )
    )
    return epochs.join(block_prefixes, ["fit_id", "block"]).select(
        "fit_id",
        "epoch",
        (col("place") + col("offset")).alias("place"),
        greatest("earlier_record", fit_sort_key).alias("record"),
    )


def early_stopping_replay(
    spark: SparkSession, data_dir: str, patiences: Sequence[int] = (3, 5)
) -> DataFrame:
    """Simulate early stopping on each logged fit and report the stop epoch, best epoch and number of epochs saved.

    An epoch improves if its validation ROC-AUC is finite and exceeds all earlier scores. A fit stops as soon as it
    completes ``patience`` consecutive epochs without improvement.
    """
    epochs = _compute_running_best_epoch(read_table(spark, data_dir, "training_steps"))
    should_stop = col("place") - coalesce("record.place", lit(0)) >= col("patience")
    epoch_state = struct("place", "epoch", "record")
    return (
        epochs.withColumn("patience", explode(lit(list(patiences))))
        .groupBy("fit_id", "patience")
        .agg(
            F.min(when(should_stop, epoch_state)).alias("stop"),
            F.max(epoch_state).alias("last"),
        )
        .withColumn("end", coalesce("stop", "last"))
        .select(
            "fit_id",
            "patience",
            col("stop").isNotNull().alias("stopped"),
            col("end.epoch").alias("stop_epoch"),
            col("end.record.epoch").alias("best_epoch"),
            col("end.record.score").alias("best_auc"),
            (col("last.place") - col("end.place")).cast("int").alias("epochs_saved"),
        )
    )
