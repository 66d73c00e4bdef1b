"""Classification metrics and threshold tuning. A score at or above the threshold predicts a default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, log, when

from creditloom.operators.thresholds import (
    STEPS,
    at_best,
    confusion_cells,
    f1_score,
    f1_sweep,
)
from creditloom.plans.book import HOLDOUTS, read_scored_outcomes

MIN_PROBABILITY = 1e-15


def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute confusion matrix counts, F1, accuracy and log loss per model and holdout."""
    cells = confusion_cells(threshold)
    p_true_class = when(col("target") == 1, col("p_default")).otherwise(
        1 - col("p_default")
    )
    log_loss = -log(greatest(p_true_class, lit(MIN_PROBABILITY)))
    return (
        read_scored_outcomes(spark, data_dir, holdouts=HOLDOUTS)
        .groupBy("model_id", "holdout")
        .agg(
            *(F.sum(cell).alias(name) for name, cell in cells.items()),
            avg(log_loss).alias("log_loss"),
        )
        .withColumns(
            {"f1": f1_score(), "accuracy": expr("(tp + tn) / (tp + fp + fn + tn)")}
        )
        .select("model_id", "holdout", *cells, "f1", "accuracy", "log_loss")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep thresholds from 1% to 99% over each model's test scores and flag the lowest one that maximises F1."""
    sweep = f1_sweep(
        read_scored_outcomes(spark, data_dir, holdouts=["test"]), ["model_id"]
    )
    return sweep.withColumn(
        "is_best",
        col("percent") == at_best("percent").over(Window.partitionBy("model_id")),
    )


def threshold_from_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's threshold on the validation set and evaluate it on the test set.

    ``best_test_f1`` is the F1 from tuning on the test set itself; its gap to ``test_f1`` is the optimistic bias.
    """
    sweep = f1_sweep(
        read_scored_outcomes(spark, data_dir, holdouts=HOLDOUTS),
        ["model_id", "holdout"],
    )
    f1_by_holdout = sweep.groupBy("model_id", "percent").agg(
        *(
            F.max(when(col("holdout") == holdout, col("f1"))).alias(holdout)
            for holdout in HOLDOUTS
        )
    )
    return (
        f1_by_holdout.dropna()
        .groupBy("model_id")
        .agg(
            (at_best("percent", f1="val") / STEPS).alias("threshold"),
            F.max("val").alias("val_f1"),
            at_best("test", f1="val").alias("test_f1"),
            F.max("test").alias("best_test_f1"),
        )
    )
