"""Training jobs for individual loan default classifiers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.functions.numbers import sigmoid
from creditloom.models.classifiers import Holdout, Run, train_with_early_stopping
from creditloom.models.network import Network, forward, load_latest_network
from creditloom.models.settings import MAIN_SETTING, SMALL_CLASSIFIER, Setting
from creditloom.models.trainer import sharded, train
from creditloom.operators.ranking import first_rows_by_key
from creditloom.plans.features.splits import filter_splits
from creditloom.plans.features.vectors import (
    KEY_COLUMNS,
    FeatureTable,
    basic_features,
    saved_or_fresh_features,
)
from creditloom.sources import files
from creditloom.sources.tables import read_loans, read_table
from creditloom.sources.versions import publish
from creditloom.sources.workspace import generate_unique_path

log = logging.getLogger(__name__)


def _save_and_score(
    features: FeatureTable, network: Network, history: list[dict], folder: str
) -> DataFrame:
    """Save a trained network with its training history and test metrics, then score every loan."""
    spark = features.rows.sparkSession
    (metrics,) = Holdout.of(filter_splits(features.rows, "test")).measure(
        [network.layers]
    )
    log.info("Test ROC-AUC %s, F1 %s", *metrics)
    network.save(spark, folder)
    files.write_json(spark, f"{folder}/epochs.json", history)
    files.write_json(
        spark,
        f"{folder}/metrics.json",
        {"test_auc": metrics.auc, "test_f1": metrics.f1},
    )
    return features.rows.select(
        *KEY_COLUMNS, sigmoid(forward("features", network.layers)[0]).alias("p_default")
    )


def train_small_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_cap: int | None = None,
    epochs: int = 5,
) -> DataFrame:
    """Train the basic default classifier from raw loans in one job, save it and score every labelled loan.

    The network has hidden layers of 128 and 64 units and is fitted on the training split of ``encode_and_split``.
    ``row_cap`` limits a trial run to the loans with the lowest ids.
    """
    loans = read_loans(spark, data_dir)
    features = basic_features(
        loans if row_cap is None else first_rows_by_key(loans, "loan_id", row_cap)
    )
    history = []
    with sharded(
        filter_splits(features.rows, "train"),
        "loan_id",
        ["target"],
        features.encoder.width,
    ) as shards:
        for (fit,) in train(shards, [SMALL_CLASSIFIER], epochs):
            history.append(
                {"epoch": fit.epoch, "train_loss": fit.mean_losses()["loss"]}
            )
            log.info("%s", history[-1])
    with publish(spark, output_dir) as folder:
        return _save_and_score(
            features,
            Network(1, "classifier", features.encoder, fit.layers()),
            history,
            folder,
        )


def fit_with_early_stopping(
    features: FeatureTable, config: Setting, path: str
) -> tuple[Network, Run]:
    """Train on the 'train' split with early stopping on 'val', and return the best network and the training run.

    A checkpoint is saved under ``path`` each time the validation score improves.
    """
    spark = features.rows.sparkSession
    validation = Holdout.of(filter_splits(features.rows, "val"), reused=True)
    if not validation.has_both_targets:
        raise ValueError(
            "Cannot stop early: the validation split needs both repaid and defaulted loans"
        )

    with sharded(
        filter_splits(features.rows, "train"),
        "loan_id",
        ["target"],
        features.encoder.width,
    ) as shards:
        for runs in train_with_early_stopping(shards, validation, {1: config}):
            (run,) = runs.values()
            if run.best.epoch == len(run.history):
                with publish(spark, path) as checkpoint_folder:
                    Network(1, "classifier", features.encoder, run.best.layers()).save(
                        spark, checkpoint_folder
                    )
    return (
        load_latest_network(
            read_table(spark, checkpoint_folder, "saved_models"), "classifier"
        ),
        run,
    )


def train_early_stopped_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    max_epochs: int = MAIN_SETTING.epochs,
    patience: int = MAIN_SETTING.patience,
    weight_decay: float = MAIN_SETTING.weight_decay,
) -> DataFrame:
    """Train the main default classifier with early stopping on validation ROC-AUC, evaluate it and score every loan.

    The network has batch-normalised hidden layers of 256 and 128 units and uses the splits of ``prepare_features``,
    which are either loaded from ``features_dir`` or computed. The weights are checkpointed under ``best_so_far`` at
    each improvement, and the last checkpoint is evaluated on the test split.
    """
    output_dir = output_dir or generate_unique_path(spark, "classifier")
    features = saved_or_fresh_features(spark, data_dir, features_dir)
    config = MAIN_SETTING._replace(
        epochs=max_epochs, patience=patience, weight_decay=weight_decay
    )
    best_network, run = fit_with_early_stopping(
        features, config, f"{output_dir}/best_so_far"
    )
    with publish(spark, output_dir) as folder:
        scored = _save_and_score(features, best_network, run.history, folder)
    return scored.withColumns(
        {"best_epoch": lit(run.best.epoch), "epochs_run": lit(len(run.history))}
    )
