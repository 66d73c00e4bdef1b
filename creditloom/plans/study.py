"""End-to-end study pipeline, run as a single resumable job."""

from __future__ import annotations

import json
import logging
import zlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from creditloom.models.network import load_latest_network
from creditloom.models.settings import GRID, Setting, numbered_settings
from creditloom.plans.decisions.transitions import Transitions, simulated_transitions
from creditloom.plans.experiments.reports import write_reports
from creditloom.plans.features.splits import filter_splits
from creditloom.plans.features.vectors import FeatureTable, split_and_fit
from creditloom.plans.ingestion.csv_extracts import LoanStore
from creditloom.plans.policies.learning import STEPS, learn_conservative_policy
from creditloom.plans.scoring.saved_networks import (
    compare_networks,
    evaluate_classifiers,
)
from creditloom.plans.training.grid_search import EPOCHS, refit_best, train_missing_runs
from creditloom.sources import files
from creditloom.sources.tables import create_local_table, read_table
from creditloom.sources.text_files import read_metric_folders
from creditloom.sources.versions import get_current_version, publish
from creditloom.sources.workspace import generate_unique_path, materialize

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "stage_no int, stage string, skipped boolean, measure string, value double"
)


class StudyPipeline:
    """Pipeline stages that run after ingestion. Each writes to the given folder and returns its summary metrics."""

    def __init__(
        self,
        loan_store: LoanStore,
        path: str,
        grid: Mapping[int, Setting],
        epochs: int,
        policy_steps: int,
    ):
        self.spark = loan_store.loans.spark
        self.book = loan_store
        self.path = path
        self.grid = grid
        self.epochs = epochs
        self.policy_steps = policy_steps
        self.folders: dict[str, str] = {}

    def run(self) -> list[dict]:
        stages: list[Callable[[str], dict]] = [
            self.loans,
            self.features,
            self.grid_search,
            self.evaluation,
            self.decision_dataset,
            self.policy,
            self.comparison,
            self.report,
        ]
        summary = []
        for stage_no, stage in enumerate(stages, 1):
            name = stage.__name__
            folder = get_current_version(self.spark, f"{self.path}/{name}")
            skipped = folder is not None
            log.info(
                "Stage %s %s", name, "is finished already" if skipped else "starts"
            )
            if not skipped:
                with publish(self.spark, f"{self.path}/{name}") as folder:
                    files.write_json(
                        self.spark, f"{folder}/figures.json", stage(folder)
                    )
            self.folders[name] = folder
            for metric, value in files.read_json(
                self.spark, f"{folder}/figures.json"
            ).items():
                summary.append(
                    dict(
                        stage_no=stage_no,
                        stage=name,
                        skipped=skipped,
                        measure=metric,
                        value=value,
                    )
                )
        return summary

    def loans(self, folder: str) -> dict:
        line_counts = (
            self.book.file_counts.read()
            .agg(F.sum("n_accepted"), F.sum("n_rejected"))
            .first()
        )
        return {
            "loans": self.book.loans.read().count(),
            "accepted_lines": line_counts[0],
            "rejected_lines": line_counts[1],
        }

    def features(self, folder: str) -> dict:
        feature_table = FeatureTable.store(
            *split_and_fit(self.book.loans.read()), folder
        )
        split_counts = {
            f"{split}_loans": count
            for split, count in feature_table.rows.groupBy("split").count().collect()
        }
        return {"width": feature_table.encoder.width, **split_counts}

    def grid_search(self, folder: str) -> dict:
        feature_table = self._feature_table()
        results = train_missing_runs(
            feature_table, self.grid, f"{self.path}/grid_runs", self.epochs
        )
        best_run = refit_best(feature_table, results, folder)
        return {
            "runs": len(results),
            "best_run_index": best_run["run_index"],
            "val_auc": best_run["val_auc"],
        }

    def evaluation(self, folder: str) -> dict:
        models_folder = self.folders["grid_search"]
        features_folder = self.folders["features"]
        (result,) = evaluate_classifiers(
            self.spark, self.book.path, models_folder, features_folder, folder
        )
        return {
            name: result[name] for name in ("test_auc", "test_f1", "best_threshold")
        }

    def decision_dataset(self, folder: str) -> dict:
        transitions_df = simulated_transitions(self._feature_table()).save(folder).rows
        return (
            transitions_df.agg(
                F.count("*").alias("decisions"), avg("action").alias("approval_rate")
            )
            .first()
            .asDict()
        )

    def policy(self, folder: str) -> dict:
        transitions = Transitions.load(self.spark, self.folders["decision_dataset"])
        learn_conservative_policy(transitions, self.policy_steps, folder)
        return files.read_json(self.spark, f"{folder}/offline_rl_metrics.json")

    def comparison(self, folder: str) -> dict:
        """Compare classifier and policy profit per loan on the test split, which neither was trained on."""
        classifier = load_latest_network(
            read_table(self.spark, self.folders["grid_search"], "saved_models"),
            "classifier",
        )
        policy = load_latest_network(
            read_table(self.spark, self.folders["policy"], "saved_models"), "policy"
        )
        threshold = files.read_json(
            self.spark, f"{self.folders['evaluation']}/figures.json"
        )["best_threshold"]
        test_loans = filter_splits(self._feature_table().rows, "test")
        action_pairs_df = compare_networks(
            self.book.loans.read(), classifier, policy, threshold, test_loans
        )
        model_action = col("model_action")
        policy_action = col("policy_action")
        gain = col("mean_gain")
        per_loan_metrics = {
            "model_value": model_action * gain,
            "policy_value": policy_action * gain,
            "disagreement_rate": F.abs(model_action - policy_action),
        }
        weighted_means = (
            (F.sum(col("n") * metric) / F.sum("n")).alias(name)
            for name, metric in per_loan_metrics.items()
        )
        return (
            materialize(action_pairs_df, f"{folder}/action_pairs")
            .agg(*weighted_means)
            .first()
            .asDict()
        )

    def report(self, folder: str) -> dict:
        metric_files = read_metric_folders(
            self.spark, self.folders["evaluation"], self.folders["policy"]
        )
        metric_lines = write_reports(
            metric_files.withColumn("experiment_id", lit(1)), folder
        )
        return {"metric_lines": metric_lines.count()}

    def _feature_table(self) -> FeatureTable:
        return FeatureTable.load(self.spark, self.folders["features"])


def run_whole_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Mapping | Sequence = GRID,
    epochs: int = EPOCHS,
    policy_steps: int = STEPS,
) -> DataFrame:
    """Run CSV ingestion, feature encoding, grid search, evaluation, decision simulation, policy training and reporting.

    Rerunning with the same ``output_dir`` skips completed stages. New or appended extracts, or different
    hyperparameters, start a new study alongside the existing one. Returns the summary metrics of each stage.
    """
    output_dir = output_dir or generate_unique_path(spark, "study")
    loan_store = LoanStore(spark, f"{output_dir}/book")
    grid = numbered_settings(grid)
    loan_store.load(read_table(spark, data_dir, "loan_csv_lines"))
    config_hash = zlib.crc32(
        json.dumps([sorted(grid.items()), epochs, policy_steps]).encode()
    )
    path = f"{output_dir}/study-{loan_store.file_counts.upserts:04d}-{config_hash:08x}"
    return create_local_table(
        spark,
        StudyPipeline(loan_store, path, grid, epochs, policy_steps).run(),
        SUMMARY_SCHEMA,
    )
