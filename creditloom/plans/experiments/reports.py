"""Per-experiment result summaries: a scorecard table and Markdown reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    format_string,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from creditloom.functions.numbers import finite
from creditloom.plans.experiments.documents import (
    get_latest_documents,
    extract_typed_fields,
)
from creditloom.sources.tables import read_table
from creditloom.sources.versions import publish
from creditloom.sources.workspace import stage

REPORT_TEMPLATE = """# Final report of experiment %d

## Default classifier

- Chosen setting: %s
%s

ROC-AUC says how well loans are ordered by risk; F1 says how well defaults are caught at one threshold.

## Approval policy

%s

The value is in the units of the rewards that the policy learned from. Rewards taken from standardised features are
not money."""


def _format_metric(value: Column, decimals: int = 4) -> Column:
    formatted = format_string(f"%.{decimals}f", value)
    return (
        when(value.isNull(), "None")
        .when(finite(value).isNull(), "nan")
        .otherwise(formatted)
    )


def _build_section(document_name: str, missing_message: str, *lines: Column) -> Column:
    return when(~col(f"{document_name}.is_blank"), array(*lines)).otherwise(
        array(lit(missing_message))
    )


def write_reports(metric_files: DataFrame, folder: str) -> DataFrame:
    """Write one report per experiment under ``reports/experiment_id=<id>`` and return the reports' metric lines."""
    final_metrics = col("final_best_metrics.content")
    policy_metrics = col("offline_rl_metrics.content")
    classifier_lines = _build_section(
        "final_best_metrics",
        "- No final supervised metrics found.",
        format_string("- Test AUC: %s", _format_metric(final_metrics["test_auc"])),
        format_string(
            "- Best Test F1: %s at threshold %s",
            _format_metric(final_metrics["test_f1"]),
            _format_metric(final_metrics["best_threshold"], 2),
        ),
    )
    policy_lines = _build_section(
        "offline_rl_metrics",
        "- No offline RL metrics found.",
        format_string(
            "- Estimated policy value (mean reward per case on test): %s",
            _format_metric(policy_metrics["expected_reward_test"]),
        ),
    )
    config = struct(
        *extract_typed_fields(
            final_metrics["config"],
            "hidden_dims",
            "dropout",
            "lr",
            "batch_size",
            "epochs",
            "patience",
        )
    )
    sections = stage(
        get_latest_documents(
            metric_files, "final_best_metrics", "offline_rl_metrics"
        ).select(
            "experiment_id",
            when(final_metrics["config"].isNull(), "not recorded")
            .otherwise(to_json(config))
            .alias("setting"),
            classifier_lines.alias("classifier"),
            policy_lines.alias("policy"),
        )
    )

    section_texts = (array_join(section, "\n") for section in ("classifier", "policy"))
    reports = sections.select(
        "experiment_id",
        format_string(REPORT_TEMPLATE, "experiment_id", "setting", *section_texts),
    )
    # Creating many small files dominates the cost, so repartition across all cores regardless of data size.
    num_partitions = metric_files.sparkSession.sparkContext.defaultParallelism
    reports = reports.toDF("experiment_id", "value").repartition(
        num_partitions, "experiment_id"
    )
    reports.write.partitionBy("experiment_id").text(f"{folder}/reports")

    lines = sections.select(
        "experiment_id",
        posexplode(concat("classifier", "policy")).alias("place", "text"),
    )
    return lines.select("experiment_id", (col("place") + 1).alias("line_no"), "text")


def build_final_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each experiment's Markdown report from its metrics files, noting any missing files in the report.

    Replaces the reports from any previous run and returns the new reports' metric lines.
    """
    with publish(spark, output_dir) as folder:
        return write_reports(read_table(spark, data_dir, "metric_files"), folder)


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key metrics per experiment, with nulls where a stage produced no result.

    Shows the improvement from grid search over the fixed network, and the F1 improvement from threshold tuning.
    """
    metric_sources = {
        "fixed_test_auc": ("metrics", "test_auc"),
        "fixed_test_f1": ("metrics", "test_f1"),
        "grid_test_auc": ("grid_best_metrics", "test_auc"),
        "grid_test_f1": ("grid_best_metrics", "test_f1"),
        "tuned_test_f1": ("final_best_metrics", "test_f1"),
        "best_threshold": ("final_best_metrics", "best_threshold"),
        "policy_value": ("offline_rl_metrics", "expected_reward_test"),
        "policy_approval_rate": ("offline_rl_metrics", "avg_action_test"),
    }
    document_names = dict.fromkeys(document for document, _ in metric_sources.values())
    return get_latest_documents(
        read_table(spark, data_dir, "metric_files"), *document_names
    ).select(
        "experiment_id",
        *(
            finite(f"{document}.content.{key}").alias(name)
            for name, (document, key) in metric_sources.items()
        ),
    )
