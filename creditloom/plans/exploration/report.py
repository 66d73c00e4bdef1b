"""Run the full exploratory analysis as a single job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from creditloom.functions.loan_fields import available_features
from creditloom.plans.exploration import categories, correlations, distributions
from creditloom.plans.exploration.overview import count_targets
from creditloom.sources.tables import create_local_table, read_loans
from creditloom.sources.versions import publish
from creditloom.sources.workspace import (
    run_concurrently,
    stage,
    materialize,
    materialize_with_metrics,
)

SUMMARY_SCHEMA = """
    table_name string, table_rows bigint, loaded_rows bigint, loaded_columns int, paid_rows bigint,
    default_rows bigint, unlabelled_rows bigint
"""


def build_exploration_tables(loans: DataFrame) -> dict[str, DataFrame]:
    """Build the eight summary tables, keyed by name, from three shared aggregates. Missing columns are skipped."""
    value_counts, category_counts, target_correlations = run_concurrently(
        loans.sparkSession,
        lambda: distributions.count_values(loans, correlations.CREDIT_FEATURES),
        lambda: stage(categories.count_categories(loans, categories.CATEGORY_COLUMNS)),
        lambda: stage(correlations.correlate_with_target(loans)),
    )
    top_features = [
        row.feature
        for row in correlations.select_top_correlations(target_correlations).collect()
    ]
    missing_columns = {
        name: lit(None).cast("string")
        for name in ("purpose", "loan_amnt")
        if name not in loans.columns
    }
    purposes = (
        []
        if missing_columns
        else categories.collect_top_purposes(
            category_counts, distributions.MAX_BOX_PLOT_PURPOSES
        )
    )
    return {
        "numeric_profile": distributions.build_profile_table(
            value_counts, available_features(loans, distributions.PROFILE_FEATURES)
        ),
        "feature_histograms": distributions.build_histogram_table(value_counts),
        "target_correlation": correlations.build_ranking_table(target_correlations),
        "box_stats_by_target": distributions.build_box_plot_table(value_counts),
        "density_by_target": distributions.build_density_table(
            value_counts, top_features
        ),
        "loan_amount_box_by_purpose": distributions.build_amount_box_plot_table(
            loans.withColumns(missing_columns), purposes
        ),
        "top_categories": categories.build_top_category_table(category_counts),
        "default_rate_by_purpose": categories.build_purpose_rate_table(category_counts),
    }


def _write_and_count(table: DataFrame, path: str) -> int:
    _, metrics = materialize_with_metrics(table, path, rows=count("*"))
    return metrics["rows"]


def explore_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile a loan book in one job and write the data for every summary table and chart.

    The eight summary tables and ``target_counts`` atomically replace the previous run's output. Returns one row per
    summary table with its row count, the input dimensions and the counts of repaid, defaulted and unlabelled rows.
    """
    loans = read_loans(spark, data_dir)
    tables = build_exploration_tables(loans)
    with publish(spark, output_dir) as version_dir:
        class_counts = dict(
            materialize(count_targets(loans), f"{version_dir}/target_counts").collect()
        )
        row_counts = run_concurrently(
            spark,
            *(
                partial(_write_and_count, table, f"{version_dir}/{name}")
                for name, table in tables.items()
            ),
        )
    input_stats = {
        "loaded_rows": sum(class_counts.values()),
        "loaded_columns": len(loans.columns),
        "paid_rows": class_counts.get(0, 0),
        "default_rows": class_counts.get(1, 0),
        "unlabelled_rows": class_counts.get(None, 0),
    }
    rows = [
        {"table_name": name, "table_rows": row_count, **input_stats}
        for name, row_count in zip(tables, row_counts)
    ]
    return create_local_table(spark, rows, SUMMARY_SCHEMA)
