"""Out-of-time backtesting of the default model with an expanding training window."""

from __future__ import annotations

from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit

from creditloom.functions.loan_fields import parse_month_index, require_features
from creditloom.models.linear import fit_logistic
from creditloom.operators.roc import roc_auc
from creditloom.plans.book import outcomes
from creditloom.plans.features.cleaning import (
    MODEL_FEATURES,
    fit_encoder,
    parse_feature_columns,
)
from creditloom.sources.tables import create_local_table, read_loans
from creditloom.sources.workspace import run_concurrently, stage, stage_with_metrics

MAX_CONCURRENT_YEARS = 8
SCORES_SCHEMA = (
    "loan_id bigint, issue_year int, target int, n_history bigint, p_default double"
)


def backtest_by_issue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit preprocessing and a logistic default model on all years before each issue year, and score that year.

    ``n_history`` is the training set size of each year's model, and ``year_auc`` is its exact ROC-AUC. Loans without
    a parseable issue month are dropped, and years whose training data does not contain both classes are skipped.
    """
    loans = read_loans(spark, data_dir)
    require_features(loans, ["issue_d"], "order loans in time")
    year = (
        floor((parse_month_index("issue_d") - 1) / 12).cast("int").alias("issue_year")
    )
    dated = stage(
        outcomes(loans, year, *parse_feature_columns(loans, MODEL_FEATURES)).dropna(
            subset="issue_year"
        )
    )

    # Years have four digits, so the yearly counts are small enough to collect and the AUC table to broadcast.
    yearly_counts = sorted(
        dated.groupBy("issue_year").agg(count("*"), F.sum("target")).collect()
    )
    tasks, history_rows, history_defaults = [], 0, 0
    for issue_year, n_loans, n_defaults in yearly_counts:
        if 0 < history_defaults < history_rows:
            tasks.append(partial(_score_year, dated, issue_year, history_rows))
        history_rows = history_rows + n_loans
        history_defaults = history_defaults + n_defaults

    yearly_dfs = [
        df
        for batch in batched(tasks, MAX_CONCURRENT_YEARS)
        for df in run_concurrently(spark, *batch)
    ]
    scored_df = reduce(
        DataFrame.unionByName, yearly_dfs, create_local_table(spark, [], SCORES_SCHEMA)
    )
    scored_df, counts = stage_with_metrics(scored_df, rows=count("*"))
    auc_df = roc_auc(scored_df, ["issue_year"], counts["rows"]).select(
        "issue_year", col("auc").alias("year_auc")
    )
    return scored_df.join(broadcast(auc_df), "issue_year").select(
        *scored_df.columns, "year_auc"
    )


def _score_year(dated: DataFrame, year: int, history_rows: int) -> DataFrame:
    is_prior_year = col("issue_year") < year
    encoder = fit_encoder(dated.where(is_prior_year))
    indexed_df = encoder.with_places(dated)
    encoded_df = indexed_df.withColumn("features", encoder.sparse_vector(indexed_df))
    model = fit_logistic(encoded_df.where(is_prior_year), "target", encoder.width)
    output_cols = lit(history_rows).cast("bigint").alias(
        "n_history"
    ), model.probability().alias("p_default")
    return encoded_df.where(col("issue_year") == year).select(
        "loan_id", "issue_year", "target", *output_cols
    )
