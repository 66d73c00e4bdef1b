"""Target and pairwise correlations for the numeric columns of labelled loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc_nulls_last, lit

from creditloom.functions.loan_fields import (
    available_features,
    parse_numeric_features,
    numeric_feature_columns,
)
from creditloom.operators.correlation import correlations_with, pairwise_correlations
from creditloom.operators.rows import top_n
from creditloom.plans.book import filter_labelled
from creditloom.sources.tables import read_loans

# The main numeric credit risk features. Their order breaks ties.
CREDIT_FEATURES = (
    "loan_amnt",
    "int_rate",
    "dti",
    "installment",
    "annual_inc",
    "delinq_2yrs",
    "inq_last_6mths",
)


def correlate_with_target(
    loans: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Correlate each feature with ``target``. Defaults to all numeric columns, including the target itself."""
    loans = filter_labelled(loans)
    features = numeric_feature_columns(loans) if features is None else features
    parsed = loans.select(
        *parse_numeric_features(loans, dict.fromkeys([*features, "target"]))
    )
    return correlations_with(parsed, features, "target")


def build_ranking_table(correlations: DataFrame, count: int = 20) -> DataFrame:
    ranked = top_n(correlations, [desc_nulls_last("correlation"), "feature"], count)
    return ranked.select("feature", "rank", "n", "correlation")


def select_top_correlations(correlations: DataFrame, count: int = 3) -> DataFrame:
    position = array_position(lit(list(CREDIT_FEATURES)), col("feature"))
    ranked = top_n(
        correlations.where(position > 0),
        [F.abs("correlation").desc_nulls_last(), position],
        count,
    )
    return ranked.select("feature", "rank", "correlation")


def target_correlation(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Rank all numeric columns by signed correlation with default. The target itself ranks first, at 1."""
    return build_ranking_table(
        correlate_with_target(read_loans(spark, data_dir)), count
    )


def strongest_risk_features(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Select the credit features with the highest absolute correlation with default."""
    loans = read_loans(spark, data_dir)
    return select_top_correlations(
        correlate_with_target(loans, available_features(loans, CREDIT_FEATURES)), count
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of numeric columns over the rows where both are non-null, to find redundant features."""
    loans = filter_labelled(read_loans(spark, data_dir))
    features = numeric_feature_columns(loans)
    return pairwise_correlations(
        loans.select(*parse_numeric_features(loans, features)), features
    )
