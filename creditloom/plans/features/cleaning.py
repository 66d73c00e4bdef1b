"""Parse model features and compute the statistics used to impute missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from creditloom.functions.labels import LabelRule
from creditloom.functions.loan_fields import (
    LOG_INCOME,
    NUMERIC_PARSERS,
    available_features,
    category,
    parse_numeric_feature,
    string_columns,
)
from creditloom.operators.encoding import Encoder, scaling_statistics
from creditloom.operators.frequencies import Frequencies
from creditloom.operators.rows import deduplicate
from creditloom.plans.book import outcomes
from creditloom.sources.tables import create_local_table, read_loans
from creditloom.sources.versions import publish
from creditloom.sources.workspace import stage

# Columns available at loan application time.
MODEL_COLUMNS = (
    "loan_amnt",
    "term",
    "int_rate",
    "annual_inc",
    "dti",
    "emp_length",
    "home_ownership",
    "purpose",
    "addr_state",
    "delinq_2yrs",
    "inq_last_6mths",
)
MODEL_FEATURES = (*MODEL_COLUMNS, LOG_INCOME)


def split_features_by_type(
    loans: DataFrame,
    features: Sequence[str],
    categorical_columns: Sequence[str] | None = None,
) -> tuple[list[str], list[str]]:
    """Split available features into (numeric, categorical). Strings with no numeric parser default to categorical."""
    available = available_features(loans, features)
    categorical = (
        set(string_columns(loans)) - set(NUMERIC_PARSERS)
        if categorical_columns is None
        else set(categorical_columns)
    )
    return [name for name in available if name not in categorical], [
        name for name in available if name in categorical
    ]


def parse_feature_columns(
    loans: DataFrame,
    features: Sequence[str],
    categorical_columns: Sequence[str] | None = None,
) -> list[Column]:
    """Parse the available features in order. Numeric values are finite or null; categorical values are never null."""
    numeric_columns, _ = split_features_by_type(loans, features, categorical_columns)
    return [
        (
            parse_numeric_feature(loans, name)
            if name in numeric_columns
            else category(name)
        ).alias(name)
        for name in available_features(loans, features)
    ]


def build_model_table(
    loans: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label_rule: LabelRule = LabelRule.WIDE,
    categorical_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Stage one parsed row per labelled loan, so the raw loans are read, parsed and shuffled only once."""
    return stage(
        outcomes(
            loans,
            *parse_feature_columns(loans, features, categorical_columns),
            rule=label_rule,
        )
    )


def fit_encoder(
    parsed: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    categorical_columns: Sequence[str] | None = None,
) -> Encoder:
    return Encoder.fit(
        parsed, *split_features_by_type(parsed, features, categorical_columns)
    )


def clean_loans(loans: DataFrame, features: Sequence[str] = MODEL_COLUMNS) -> DataFrame:
    """Return paid and charged-off loans with their ``target`` and the available features parsed and imputed."""
    parsed = build_model_table(loans, features, LabelRule.NARROW)
    numeric_columns, _ = split_features_by_type(parsed, features)
    medians = dict(
        Frequencies.of_columns(parsed, numeric_columns)
        .quantiles({"median": 0.5})
        .collect()
    )
    return parsed.fillna(medians).select(
        "loan_id", *available_features(loans, features), "target"
    )


def select_and_clean(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Select the model columns of paid and charged-off loans, parse numeric strings and impute missing values.

    Null, unparseable or non-finite numbers are imputed with the exact column median; null categories become 'missing'.
    """
    return clean_loans(read_loans(spark, data_dir), columns)


def parse_loan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each loan's rate, term and employment length and derive its log income. Missing values stay null."""
    loans = read_loans(spark, data_dir)
    source_columns = {
        "rate": "int_rate",
        "term_months": "term",
        "emp_years": "emp_length",
        LOG_INCOME: LOG_INCOME,
    }
    parsed = loans.select(
        "loan_id",
        *(
            parse_numeric_feature(loans, source).alias(name)
            for name, source in source_columns.items()
        ),
    )
    return deduplicate(parsed, "loan_id")


def fit_imputer_and_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the median, mean and scale of each numeric model feature, and save them for ``Encoder.load``."""
    loans = read_loans(spark, data_dir)
    numeric_columns, _ = split_features_by_type(loans, MODEL_FEATURES)
    statistics = scaling_statistics(
        outcomes(loans, *parse_feature_columns(loans, numeric_columns)), numeric_columns
    )
    with publish(spark, output_dir) as version_dir:
        Encoder.from_statistics(statistics).save(spark, version_dir)
    schema = (
        "feature string, n_missing bigint, median double, mean double, scale double"
    )
    return create_local_table(spark, statistics, schema)
