"""Parse loan columns into numeric features, categories and month indices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    find_in_set,
    lit,
    log1p,
    substring,
    when,
)
from pyspark.sql.types import NumericType, StringType

from creditloom.functions.numbers import (
    decimal_number,
    finite,
    first_digits,
    percent_number,
    anchor_pattern,
)

MISSING_CATEGORY = "missing"
LOG_INCOME = "log_annual_inc"
NUMERIC_PARSERS = {
    "int_rate": percent_number,
    "term": first_digits,
    "emp_length": first_digits,
}
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def source_column(loans: DataFrame, feature: str) -> str:
    """Return the name of a feature's source column."""
    return (
        "annual_inc"
        if feature == LOG_INCOME and feature not in loans.columns
        else feature
    )


def available_features(loans: DataFrame, features: Iterable[str]) -> list[str]:
    """Return the requested features whose source columns exist, preserving their order."""
    return [
        feature
        for feature in features
        if source_column(loans, feature) in loans.columns
    ]


def require_features(loans: DataFrame, features: Iterable[str], operation: str) -> None:
    """Raise a ``ValueError`` listing the missing source columns if any feature is unavailable."""
    missing_cols = sorted(
        {source_column(loans, feature) for feature in features} - set(loans.columns)
    )
    if missing_cols:
        raise ValueError(
            f"Cannot {operation}: the input lacks {', '.join(missing_cols)}"
        )


def string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_feature_columns(loans: DataFrame) -> list[str]:
    """List all numeric columns except ``loan_id``, plus ``int_rate``, which usually arrives as a string."""
    return [
        field.name
        for field in loans.schema
        if field.name == "int_rate"
        or (isinstance(field.dataType, NumericType) and field.name != "loan_id")
    ]


def parse_numeric_feature(loans: DataFrame, feature: str) -> Column:
    """Return a feature as a finite double or null. String columns are parsed and numeric columns are cast."""
    if source_column(loans, feature) != feature:
        income = parse_numeric_feature(loans, "annual_inc")
        return log1p(when(income < 0, 0.0).otherwise(income))
    if isinstance(loans.schema[feature].dataType, StringType):
        return NUMERIC_PARSERS.get(feature, decimal_number)(feature)
    return finite(feature)


def parse_numeric_features(loans: DataFrame, features: Iterable[str]) -> list[Column]:
    return [
        parse_numeric_feature(loans, feature).alias(feature) for feature in features
    ]


def category(column: str) -> Column:
    """Cast a column to string without normalizing it, replacing nulls with ``MISSING_CATEGORY``."""
    return coalesce(col(column).cast("string"), lit(MISSING_CATEGORY))


def parse_month_index(column: str) -> Column:
    """Parse strings in the exact format ``'Aug-2017'`` into a sequential month index, independent of locale."""
    is_valid = col(column).rlike(anchor_pattern(f"(?:{'|'.join(MONTHS)})-[0-9]{{4}}"))
    month = find_in_set(substring(column, 1, 3), lit(",".join(MONTHS)))
    return when(is_valid, substring(column, 5, 4).try_cast("int") * 12 + month)
