"""Most frequent categories among labelled loans and their default rates. Strings are always matched exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from creditloom.functions.loan_fields import available_features
from creditloom.operators.frequencies import unpivot_columns
from creditloom.operators.rows import top_per_group
from creditloom.plans.book import filter_labelled
from creditloom.sources.tables import read_loans

# The main categorical loan columns. Values are counted without normalisation.
CATEGORY_COLUMNS = ("purpose", "home_ownership", "term", "grade", "sub_grade")


def count_categories(loans: DataFrame, requested_columns: Sequence[str]) -> DataFrame:
    """Count labelled rows (``n``) and defaults (``n_default``) per ``column_name`` and non-null ``category``."""
    columns = available_features(loans, requested_columns)
    category_values = filter_labelled(loans).select(
        "target", *(col(name).cast("string") for name in columns)
    )
    return (
        unpivot_columns(category_values, columns, ["target"], kind="string")
        .where(col("value").isNotNull())
        .groupBy(col("feature").alias("column_name"), col("value").alias("category"))
        .agg(F.count("*").alias("n"), F.sum("target").alias("n_default"))
    )


def _select_top_purposes(counts: DataFrame, purposes: int) -> DataFrame:
    return (
        counts.where(col("column_name") == "purpose")
        .orderBy(desc("n"), "category")
        .limit(purposes)
    )


def collect_top_purposes(counts: DataFrame, purposes: int) -> list[str]:
    return [row.category for row in _select_top_purposes(counts, purposes).collect()]


def build_top_category_table(counts: DataFrame, count: int = 15) -> DataFrame:
    ranked = top_per_group(counts, ["column_name"], [desc("n"), "category"], count)
    return ranked.select("column_name", "rank", "category", "n")


def build_purpose_rate_table(counts: DataFrame, purposes: int = 10) -> DataFrame:
    n_paid = col("n") - col("n_default")
    default_rate = col("n_default") / col("n")
    return _select_top_purposes(counts, purposes).select(
        col("category").alias("purpose"),
        n_paid.alias("n_paid"),
        "n_default",
        (n_paid / col("n")).alias("paid_rate"),
        default_rate.alias("default_rate"),
        row_number().over(Window.orderBy(default_rate, "category")).alias("rank"),
    )


def top_categories(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    count: int = 15,
) -> DataFrame:
    """List the most frequent values of each main categorical column, breaking ties by code-point order."""
    return build_top_category_table(
        count_categories(read_loans(spark, data_dir), columns), count
    )


def default_rate_by_purpose(
    spark: SparkSession, data_dir: str, purposes: int = 10
) -> DataFrame:
    """Cross-tabulate the most frequent loan purposes against the outcome, ranked by ascending default rate."""
    return build_purpose_rate_table(
        count_categories(read_loans(spark, data_dir), ["purpose"]), purposes
    )
