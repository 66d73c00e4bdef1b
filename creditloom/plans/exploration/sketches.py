"""Approximate statistics over loans of any status, computed in one scan that shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from creditloom.functions.loan_fields import (
    category,
    parse_numeric_features,
    numeric_feature_columns,
    string_columns,
)
from creditloom.operators.frequencies import unpivot_columns
from creditloom.operators.rows import fill_missing_groups
from creditloom.operators.sketches import approx_most_frequent, coalesce_for_sketches
from creditloom.sources.tables import read_loans

# A theta sketch keeps the 2^14 lowest hashes: exact below that cardinality, and unaffected by row order or duplicates.
SKETCH_BITS = 14


def approx_numeric_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of every numeric column, for imputation and capping on very large datasets.

    Each estimate is a value from the column. Its rank is off by at most ``rank_error`` times the non-null count ``n``.
    """
    loans = read_loans(spark, data_dir)
    features = numeric_feature_columns(loans)
    percentiles = percentile_approx(
        "value", [percent / 100 for percent in percents], math.ceil(2 / rank_error)
    )
    estimates = (
        unpivot_columns(
            coalesce_for_sketches(loans).select(
                *parse_numeric_features(loans, features)
            ),
            features,
        )
        .dropna(subset="value")
        .groupBy("feature")
        .agg(count("*").alias("n"), percentiles.alias("estimates"))
    )
    return (
        fill_missing_groups(estimates, "feature", features, n=0)
        .select("*", posexplode(lit(list(percents))).alias("at", "percent"))
        .select(
            "feature", "percent", "n", get("estimates", col("at")).alias("estimate")
        )
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to within about 1%, to size an encoding in advance."""
    loans = read_loans(spark, data_dir)
    columns = string_columns(loans)
    unpivoted = unpivot_columns(coalesce_for_sketches(loans), columns, kind="string")
    estimates = unpivoted.groupBy(col("feature").alias("column_name")).agg(
        count_if(col("value").isNull()).alias("n_null"),
        theta_sketch_estimate(
            theta_sketch_agg(xxhash64(category("value")), SKETCH_BITS)
        ).alias("n_categories"),
    )
    return fill_missing_groups(
        estimates, "column_name", columns, n_null=0, n_categories=0
    )


def approx_frequent_titles(
    spark: SparkSession, data_dir: str, support: float = 0.002
) -> DataFrame:
    """Find frequent job titles in the long-tailed free-text column ``emp_title``, with approximate counts.

    Among rows with a title, every title with a relative frequency of at least ``support`` is reported, and none below
    ``support / 2``. The sketch is sized for a frequency error of at most ``support / 8``, and the filter threshold is
    midway between the two bounds.
    """
    loans = read_loans(spark, data_dir)
    candidates = approx_most_frequent(
        loans, "emp_title", math.ceil(2 / support), tracked=math.ceil(32 / support)
    )
    frequent_titles = candidates.where(
        col("n_estimate") >= 0.75 * support * col("n_total")
    )
    return frequent_titles.withColumnRenamed("value", "emp_title")
