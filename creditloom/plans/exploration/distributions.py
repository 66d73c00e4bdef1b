"""Distributions of credit features for labelled loans. All quantiles are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from creditloom.functions.loan_fields import (
    available_features,
    category,
    parse_numeric_feature,
    parse_numeric_features,
)
from creditloom.functions.numbers import clip_upper
from creditloom.operators.distributions import (
    box_statistics,
    density_curves,
    histograms,
)
from creditloom.operators.frequencies import Frequencies
from creditloom.operators.rows import fill_missing_groups
from creditloom.plans.book import filter_labelled, outcomes
from creditloom.plans.exploration.categories import (
    collect_top_purposes,
    count_categories,
)
from creditloom.plans.exploration.correlations import (
    CREDIT_FEATURES,
    correlate_with_target,
    select_top_correlations,
)
from creditloom.sources.tables import read_loans
from creditloom.sources.workspace import stage

# Features included in the numeric profile and in the histograms.
PROFILE_FEATURES = ("loan_amnt", "int_rate", "annual_inc", "dti", "installment")
HISTOGRAM_FEATURES = ("annual_inc", "int_rate", "loan_amnt")

INCOME_CAP_QUANTILE = 0.99  # The quantile at which incomes are capped.
HISTOGRAM_BINS = 80
MAX_BOX_PLOT_PURPOSES = 8
DENSITY_POINTS = 100


def count_values(loans: DataFrame, requested_features: Sequence[str]) -> Frequencies:
    """Compute value counts by ``feature`` and ``target`` for labelled loans, skipping unavailable features."""
    features = available_features(loans, requested_features)
    parsed = filter_labelled(loans).select(
        "target", *parse_numeric_features(loans, features)
    )
    return Frequencies.of_columns(parsed, features, by=["target"])


def _filter_features(counts: Frequencies, features: Sequence[str]) -> Frequencies:
    return counts.where(col("feature").isin(list(features)))


def build_profile_table(counts: Frequencies, features: Sequence[str]) -> DataFrame:
    stats = (
        _filter_features(counts, features)
        .regrouped("feature")
        .describe({"q25": 0.25, "q75": 0.75})
    )
    columns = [
        "feature",
        "n",
        "mean",
        "std",
        "min",
        "q25",
        col("median").alias("q50"),
        "q75",
        "max",
    ]
    return fill_missing_groups(stats.select(*columns), "feature", features, n=0)


def build_histogram_table(counts: Frequencies, bins: int = HISTOGRAM_BINS) -> DataFrame:
    counts = _filter_features(counts, HISTOGRAM_FEATURES).regrouped("feature")
    upper_bound = when(col("feature") == "annual_inc", col("cap")).otherwise(
        col("greatest")
    )
    ranges = counts.quantiles(
        {"low": 0.0, "cap": INCOME_CAP_QUANTILE, "greatest": 1.0}
    ).withColumn("high", upper_bound)
    return histograms(counts, ranges, bins)


def build_box_plot_table(counts: Frequencies) -> DataFrame:
    outcome_label = when(col("target") == 0, "paid").otherwise("default")
    return box_statistics(
        counts.regrouped("feature", outcome=explode(array(outcome_label, lit("all"))))
    )


def build_density_table(
    counts: Frequencies, features: Sequence[str], points: int = DENSITY_POINTS
) -> DataFrame:
    return density_curves(_filter_features(counts, features), points)


def build_amount_box_plot_table(loans: DataFrame, purposes: Sequence[str]) -> DataFrame:
    filtered = filter_labelled(loans).where(col("purpose").isin(list(purposes)))
    amount_counts = Frequencies.of(
        filtered.select(
            "purpose", parse_numeric_feature(loans, "loan_amnt").alias("value")
        ),
        ["purpose"],
    )
    box_stats = fill_missing_groups(
        box_statistics(amount_counts), "purpose", purposes, n=0, n_outliers=0
    )
    rank = array_position(
        lit(list(purposes)).cast("array<string>"), col("purpose")
    ).cast("int")
    return box_stats.select("purpose", rank.alias("rank"), *box_stats.columns[1:])


def numeric_profile(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PROFILE_FEATURES
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of the main numeric columns."""
    loans = read_loans(spark, data_dir)
    return build_profile_table(
        count_values(loans, features), available_features(loans, features)
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of income, interest rate and loan amount.

    Incomes are capped at the 99th percentile first; otherwise a few outliers would leave most bins empty.
    """
    return build_histogram_table(
        count_values(read_loans(spark, data_dir), HISTOGRAM_FEATURES), bins
    )


def box_stats_by_target(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CREDIT_FEATURES
) -> DataFrame:
    """Compute box-plot statistics of the credit features for the outcomes 'paid', 'default' and 'all'."""
    return build_box_plot_table(count_values(read_loans(spark, data_dir), features))


def loan_amount_box_by_purpose(
    spark: SparkSession, data_dir: str, purposes: int = MAX_BOX_PLOT_PURPOSES
) -> DataFrame:
    """Compute box-plot statistics of the loan amount for the most frequent purposes, ranked by loan count."""
    loans = read_loans(spark, data_dir)
    return build_amount_box_plot_table(
        loans, collect_top_purposes(count_categories(loans, ["purpose"]), purposes)
    )


def density_by_target(
    spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate density curves per target class for the three credit features most correlated with default."""
    loans = read_loans(spark, data_dir)
    top_correlations = select_top_correlations(
        correlate_with_target(loans, available_features(loans, CREDIT_FEATURES))
    )
    features = [row.feature for row in top_correlations.collect()]
    return build_density_table(count_values(loans, features), features, points)


def winsorize_income(
    spark: SparkSession, data_dir: str, level: float = INCOME_CAP_QUANTILE
) -> DataFrame:
    """Cap each labelled loan's income at the ``level`` quantile (0.99 by default). This job deduplicates rows."""
    loans = read_loans(spark, data_dir)
    incomes = stage(outcomes(loans, *parse_numeric_features(loans, ["annual_inc"])))
    quantile_rows = (
        Frequencies.of_columns(incomes, ["annual_inc"])
        .quantiles({"cap": level})
        .collect()
    )
    cap = lit(quantile_rows[0].cap if quantile_rows else None).cast("double")
    return incomes.select(
        "loan_id",
        cap.alias("cap"),
        clip_upper(col("annual_inc"), cap).alias("capped_inc"),
    )


def state_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each state: default rate, medians of amount, DTI and income, income cap and most frequent purpose."""
    loans = read_loans(spark, data_dir)
    features = ["loan_amnt", "dti", "annual_inc"]
    state_loans = filter_labelled(loans).select(
        category("addr_state").alias("addr_state"),
        "purpose",
        "target",
        *parse_numeric_features(loans, features),
    )
    purpose_sort_key = when(col("purpose").isNotNull(), struct(-col("n"), "purpose"))
    totals = (
        state_loans.groupBy("addr_state", "purpose")
        .agg(count("*").alias("n"), F.sum("target").alias("defaults"))
        .groupBy("addr_state")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("defaults") / F.sum("n")).alias("default_rate"),
            min_by("purpose", purpose_sort_key).alias("top_purpose"),
        )
    )
    pivot_specs = {f"median_{name}": ("median", name) for name in features} | {
        "q99_annual_inc": ("cap", "annual_inc")
    }
    quantiles = (
        Frequencies.of_columns(state_loans, features, by=["addr_state"])
        .quantiles({"median": 0.5, "cap": INCOME_CAP_QUANTILE})
        .groupBy("addr_state")
        .agg(
            *(
                F.max(when(col("feature") == feature, col(stat))).alias(name)
                for name, (stat, feature) in pivot_specs.items()
            )
        )
    )
    profile = totals.join(quantiles, "addr_state", "left")
    return profile.select(
        "addr_state", "n", "default_rate", *pivot_specs, "top_purpose"
    )
