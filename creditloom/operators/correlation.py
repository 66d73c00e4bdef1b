"""Pearson correlations of double columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    expr,
    isnan,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from creditloom.operators.frequencies import unpivot_columns
from creditloom.operators.rows import fill_missing_groups

PAIR_MOMENTS = ("n", "products", "mean_a", "mean_b", "squares_a", "squares_b")


def correlations_with(
    df: DataFrame, features: Sequence[str], target_col: str
) -> DataFrame:
    """Return each ``feature``, its count ``n`` and its ``correlation`` with a column that has no missing values.

    The correlation is null if either column is constant. Each feature is shifted by its value in the first row, so
    that a large common offset does not cause a loss of precision.
    """
    first_row = df.select(*features).first() or ()
    shifted = {
        name: F.col(name) - offset
        for name, offset in zip(features, first_row)
        if offset
    }
    pairs_df = unpivot_columns(
        df.withColumns({"_other": F.col(target_col), **shifted}), features, ["_other"]
    ).dropna(subset="value")
    both_vary = (F.min("value") < F.max("value")) & (F.min("_other") < F.max("_other"))
    pearson = _pearson(
        covar_pop("value", "_other"), var_pop("value"), var_pop("_other"), both_vary
    )
    correlations_df = pairs_df.groupBy("feature").agg(
        count("*").alias("n"), pearson.alias("correlation")
    )
    return fill_missing_groups(correlations_df, "feature", features, n=0)


def pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``correlation`` for every feature pair where ``feature_a`` sorts before ``feature_b``.

    A few matrix products per Arrow batch give the moments of all pairs at once, whereas one aggregate per pair would
    need thousands of expressions. Each task emits one row of partial moments per column pair, and Spark merges them.
    """
    names = sorted(features)
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select()
    # An all-null row does not affect the moments, but ensures that every pair appears even if the input is empty.
    padded_df = df.select(*names).unionByName(null_row_df, allowMissingColumns=True)
    schema = "feature_a string, feature_b string, " + ", ".join(
        f"{name} double" for name in PAIR_MOMENTS
    )
    partials_df = padded_df.mapInArrow(_make_pair_moments_task(names), schema)

    # Merged moments are the within-partition moments plus a term for each partition's deviation from the overall mean.
    n = F.col("n")
    pair_window = Window.partitionBy("feature_a", "feature_b")
    deltas, both_vary = {}, lit(True)
    for side in "ab":
        mean = when(n > 0, F.col(f"mean_{side}"))
        deltas[f"gap_{side}"] = mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )
        both_vary &= (F.max(f"squares_{side}") > 0) | (F.min(mean) < F.max(mean))
    pearson = _pearson(
        expr("sum(products + n * gap_a * gap_b)"),
        expr("sum(squares_a + n * gap_a * gap_a)"),
        expr("sum(squares_b + n * gap_b * gap_b)"),
        both_vary,
    )
    grouped = partials_df.withColumns(deltas).groupBy("feature_a", "feature_b")
    return grouped.agg(F.sum(n).cast("bigint").alias("n"), pearson.alias("correlation"))


def _pearson(
    products: Column, squares_a: Column, squares_b: Column, both_vary: Column
) -> Column:
    ratio = try_divide(products, sqrt(squares_a * squares_b))
    return when(
        both_vary & ~isnan(ratio), signum(ratio) * least(F.abs(ratio), lit(1.0))
    )


def _make_pair_moments_task(names: list[str]):
    """Build a task that aggregates a partition's moments. Entry [a, b] describes column a where b is also present."""

    def compute_batch_moments(columns):
        present = np.isfinite(columns)
        centre = np.array(
            [
                [np.median(column[mask]) if mask.any() else 0.0]
                for column, mask in zip(columns, present)
            ]
        )
        centred = np.where(present, columns - centre, 0.0)
        indicators = present.T.astype(float)
        n = indicators.T @ indicators
        sums = centred @ indicators
        shift = sums / np.maximum(n, 1)
        raw_squares = centred**2 @ indicators
        mean = np.where(n > 0, centre + shift, 0.0)
        squares = raw_squares - shift * sums
        products = centred @ centred.T - shift * sums.T
        # Catastrophic cancellation occurs when a pair's rows lie far from the column median; recompute those directly.
        for a, b in np.argwhere(squares < 1e-4 * raw_squares):
            pair = columns[[a, b]][:, present[a] & present[b]]
            means = pair[:, :1] + (pair - pair[:, :1]).mean(axis=1, keepdims=True)
            (squares[a, b], products[a, b]), (products[b, a], squares[b, a]) = (
                pair - means
            ) @ (pair - means).T
            mean[a, b], mean[b, a] = means.ravel()
        return {"n": n, "mean": mean, "products": products, "squares": squares}

    def merge_moments(left, right):
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        right_weight = right["n"] / np.maximum(n, 1)
        return {
            "n": n,
            "mean": left["mean"] + delta * right_weight,
            "products": left["products"]
            + right["products"]
            + delta * delta.T * left["n"] * right_weight,
            "squares": left["squares"]
            + right["squares"]
            + delta * delta * left["n"] * right_weight,
        }

    def aggregate_partition(batches):
        total = None
        for batch in batches:
            moments = compute_batch_moments(
                np.array(
                    [col.to_numpy(zero_copy_only=False) for col in batch.columns], float
                )
            )
            total = merge_moments(total, moments) if total else moments
        if total:
            a, b = np.triu_indices(len(names), 1)
            marginals = [
                total[name][index]
                for name in ("mean", "squares")
                for index in ((a, b), (b, a))
            ]
            pair_names = [
                pa.array(names, pa.string()).take(indices) for indices in (a, b)
            ]
            columns = [
                *pair_names,
                total["n"][a, b],
                total["products"][a, b],
                *marginals,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["feature_a", "feature_b", *PAIR_MOMENTS]
            )

    return aggregate_partition
