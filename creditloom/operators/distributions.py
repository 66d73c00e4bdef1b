"""Compute histograms, box plot statistics and density curves from value counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from creditloom.functions.numbers import sum_where
from creditloom.operators.frequencies import Frequencies

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
DENSITY_MARGIN = 2
MIN_DENSITY = 1e-100


def box_statistics(frequencies: Frequencies) -> DataFrame:
    """Return quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier count per non-empty group."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        frequencies.present()
        .beside(frequencies.quantiles(QUARTILES))
        .groupBy(*frequencies.keys, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            sum_where(~is_inlier, "n").alias("n_outliers"),
        )
        .select(
            *frequencies.keys,
            "n",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
    )


def histograms(frequencies: Frequencies, ranges_df: DataFrame, bins: int) -> DataFrame:
    """Count values in equal-width bins from each group's ``low`` to its ``high``, including empty bins.

    Values above ``high`` are clipped to ``high``. A zero-width range is padded by 0.5 on each side.
    """
    keys = frequencies.keys
    margin = when(col("low") == col("high"), 0.5).otherwise(0.0)
    low = col("low") - margin
    high = col("high") + margin
    bin_specs_df = ranges_df.select(
        *keys, "high", low.alias("start"), ((high - low) / bins).alias("width")
    )

    start = col("start")
    width = col("width")
    bin_index = col("bin")
    assigned_bin = floor(
        least(try_divide(least("value", "high") - start, width), lit(bins - 1))
    ).cast("int")
    return (
        frequencies.present()
        .beside(bin_specs_df)
        .groupBy(*keys, "start", "width", assigned_bin.alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys, "start", "width")
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *keys,
            "bin",
            (start + bin_index * width).alias("bin_low"),
            (start + (bin_index + 1) * width).alias("bin_high"),
            coalesce(try_element_at("counts", bin_index), lit(0)).alias("n"),
        )
    )


def density_curves(frequencies: Frequencies, num_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid per non-constant group.

    The kernel is evaluated once per distinct value and grid point, not once per row.
    """
    keys = frequencies.keys
    bandwidth = col("std") * F.pow("n", lit(-0.2))
    start = col("min") - DENSITY_MARGIN * bandwidth
    end = col("max") + DENSITY_MARGIN * bandwidth
    grid_specs_df = (
        frequencies.describe()
        .where("std > 0")
        .select(
            *keys,
            bandwidth.alias("bandwidth"),
            start.alias("start"),
            ((end - start) / (num_points - 1)).alias("step"),
            (col("n") * bandwidth * math.sqrt(2 * math.pi)).alias("mass"),
        )
    )
    x = col("start") + col("point") * col("step")
    distance = (x - col("value")) / col("bandwidth")
    density = F.sum(col("n") * exp(distance * distance / -2)) / F.max("mass")
    return (
        frequencies.present()
        .beside(grid_specs_df)
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy(*keys, "point")
        .agg(
            F.max(x).alias("x"),
            when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )
