"""Scalable Poisson bootstrap confidence intervals for means."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, try_divide, when

from creditloom.functions.draws import SEED, random_bits

ROWS_PER_MATRIX = 128
# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) count.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
# The increment, shifts and multipliers of the SplitMix64 generator.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def bootstrap_mean_intervals(
    df: DataFrame,
    group_col: str,
    key_col: str,
    value_col: str,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n``, a column's exact ``mean`` and its confidence interval ``ci_low`` to ``ci_high`` per group.

    Assumes a low-cardinality group column. In each resample, every row gets a Poisson weight hashed from the seed, its
    key and the resample index. Rows are read once and not shuffled: each task emits two sums per group and resample.
    """
    increments = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * np.uint64(
        SPLITMIX_INCREMENT
    )

    def compute_weights(row_seeds: np.ndarray) -> np.ndarray:
        """Return one row of resample weights per seed. Resample 0 is the original data, with all weights 1."""
        bits = row_seeds.view(np.uint64)[:, None] + increments
        for shift, multiplier in SPLITMIX_ROUNDS:
            bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(multiplier)
        weights = POISSON_LOOKUP.take(bits.view(np.uint16)[:, : resamples + 1]).astype(
            np.float64
        )
        weights[:, 0] = 1
        return weights

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((2, resamples + 1)))
        for batch in batches:
            groups = batch[group_col].dictionary_encode(null_encoding="encode")
            row_seeds = batch["draw"].to_numpy()
            terms = np.stack([np.ones(len(batch)), batch["value"].to_numpy()])
            for group_index, group_key in enumerate(groups.dictionary):
                row_indices = np.flatnonzero(groups.indices.to_numpy() == group_index)
                for chunk in np.split(
                    row_indices,
                    range(ROWS_PER_MATRIX, len(row_indices), ROWS_PER_MATRIX),
                ):
                    sums[group_key] += terms[:, chunk] @ compute_weights(
                        row_seeds[chunk]
                    )
        for group_key, (weights, totals) in sums.items():
            columns = [
                pa.repeat(group_key, resamples + 1),
                np.arange(resamples + 1),
                weights,
                totals,
            ]
            yield pa.record_batch(
                columns, names=[group_col, "resample", "weight", "total"]
            )

    row_seed = random_bits("bootstrap", key_col, seed=seed).alias("draw")
    values_df = df.dropna(subset=value_col).select(
        group_col, row_seed, col(value_col).cast("double").alias("value")
    )
    schema = f"{group_col} {dict(df.dtypes)[group_col]}, resample bigint, weight double, total double"
    means = values_df.mapInArrow(resample, schema).groupBy(group_col, "resample")
    total_weight = F.sum("weight")
    means = means.agg(
        total_weight.cast("bigint").alias("n"),
        try_divide(F.sum("total"), total_weight).alias("mean"),
    )
    is_original = col("resample") == 0
    ci_levels = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    return means.groupBy(group_col).agg(
        *(F.max(when(is_original, col(name))).alias(name) for name in ("n", "mean")),
        *(
            percentile(when(~is_original, col("mean")), level).alias(name)
            for name, level in ci_levels.items()
        ),
    )
