"""Deterministic train, validation and test splits.

Splits are specified as fractions applied in order, each to the rows not yet assigned; the remainder is ``'train'``.
For example, ``{"test": 0.2, "val": 0.1}`` leaves 72% for training.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from creditloom.functions.draws import SEED, random_bits, uniform
from creditloom.operators.rows import collect_at_most

TRAIN_TEST = {"test": 0.2}
TRAIN_VAL_TEST = {"test": 0.2, "val": 0.1}

BITS_PER_PASS = 12
MAX_STRATA = 64


def hash_split(key: str, fractions: Mapping[str, float], seed: int = SEED) -> Column:
    """Assign approximately sized splits by hashing only the key, so assignments stay stable as the table grows."""
    uniform_hash = uniform("stable split", key, seed=seed)
    split = lit("train")
    remaining = 1.0
    for name, fraction in fractions.items():
        split = when(
            uniform_hash.between(remaining * (1 - fraction), remaining), name
        ).otherwise(split)
        remaining *= 1 - fraction
    return split


def stratified_split(
    table: DataFrame,
    key: str,
    stratum: str,
    fractions: Mapping[str, float],
    seed: int = SEED,
    purpose: str = "model",
) -> DataFrame:
    """Add a ``split`` column with exact sizes, rounded up, keeping each stratum proportional to within one row.

    Rows are assigned in order of a hash of their unique key. Instead of sorting each stratum in one task, two or
    three counting passes find each split's hash boundary; assignment is then a comparison and needs no shuffle.
    Each pass scans two columns, so the input should be materialised. Splits with a different ``purpose`` are independent.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(
            f"Split shares must lie between 0 and 1, got {dict(fractions)}"
        )
    key_hash = random_bits(f"{purpose} split", key, seed=seed)
    hashes_df = table.select(col(stratum).alias("stratum"), key_hash.alias("draw"))
    shift = 64 - BITS_PER_PASS
    counts = _count_prefixes(hashes_df, shift, MAX_STRATA)
    boundaries = _plan_split_boundaries(
        {value: sum(prefixes.values()) for value, prefixes in counts.items()}, fractions
    )

    unresolved = boundaries
    while unresolved := [
        boundary
        for boundary in unresolved
        if not boundary.narrow(counts[boundary.stratum], shift)
    ]:
        fits_one_pass = all(
            boundary.rows_in_range <= 2**BITS_PER_PASS for boundary in unresolved
        )
        shift = 0 if fits_one_pass else max(shift - BITS_PER_PASS, 0)
        counts = _count_prefixes(
            hashes_df.where(_in_any_range(unresolved)), shift, len(unresolved)
        )

    split = lit("train")
    for boundary in reversed(boundaries):
        split = when(
            col(stratum).eqNullSafe(boundary.stratum) & (key_hash <= boundary.high),
            boundary.name,
        ).otherwise(split)
    return table.withColumn("split", split)


def allocate_to_strata(sizes: Mapping[Any, int], fraction: float) -> dict[Any, int]:
    """Allocate a split's rows across strata using the largest remainder method, rounding the total up."""
    quotas = {
        stratum: size * Fraction(str(fraction)) for stratum, size in sizes.items()
    }
    shortfall = math.ceil(sum(quotas.values())) - sum(map(math.floor, quotas.values()))
    rounded_up = sorted(
        quotas, key=lambda stratum: (-(quotas[stratum] % 1), str(stratum))
    )[:shortfall]
    return {
        stratum: math.floor(quota) + (stratum in rounded_up)
        for stratum, quota in quotas.items()
    }


@dataclass
class _SplitBoundary:
    """A split's upper boundary in one stratum. It covers all hashes below ``low`` plus ``wanted`` more up to ``high``."""

    name: str
    stratum: Any
    wanted: int
    rows_in_range: int
    low: int = -(2**63)
    high: int = 2**63 - 1

    def narrow(self, counts: Mapping[int, int], shift: int) -> bool:
        """Narrow the range to the hash prefix containing the boundary, and return whether the boundary is resolved."""
        for prefix in sorted(
            prefix for prefix in counts if self.low <= prefix << shift <= self.high
        ):
            if self.wanted <= counts[prefix]:
                self.low, self.high, self.rows_in_range = (
                    prefix << shift,
                    ((prefix + 1) << shift) - 1,
                    counts[prefix],
                )
                break
            self.wanted -= counts[prefix]
        return self.wanted == self.rows_in_range or shift == 0


def _plan_split_boundaries(
    sizes: Mapping[Any, int], fractions: Mapping[str, float]
) -> list[_SplitBoundary]:
    boundaries, assigned = [], Counter()
    for name, fraction in fractions.items():
        allocation = allocate_to_strata(
            {stratum: size - assigned[stratum] for stratum, size in sizes.items()},
            fraction,
        )
        assigned.update(allocation)
        boundaries += [
            _SplitBoundary(name, stratum, assigned[stratum], sizes[stratum])
            for stratum, count in allocation.items()
            if count
        ]
    return boundaries


def _in_any_range(boundaries: list[_SplitBoundary]) -> Column:
    condition = lit(False)
    for boundary in boundaries:
        condition |= col("stratum").eqNullSafe(boundary.stratum) & col("draw").between(
            boundary.low, boundary.high
        )
    return condition


def _count_prefixes(
    hashes_df: DataFrame, shift: int, max_ranges: int
) -> dict[Any, dict[int, int]]:
    counts_df = hashes_df.groupBy("stratum", shiftright("draw", shift)).count()
    counts = {}
    for stratum, prefix, count in collect_at_most(
        counts_df, max_ranges << BITS_PER_PASS, "hash ranges: too many strata"
    ):
        counts.setdefault(stratum, {})[prefix] = count
    return counts
