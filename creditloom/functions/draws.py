"""Deterministic pseudo-random values derived by hashing row keys.

Unlike ``rand``, results are stable across row order, partitioning and task retries. ``salt`` keeps draws for
different uses, such as dataset splitting and action sampling, independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


def random_bits(salt: str, *keys: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit hash. Distinct values of a single bigint key never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, *keys: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(salt, *keys, seed=seed), 11) / float(2**53)


def random_bucket(num_buckets: int, salt: str, *keys: str, seed: int = SEED) -> Column:
    """Return a hash bucket index from 0 to ``num_buckets`` - 1."""
    return pmod(random_bits(salt, *keys, seed=seed), lit(num_buckets)).cast("int")
