"""Size-bounded Bloom filters for testing which hashes or rows may have a match in a table."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

SLOTS_PER_HASH = 4
MAX_SLOTS = 2**22
# A hash's low bits select a 64-bit slot. Its six-bit fields at these offsets select the bits to set in that slot.
FIELDS = (32, 38, 44, 50)
# This many slots take 32 MB as a table of two bigints. At 16 keys per slot, 80% of absent keys are still rejected.
MAX_JOINED_SLOTS = 2**21
MAX_SIFTED_KEYS = 16 * MAX_JOINED_SLOTS


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of at most 32 MB. No false negatives; false positives increase beyond about 10 million hashes."""

    slots: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, column: str, expected_items: int) -> BloomFilter:
        """Build a filter from a hash column that holds approximately ``expected_items`` values."""
        size = min(1 << (SLOTS_PER_HASH * expected_items).bit_length(), MAX_SLOTS)
        slot_indices, masks = (
            _aggregate_slot_masks(table, col(column), size).toArrow().columns
        )
        slots = np.zeros(size, np.int64)
        slots[slot_indices.to_numpy()] = masks.to_numpy()
        return cls(slots)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        slots = self.slots[hashes & (len(self.slots) - 1)]
        positions = np.flatnonzero(slots)
        for bit_offset in FIELDS:
            positions = positions[
                slots[positions] >> (hashes[positions] >> bit_offset & 63) & 1 == 1
            ]
        return positions


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str, keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches against ``table``.

    ``key`` must have the same type on both sides, and ``keys`` is the approximate number of key values in the table.
    Only the filter's slots are broadcast, and no Python code runs on the executors.
    """
    size = min(1 << keys.bit_length(), MAX_JOINED_SLOTS)
    key_hash = xxhash64(key)
    slots = broadcast(_aggregate_slot_masks(table, key_hash, size))
    probed = rows.withColumn("_hash", key_hash).join(
        slots, col("_hash").bitwiseAND(size - 1) == col("_slot"), "left"
    )
    might_match = _bit_mask(col("_hash")).bitwiseAND(bitwise_not("_bits")).eqNullSafe(0)
    return probed.where(might_match).select(*rows.columns), probed.where(
        ~might_match
    ).select(*rows.columns)


def _aggregate_slot_masks(table: DataFrame, key_hash: Column, size: int) -> DataFrame:
    return table.groupBy(key_hash.bitwiseAND(size - 1).alias("_slot")).agg(
        bit_or(_bit_mask(key_hash)).alias("_bits")
    )


def _bit_mask(key_hash: Column) -> Column:
    fields = (
        shiftrightunsigned(key_hash, bit_offset).bitwiseAND(63).cast("int")
        for bit_offset in FIELDS
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), field) for field in fields)
    return functools.reduce(lambda left, right: left.bitwiseOR(right), bits)
