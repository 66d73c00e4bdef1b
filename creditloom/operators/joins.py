"""Skew-aware joins that salt hot keys to spread their rows across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

MAX_BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 64
ROWS_PER_SLICE = 100_000
SAMPLED_PER_SLICE = 20
NULL_KEY_SLICES = 4096
# Cap on hot keys so their salt bucket counts fit in a broadcast. Any excluded key holds under 1/250,000 of the rows.
CROWDED_KEYS = 250_000


def fits_broadcast(size_bytes: int | None) -> bool:
    return size_bytes is not None and size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the threshold; leave larger tables to a shuffle join."""
    return broadcast(table) if fits_broadcast(size_bytes) else table


def estimate_key_counts(table: DataFrame, key: str) -> DataFrame:
    """Estimate the row count ``n`` of each frequent key, using a small sample to minimize the shuffle."""
    fraction = min(1.0, SAMPLED_PER_SLICE / ROWS_PER_SLICE)
    return (
        table.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("n"))
    )


def salt_buckets_per_key(key_counts: DataFrame, key: str) -> DataFrame | None:
    """Return the hash and salt bucket count of each hot key (``n > ROWS_PER_SLICE``), or None if there are none."""
    num_buckets = ceil(col("n") / ROWS_PER_SLICE).alias("_slices")
    hot_keys = key_counts.where(col(key).isNotNull() & (col("n") > ROWS_PER_SLICE))
    bucket_counts = (
        hot_keys.groupBy(xxhash64(key).alias("_hash"))
        .agg(F.sum("n").alias("n"))
        .select("_hash", num_buckets)
    )
    bucket_counts = bucket_counts.orderBy(desc("_slices")).limit(CROWDED_KEYS).toArrow()
    return (
        key_counts.sparkSession.createDataFrame(bucket_counts)
        if bucket_counts.num_rows
        else None
    )


def skew_aware_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    *,
    identity: str | None = None,
    how: str = "inner",
    table_bytes: int | None = None,
    key_source: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one or a few rows per key. The result is the same as a regular join.

    Broadcast ``table`` if its measured size is within the threshold. Otherwise, salt the fact rows of each hot key
    into as many buckets as it needs, hashing the ``identity`` column or, if omitted, the partition ID, and replicate
    the matching lookup rows to every bucket. Null keys never match and are always salted when the join retains them.
    ``key_counts`` supplies the fact row count ``n`` per key, if known. Otherwise, counts are estimated from ``facts``,
    or from ``key_source``, an optional table with the same keys that is cheaper to scan.
    """
    if fits_broadcast(table_bytes):
        return facts.join(broadcast(table), key, how)
    if key_counts is None:
        key_counts = estimate_key_counts(
            facts if key_source is None else key_source, key
        )
    # Cast to the fact table's key type: hashes are type-dependent, and the join key types may differ.
    typed_key = col(key).try_cast(dict(facts.dtypes)[key])
    hot_keys = salt_buckets_per_key(key_counts.withColumn(key, typed_key), key)
    if hot_keys is None and how in ("inner", "left_semi"):
        return facts.join(table, key, how)

    def add_bucket_count(df: DataFrame) -> DataFrame:
        if hot_keys is None:
            return df.withColumn("_slices", lit(1))
        joined = df.withColumn("_hash", xxhash64(typed_key)).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return joined.withColumn("_slices", coalesce("_slices", lit(1))).drop("_hash")

    salt_hash = xxhash64(lit("slice"), identity or spark_partition_id())
    fact_salt = pmod(
        salt_hash, when(col(key).isNull(), NULL_KEY_SLICES).otherwise(col("_slices"))
    )
    exploded_salts = explode(sequence(lit(0).cast("long"), col("_slices") - 1))
    salted_facts = (
        add_bucket_count(facts).withColumn("_slice", fact_salt).drop("_slices")
    )
    replicated_table = (
        add_bucket_count(table).withColumn("_slice", exploded_salts).drop("_slices")
    )
    return salted_facts.join(replicated_table, [key, "_slice"], how).drop("_slice")
