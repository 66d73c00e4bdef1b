"""Distributed row numbering that avoids sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from creditloom.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from creditloom.sources.workspace import stage_with_metrics

RANGE_GROWTH = 16


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the 0-based row number within each group (``place``) and the group size (``group_rows``).

    ``order_cols`` must uniquely identify rows within a group, and ``within`` must name non-null numeric columns. Range
    partitioning keeps the partitions balanced regardless of group size.
    """
    return add_row_numbers_by_slice(
        df.orderBy(*within, *order_cols), spark_partition_id(), within
    )


def add_row_numbers_by_slice(
    df: DataFrame, slice_id: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``place`` and ``group_rows`` to pre-sorted rows that form contiguous slices with ascending IDs.

    Rows are numbered within their slice, so the window only processes one count per slice and group. The numbered
    rows are materialised because recomputing them could change the slice boundaries.
    """
    numbered_df = df.withColumns(
        {"_slice": slice_id, "_serial": monotonically_increasing_id()}
    )
    numbered_df, metrics = stage_with_metrics(
        numbered_df, pieces=approx_count_distinct(xxhash64("_slice", *within))
    )
    group_window = Window.partitionBy(*within)
    offsets_df = (
        numbered_df.groupBy("_slice", *within)
        .agg(F.count("*").alias("rows"), F.min("_serial").alias("first"))
        .select(
            "_slice",
            *within,
            (
                F.sum("rows").over(group_window.orderBy("_slice"))
                - col("rows")
                - col("first")
            ).alias("_offset"),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    return numbered_df.join(
        broadcast_if_small(offsets_df, metrics["pieces"] * ROW_OVERHEAD_BYTES),
        ["_slice", *within],
    ).select(
        *df.columns, (col("_serial") + col("_offset")).alias("place"), "group_rows"
    )


def filter_lowest_key_range(df: DataFrame, key: str, count: int) -> DataFrame:
    """Filter to a range of a bigint key that is guaranteed to contain its ``count`` lowest distinct values.

    The range expands from the minimum key until it contains enough values. The predicate is pushed down to the scan,
    so the rest of a large table is not shuffled, and is skipped entirely if the files are sorted by the key.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    span = max(count, 1) * RANGE_GROWTH
    while min_key is not None and min_key + span <= max_key:
        in_range_df = df.where(col(key) < min_key + span)
        if in_range_df.select(key).distinct().count() >= count:
            return in_range_df
        span *= RANGE_GROWTH
    return df


def first_rows_by_key(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``count`` distinct rows with the lowest keys, with a 1-based ``position``."""
    numbered_df = add_row_numbers(
        filter_lowest_key_range(df, key, count).distinct(), [key]
    )
    return numbered_df.where(col("place") < count).select(
        *df.columns, (col("place") + 1).alias("position")
    )
