"""Row selection: deduplication, latest record per key and top N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, explode, lit, max_by, row_number, struct
from pyspark.sql.types import BooleanType, NumericType, TimestampType

FIXED_WIDTH_TYPES = (NumericType, BooleanType, TimestampType)


def deduplicate(df: DataFrame, *keys: str, for_join: bool = False) -> DataFrame:
    """Return one row per key, assuming rows with the same key are exact duplicates.

    Both paths deduplicate map-side before the shuffle. Grouping by the keys lets a later join on them skip its shuffle,
    but needs a sort aggregate unless all other columns are fixed-width; otherwise hashing whole rows is faster.
    """
    if for_join or all(
        isinstance(field.dataType, FIXED_WIDTH_TYPES)
        for field in df.schema
        if field.name not in keys
    ):
        return df.dropDuplicates(list(keys))
    return df.distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_cols``. Each task shuffles only one candidate per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_newest")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_newest.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(col("rank") <= count)


def top_n(df: DataFrame, order_cols: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with their ``rank``. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_cols)
        .limit(count)
        .withColumn("rank", row_number().over(Window.orderBy(*order_cols)))
    )


def fill_missing_groups(
    df: DataFrame, column: str, group_names: Sequence[str], **defaults
) -> DataFrame:
    """Return exactly one row per group name, including groups missing from a summary because they had no input."""
    groups_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(group_names)).cast("array<string>")).alias(column)
    )
    joined_df = groups_df.join(df, column, "left")
    return joined_df.fillna(defaults) if defaults else joined_df


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ValueError instead of truncating if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows} {description}")
    return rows
