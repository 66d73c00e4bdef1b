"""Exact quantiles and moments from a table of value counts.

Spark's ``percentile`` buffers each group's values in the memory of a single task. This module instead counts the rows
per distinct value in one pass and derives every statistic from those counts, which stay distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from creditloom.functions.numbers import sum_where
from creditloom.operators.cells import nested_range_buckets
from creditloom.operators.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from creditloom.sources.workspace import stage_with_metrics


@dataclass(frozen=True)
class Frequencies:
    """A frequency table with non-null grouping keys, a finite ``value`` (null if missing) and its count ``n``.

    ``rows`` is an upper bound on the rows per group, and ``group_bytes`` is the size of a table with one row per group.
    """

    table: DataFrame
    keys: tuple[str, ...]
    rows: int
    group_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Frequencies:
        """Count the rows per key and ``value``."""
        counts_df, metrics = stage_with_metrics(
            df.groupBy(*keys, "value").agg(F.count("*").alias("n")),
            rows=F.count("*"),
            groups=approx_count_distinct(xxhash64(*keys)),
            key_bytes=F.max(octet_length(concat_ws("", *keys))),
        )
        return cls(
            counts_df,
            tuple(keys),
            metrics["rows"],
            metrics["groups"] * ((metrics["key_bytes"] or 0) + ROW_OVERHEAD_BYTES),
        )

    @classmethod
    def of_columns(
        cls, df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> Frequencies:
        """Count the values of several double columns in one pass. The ``feature`` key holds the column name."""
        return cls.of(unpivot_columns(df, features, by), ["feature", *by])

    def where(self, condition: Column) -> Frequencies:
        return replace(self, table=self.table.where(condition))

    def regrouped(self, *keys: str, **derived_keys: Column) -> Frequencies:
        """Re-key the counts by fewer or derived keys. A value may then span several rows, which does not affect results."""
        columns = [column.alias(name) for name, column in derived_keys.items()]
        return replace(
            self,
            table=self.table.select(*keys, *columns, "value", "n"),
            keys=(*keys, *derived_keys),
        )

    def present(self) -> Frequencies:
        return self.where(col("value").isNotNull())

    def beside(self, per_group_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the counts to a DataFrame that has one row per group."""
        return self.table.join(
            broadcast_if_small(per_group_df, self.group_bytes), list(self.keys), how
        )

    def quantiles(self, levels: Mapping[str, float]) -> DataFrame:
        """Return one row per group with non-null values, with a column for each named quantile level.

        Quantile q is linearly interpolated at rank q * (n - 1) of the sorted values. Large tables are first pruned to
        the coarse and then the fine range buckets containing those ranks, so only a small fraction of rows is sorted.
        """
        values_df = self.present().table
        candidates_df = values_df.withColumns(
            {"before": lit(0), "total": lit(None).cast("bigint")}
        )
        for bucket in nested_range_buckets(col("value"), self.rows):
            counts_df = candidates_df.groupBy(
                *self.keys, "before", "total", bucket.alias("cell")
            ).agg(F.sum("n").alias("n"))
            target_buckets_df = self._holding(counts_df, "cell", levels).drop("n")
            target_buckets_df = broadcast_if_small(
                target_buckets_df, 2 * len(levels) * self.group_bytes
            )
            candidates_df = values_df.withColumn("cell", bucket).join(
                target_buckets_df, [*self.keys, "cell"]
            )
        quantile_exprs = [
            _interpolate_quantile(level).alias(name) for name, level in levels.items()
        ]
        return (
            self._holding(candidates_df, "value", levels)
            .groupBy(*self.keys)
            .agg(*quantile_exprs)
        )

    def _holding(
        self, counts_df: DataFrame, order_col: str, levels: Mapping[str, float]
    ) -> DataFrame:
        """Keep the rows that cover a requested quantile rank. On input, ``before`` counts the values below each row's
        parent bucket; on output, it counts the values below the row itself.
        """
        bucket_window = Window.partitionBy(*self.keys, "before").orderBy(order_col)
        running_count = F.sum("n").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total_count = F.sum("n").over(
            bucket_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        ranked_df = counts_df.select(
            *self.keys,
            order_col,
            "n",
            coalesce("total", total_count).alias("total"),
            (col("before") + running_count - col("n")).alias("before"),
        )
        return ranked_df.where(reduce(or_, map(_covers_quantile, levels.values())))

    def describe(self, levels: Mapping[str, float] | None = None) -> DataFrame:
        """Compute per group: ``n``, ``n_missing``, ``min``, ``max``, ``median``, the named quantiles, ``mean`` and
        sample ``std``, plus ``filled_mean`` and population ``filled_std`` after median imputation.

        Moments are centred on the median. It lies within one standard deviation of the mean, which avoids catastrophic
        cancellation, and imputed values contribute zero to the sums.
        """
        levels = {"median": 0.5, **(levels or {})}
        value = col("value")
        n = col("n")
        median = col("median")
        offset = value - median
        sums_df = (
            self.beside(self.quantiles(levels), "left")
            .groupBy(*self.keys, *levels)
            .agg(
                sum_where(value.isNotNull(), n).alias("n"),
                sum_where(value.isNull(), n).alias("n_missing"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
                F.sum(offset * n).alias("offsets"),
                F.sum(offset * offset * n).alias("squares"),
            )
        )
        sum_offsets = col("offsets")
        sum_squares = col("squares")
        n_total = n + col("n_missing")
        moments = {}
        for prefix, count, degrees_of_freedom in (
            ("", n, n - 1),
            ("filled_", n_total, n_total),
        ):
            mean_offset = try_divide(sum_offsets, count)
            moments[f"{prefix}mean"] = median + mean_offset
            moments[f"{prefix}std"] = sqrt(
                try_divide(sum_squares - sum_offsets * mean_offset, degrees_of_freedom)
            )
        return sums_df.withColumns(moments).drop("offsets", "squares")


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``id_cols``, the column name as ``feature``, and its ``value``."""
    if not columns:
        return df.select(
            *id_cols, lit("").alias("feature"), lit(None).cast(kind).alias("value")
        ).limit(0)
    return df.unpivot(list(id_cols), list(columns), "feature", "value")


def _covers_quantile(level: float) -> Column:
    """Check whether a row's rank range includes the floor or ceiling of the quantile's rank."""
    return expr(
        f"{level!r}D * (total - 1) > before - 1 AND {level!r}D * (total - 1) < before + n"
    )


def _interpolate_quantile(level: float) -> Column:
    adjacent_value = when(_covers_quantile(level), col("value"))
    low = F.min(adjacent_value)
    high = F.max(adjacent_value)
    return low + (level * (F.max("total") - 1) % 1) * (high - low)
