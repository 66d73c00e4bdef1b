"""Fixed-size sketches for summarising arbitrarily large columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, inline, lit

MAX_SKETCHES = 8192


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Every partition sends one sketch per group to the task that merges them, and a very large table has so many file
    splits that this merge would take longer than the scan.
    """
    return df.coalesce(MAX_SKETCHES)


def approx_most_frequent(
    df: DataFrame, column: str, count: int, tracked: int
) -> DataFrame:
    """Return up to ``count`` most frequent non-null values as ``value``, ``n_estimate`` and the exact ``n_total``.

    No input rows are shuffled. Estimates overcount by at most 3.5 / ``tracked`` of the total and never undercount.
    """
    sketch = call_function("approx_top_k", col(column), lit(count), lit(tracked))
    return (
        coalesce_for_sketches(df.select(column).dropna())
        .agg(sketch.alias("commonest"), F.count("*").alias("n_total"))
        .select(inline("commonest").alias("value", "n_estimate"), "n_total")
    )
