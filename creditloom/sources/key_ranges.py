"""Parquet datasets range-partitioned by a bigint column, with per-file min/max statistics for file pruning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from creditloom.sources import files

ROWS_PER_FILE = 1_000_000
RANGES_FILE = "_ranges.json"


def write_range_partitioned(
    rows: DataFrame, folder: str, column: str, tie_breakers: Sequence[str]
) -> None:
    """Write rows sorted by ``column``, recording per-file min/max values if there is more than one file.

    ``tie_breakers`` spread a hot key across partitions.
    """
    spark = rows.sparkSession
    rows.orderBy(*dict.fromkeys([column, *tie_breakers])).write.options(
        maxRecordsPerFile=ROWS_PER_FILE
    ).parquet(folder)
    written_df = spark.read.schema(rows.schema).parquet(folder)
    if len(written_df.inputFiles()) > 1:
        ranges = (
            written_df.groupBy("_metadata.file_name")
            .agg(F.min(column), F.max(column))
            .dropna()
        )
        files.write_json(
            spark,
            f"{folder}/{RANGES_FILE}",
            {name: bounds for name, *bounds in ranges.collect()},
        )


def paths_holding(values: DataFrame, folders: Sequence[str]) -> list[list[str]]:
    """Return, for each folder, the paths that may contain a key from the single-column DataFrame ``values``.

    The range boundaries divide the key space into buckets. Only the distinct bucket ids of the lookup keys are
    collected, so the driver receives at most four ids per file regardless of the number of keys.
    """
    spark = values.sparkSession
    indexed_folders = (
        folder for folder in folders if files.exists(spark, f"{folder}/{RANGES_FILE}")
    )
    ranges = {
        folder: files.read_json(spark, f"{folder}/{RANGES_FILE}")
        for folder in indexed_folders
    }
    if not ranges:
        return [[folder] for folder in folders]
    boundaries = np.unique(
        np.array(
            [bounds for per_file in ranges.values() for bounds in per_file.values()],
            np.int64,
        )
    )

    def bucketize(keys) -> np.ndarray:
        return np.searchsorted(boundaries, keys, "left") + np.searchsorted(
            boundaries, keys, "right"
        )

    @arrow_udf("bigint")
    def bucketize_udf(keys: pa.Array) -> pa.Array:
        return pa.array(bucketize(keys.to_numpy()))

    buckets = np.sort(
        values.dropna()
        .select(bucketize_udf(values.columns[0]))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )

    def find_candidate_files(folder: str) -> list[str]:
        spans = {
            name: np.searchsorted(buckets, bucketize(bounds) + [0, 1])
            for name, bounds in ranges[folder].items()
        }
        return [
            f"{folder}/{name}" for name, (start, end) in spans.items() if start < end
        ]

    return [
        find_candidate_files(folder) if folder in ranges else [folder]
        for folder in folders
    ]
