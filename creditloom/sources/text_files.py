"""Readers that load folders of CSV extracts, training logs and metrics files with one row per line or document.

An integer file or folder name is used directly as its id; any other name is hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    split_part,
    substring_index,
    xxhash64,
)

from creditloom.functions.numbers import parse_id
from creditloom.operators.ranking import add_row_numbers_by_slice


def read_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<file>.csv`` as the ``loan_csv_lines`` table. ``extracted_at`` is the file modification time."""
    lines = _add_line_numbers(spark.read.text(folder, pathGlobFilter="*.csv*"))
    file_id = _derive_id(substring_index("file_name", ".csv", 1))
    return lines.select(
        file_id.alias("file_id"),
        "line_no",
        col("changed_at").alias("extracted_at"),
        "line",
    )


def read_log_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<run>/<metric>.csv`` as the ``training_log_lines`` table."""
    lines = _add_line_numbers(
        spark.read.text(folder, pathGlobFilter="*.csv", recursiveFileLookup=True)
    )
    return lines.select(
        col("folder_id").alias("run_id"), "file_name", "line_no", "line"
    )


def read_metric_folders(spark: SparkSession, *folders: str) -> DataFrame:
    """Read ``<folder>/<experiment>/<name>.json`` as the ``metric_files`` table."""
    documents = spark.read.text(
        list(folders), wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return _add_file_metadata(documents).select(
        col("path_id").alias("version_id"),
        col("folder_id").alias("experiment_id"),
        "file_name",
        col("changed_at").alias("written_at"),
        col("value").alias("body"),
    )


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add per-file line numbers, including for large files that span multiple input splits."""
    numbered_df = add_row_numbers_by_slice(
        _add_file_metadata(text_df), col("block_start"), within=["path_id"]
    )
    return numbered_df.withColumn("line_no", col("place") + 1).withColumnRenamed(
        "value", "line"
    )


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "value",
        "_metadata.file_name",
        xxhash64("_metadata.file_path").alias("path_id"),
        _derive_id(split_part("_metadata.file_path", lit("/"), lit(-2))).alias(
            "folder_id"
        ),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_modification_time").alias("changed_at"),
    )


def _derive_id(name: Column) -> Column:
    return coalesce(parse_id(name), shiftrightunsigned(xxhash64(name), 1))
