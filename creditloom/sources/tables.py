"""Input table I/O. Each table is stored in a data folder as ``<name>.parquet``, either a single file or a folder."""

from __future__ import annotations

import io
import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.csv_export import CsvExport
from creditloom.sources.files import find_first_existing, write_bytes
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.text_files import (
    read_csv_extracts,
    read_log_folders,
    read_metric_folders,
)

log = logging.getLogger(__name__)

# Tables that can also be read from raw text files, mapped to their source folder and reader function.
TEXT_SOURCES = {
    "loan_csv_lines": ("loan_extracts", read_csv_extracts),
    "metric_files": ("experiments", read_metric_folders),
    "training_log_lines": ("training_logs", read_log_folders),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dirs: str | Sequence[str], name: str
) -> DataFrame:
    """Read an input table with its declared schema from the first data folder that has it as Parquet or text files."""
    text_folder, read_files = TEXT_SOURCES.get(name, (None, None))
    subpaths = [f"{name}.parquet", text_folder] if text_folder else [f"{name}.parquet"]
    data_dirs = data_dirs if isinstance(data_dirs, (list, tuple)) else [data_dirs]
    path = find_first_existing(
        spark,
        [f"{data_dir}/{subpath}" for data_dir in data_dirs for subpath in subpaths],
    )
    return (
        spark.read.schema(SCHEMAS[name]).parquet(path)
        if path.endswith(".parquet")
        else read_files(spark, path)
    )


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan book with whatever columns it has: ``loans.parquet``, ``loans.csv`` or the keyed table ``loans``."""
    path = find_first_existing(
        spark,
        [table_path(data_dir, "loans"), f"{data_dir}/loans.csv", f"{data_dir}/loans"],
    )
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return (
        read_loan_csv(spark, path)
        if path.endswith(".csv")
        else KeyedTable.open(spark, path).read()
    )


def read_loan_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read loans from a CSV export, logging a warning with the counts of rejected records such as totals rows."""
    export = CsvExport.read(spark, path, multi_line)
    if rejected_counts := dict(export.rejected.groupBy("reason").count().collect()):
        log.warning(
            "Left out records of %s: %s; import_csv_export stores them",
            path,
            rejected_counts,
        )
    return export.records.drop("row_id")


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it has size statistics and can be scanned without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], data_dir: str, name: str
) -> None:
    """Write a small table to a data folder directly from the driver, avoiding the overhead of a Spark job."""
    buffer = io.BytesIO()
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
    pq.write_table(table, buffer, use_dictionary=False)
    write_bytes(
        spark, f"{table_path(data_dir, name)}/part-0.parquet", buffer.getvalue()
    )
