"""Reader for CSV exports of the loan book. Each file has a header, and quoted fields may contain line breaks."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    nanvl,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from creditloom.functions.numbers import parse_id
from creditloom.operators.ranking import add_row_numbers_by_slice
from creditloom.sources.schemas import SCHEMAS

ID_COLUMNS = ("loan_id", "id")


@dataclass(frozen=True)
class CsvExport:
    """A CSV export split into valid and rejected records, each with a zero-based ``row_id`` in file order.

    ``records`` has the typed columns and a ``loan_id``, which falls back to ``row_id`` if the export has no id column.
    ``rejected`` has the ``file_name``, the rejection ``reason`` and the raw ``record``.
    """

    records: DataFrame
    rejected: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str, multi_line: bool = True) -> CsvExport:
        """Read a CSV file, or a folder of CSV files unioned by column name.

        Declared numeric columns are cast to double, with NaN and unparseable values set to null. Undeclared columns
        are cast only if all their non-null values are numeric. Empty strings become null; other strings are unchanged.
        Files are read in parallel, each by a single task. If no field contains a line break, pass
        ``multi_line=False`` to let Spark split large files.
        """
        dfs = [
            _read_files_with_header(spark, header, paths, multi_line)
            for header, paths in _group_paths_by_header(spark, path)
        ]
        if not dfs:
            raise ValueError(f"Cannot read loans: no file in {path} has a header")
        raw_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        raw_df = add_row_numbers_by_slice(raw_df, col("_origin")).withColumnRenamed(
            "place", "row_id"
        )
        column_names = raw_df.select("fields.*").columns

        id_column = next((name for name in ID_COLUMNS if name in column_names), None)
        raw_df = raw_df.withColumn(
            "loan_id",
            parse_id(_get_raw_field(id_column)) if id_column else col("row_id"),
        )
        reason = when(col("_malformed").isNotNull(), "wrong number of fields")
        raw_df = raw_df.withColumn(
            "reason", reason.when(col("loan_id").isNull(), "bad id")
        )
        valid_df = raw_df.where(col("reason").isNull())

        column_names = [
            name for name in column_names if name not in (id_column, "row_id")
        ]
        numeric_columns = {
            name: nanvl(_number(name), lit(None))
            for name in _find_numeric_columns(valid_df, column_names)
        }
        typed_columns = (
            numeric_columns.get(name, _get_raw_field(name)).alias(name)
            for name in column_names
        )
        record = coalesce("_malformed", to_json("fields")).alias("record")
        rejected_df = raw_df.dropna(subset="reason").select(
            "row_id", "_origin.file_name", "reason", record
        )
        return cls(valid_df.select("row_id", "loan_id", *typed_columns), rejected_df)


def _group_paths_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Group file paths by header line, preserving any trailing carriage return in the header."""
    lines = spark.read.text(path, lineSep="\n").where(
        "_metadata.file_block_start = 0 and value not in ('', '\r')"
    )
    lines = lines.select(
        "value", "_metadata.file_path", monotonically_increasing_id().alias("serial")
    )
    headers = lines.groupBy("file_path").agg(min_by("value", "serial").alias("header"))
    groups = sorted(
        headers.groupBy("header").agg(collect_list("file_path")).collect(),
        key=lambda row: min(row[1]),
    )
    return [(header, list(map(unquote, paths))) for header, paths in groups]


def _read_files_with_header(
    spark: SparkSession, header: str, paths: list[str], multi_line: bool
) -> DataFrame:
    """Read files that share a header into a ``fields`` struct of strings, keeping the first of any duplicate names."""
    names = next(csv.reader([header]))
    columns = [*(f"field{i}" for i in range(len(names))), "_malformed"]
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in columns])
    )
    reader = reader.options(columnNameOfCorruptRecord="_malformed", columnPruning=False)
    if multi_line and header.endswith("\r"):
        # Set CRLF explicitly: with auto-detection, the parser would also normalise it inside quoted fields.
        reader = reader.option("lineSep", "\r\n")
    fields = struct(
        *(
            col(columns[names.index(name)]).alias(name)
            for name in dict.fromkeys(names)
            if name
        )
    )
    origin = struct(
        "_metadata.file_name",
        xxhash64("_metadata.file_path"),
        "_metadata.file_block_start",
    )
    raw_df = reader.csv(paths, header=True, escape='"', multiLine=multi_line)
    return raw_df.select(fields.alias("fields"), "_malformed", origin.alias("_origin"))


def _find_numeric_columns(raw_df: DataFrame, column_names: list[str]) -> set[str]:
    is_numeric = {
        field.name: field.dataType == DoubleType()
        for field in StructType.fromDDL(SCHEMAS["loans"])
    }
    if undeclared := [name for name in column_names if name not in is_numeric]:
        numeric_flags = raw_df.agg(
            *(
                count(_number(name)) == count(_get_raw_field(name))
                for name in undeclared
            )
        )
        is_numeric |= dict(zip(undeclared, numeric_flags.first()))
    return {name for name in column_names if is_numeric[name]}


def _get_raw_field(name: str) -> Column:
    return col("fields")[name]


def _number(name: str) -> Column:
    return _get_raw_field(name).try_cast("double")
