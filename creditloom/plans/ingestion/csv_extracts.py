"""Load CSV extracts whose columns, column order and quoting vary between files.

The input has one row per text line. Line 1 of each file is its header, and multiline records are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from creditloom.functions.csv_fields import fields, split_raw_fields, unquote_field
from creditloom.functions.numbers import (
    decimal_number,
    parse_id,
    sum_where,
    anchor_pattern,
)
from creditloom.operators.joins import ROW_OVERHEAD_BYTES, skew_aware_join
from creditloom.operators.rows import latest_per_key
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import read_table
from creditloom.sources.workspace import generate_unique_path, stage_with_metrics

LOANS_SCHEMA = """
    loan_id bigint, extracted_at timestamp, file_id bigint, line_no bigint, loan_status string, loan_amnt double,
    term string, int_rate string, installment double, grade string, sub_grade string, emp_length string,
    home_ownership string, annual_inc double, purpose string, addr_state string, dti double, delinq_2yrs double,
    inq_last_6mths double
"""
REJECTED_LINES_SCHEMA = "file_id bigint, line_no bigint, reason string, line string"
FILE_COUNTS_SCHEMA = "file_id bigint, n_accepted bigint, n_rejected bigint, n_lines bigint, extracted_at timestamp"
LINEAGE_COLUMNS = ("extracted_at", "file_id", "line_no")

# Type codes for field values, from narrowest to widest. An empty value widens an integer column to double.
WHOLE, EMPTY, DECIMAL, TEXT = "0123"


class LoanStore:
    """Storage for ingested loans, quarantined lines and per-file line counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.loans = KeyedTable(
            spark, f"{path}/loans", LOANS_SCHEMA, ["loan_id"], order=LINEAGE_COLUMNS
        )
        self.rejected = KeyedTable(
            spark,
            f"{path}/rejected_lines",
            REJECTED_LINES_SCHEMA,
            ["file_id", "line_no"],
        )
        self.file_counts = KeyedTable(
            spark, f"{path}/file_counts", FILE_COUNTS_SCHEMA, ["file_id"]
        )

    def quarantine(self) -> DataFrame:
        """Return the currently rejected lines. A null reason marks a line that was accepted after its file changed."""
        return self.rejected.read().dropna(subset="reason")

    def load(self, lines: DataFrame) -> None:
        """Incrementally load new or changed files, keeping the record from the latest extract for each loan.

        Changes are detected by line count and extraction time. These are written last and mark the file as loaded.
        An interrupted load reprocesses the file on the next run, which is safe because the upserts are idempotent.
        """
        file_stats = _compute_file_stats(lines)
        if self.file_counts.upserts:
            changed_files = file_stats.join(
                self.file_counts.read(), file_stats.columns, "left_anti"
            )
            file_stats, metrics = stage_with_metrics(changed_files, files=count("*"))
            changed_files = file_stats.select("file_id")
            size_bytes = metrics["files"] * ROW_OVERHEAD_BYTES
            lines = skew_aware_join(
                lines,
                changed_files,
                "file_id",
                identity="line_no",
                how="left_semi",
                table_bytes=size_bytes,
            )
        validated, metrics = stage_with_metrics(validate_lines(lines), rows=count("*"))
        if not metrics["rows"]:
            return
        is_valid = col("reason").isNull()
        self.loans.upsert(
            latest_per_key(
                validated.where(is_valid).drop("reason", "line"),
                ["loan_id"],
                LINEAGE_COLUMNS,
            )
        )
        line_results = validated.select(*self.rejected.schema.names).distinct()
        resolved_lines = (
            self.quarantine()
            .select("file_id", "line_no")
            .join(line_results.where(is_valid), ["file_id", "line_no"])
        )
        self.rejected.upsert(line_results.where(~is_valid).unionByName(resolved_lines))
        line_statuses = validated.select(
            "file_id", "line_no", is_valid.alias("accepted")
        ).distinct()
        counts = count_if("accepted").alias("n_accepted"), count_if(
            ~col("accepted")
        ).alias("n_rejected")
        self.file_counts.upsert(
            line_statuses.groupBy("file_id").agg(*counts).join(file_stats, "file_id")
        )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Return each file's latest ``extracted_at`` and distinct line count, using bitmaps to avoid shuffling lines."""
    bucket_line_count = bitmap_count(
        bitmap_construct_agg(bitmap_bit_position("line_no"))
    )
    max_extracted_at = F.max("extracted_at").alias("extracted_at")
    bucket_stats = lines.groupBy("file_id", bitmap_bucket_number("line_no")).agg(
        bucket_line_count.alias("n_lines"), max_extracted_at
    )
    return bucket_stats.groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"), max_extracted_at
    )


def _parse_headers(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid headers with their column ``names`` and count (``width``), and their estimated size in bytes."""
    headers = (
        lines.where((col("line_no") == 1) & (col("line") != ""))
        .select("file_id", col("line").alias("header"))
        .distinct()
        .withColumn("names", fields(col("header")))
        .dropna(subset="names")
        .withColumn("width", size("names"))
    )
    headers, metrics = stage_with_metrics(
        headers, bytes=F.sum(octet_length("header") + 3 * ROW_OVERHEAD_BYTES)
    )
    return headers, metrics["bytes"] or 0


def _join_lines_with_headers(
    lines: DataFrame, headers: DataFrame, header_bytes: int
) -> DataFrame:
    """Join non-empty data lines to their file's header. The join is skew-aware because one file may hold most lines."""
    data_lines = lines.where((col("line_no") != 1) & (col("line") != ""))
    return skew_aware_join(
        data_lines,
        headers,
        "file_id",
        identity="line_no",
        how="left",
        table_bytes=header_bytes,
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed loan record. Rejected records include a ``reason`` and the raw ``line``."""
    data_fields = [
        field
        for field in StructType.fromDDL(LOANS_SCHEMA)
        if field.name not in ("loan_id", *LINEAGE_COLUMNS)
    ]
    expected_columns = lit(["id", *(field.name for field in data_fields)])
    headers, header_bytes = _parse_headers(lines)
    field_indices = transform(
        expected_columns, lambda name: (array_position("names", name) - 1).cast("int")
    )
    # Use a single transform: one expression per field would generate a method too large for the JVM to compile.
    field_values = transform(
        "places", lambda field_index: unquote_field(get("raw", field_index))
    )
    tokenized = (
        _join_lines_with_headers(
            lines,
            headers.select("file_id", "width", field_indices.alias("places")),
            header_bytes,
        )
        .withColumn("raw", split_raw_fields(col("line")))
        .withColumn("texts", field_values)
    )

    columns = {"loan_id": parse_id(get("texts", 0))}
    reason = (
        when(col("width").isNull(), "no header")
        .when(col("raw").isNull(), "unclosed or misplaced quote")
        .when(size("raw") != col("width"), "wrong number of fields")
        .when(col("loan_id").isNull(), "bad id")
    )
    for index, field in enumerate(data_fields, 1):
        columns[field.name] = raw_value = get("texts", index)
        if field.dataType == DoubleType():
            columns[field.name] = decimal_number(raw_value)
            reason = reason.when(
                raw_value.isNotNull() & col(field.name).isNull(),
                f"bad number in {field.name}",
            )
    validated = tokenized.withColumns(columns).withColumn("reason", reason)
    return validated.select(
        *LINEAGE_COLUMNS,
        *columns,
        "reason",
        when(col("reason").isNotNull(), col("line")).alias("line"),
    )


def ingest_loan_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fallback_dirs: Sequence[str] = (),
) -> DataFrame:
    """Parse raw CSV extracts using their headers, validate and cast the records, and upsert them into one loan table.

    A line is rejected if its file has no header, its quoting or field count is wrong, its id is not 1 to 18 digits,
    or a non-empty numeric field is not a finite decimal number. Loading is idempotent and independent of file order,
    even if files grow between runs. The input is read from the first of ``data_dir`` and ``fallback_dirs`` that
    contains it.
    """
    store = LoanStore(spark, output_dir or generate_unique_path(spark, "loans"))
    store.load(read_table(spark, [data_dir, *fallback_dirs], "loan_csv_lines"))
    return store.loans.read().drop("extracted_at")


def csv_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate extracts without loading them. Return the line count and first line number per file and status."""
    status = coalesce("reason", lit("accepted")).alias("verdict")
    return (
        validate_lines(read_table(spark, data_dir, "loan_csv_lines"))
        .select("file_id", "line_no", status)
        .distinct()
        .groupBy("file_id", "verdict")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def _infer_value_type(value: Column) -> Column:
    return (
        when(value == "", EMPTY)
        .when(value.rlike(anchor_pattern("[+-]?[0-9]{1,18}")), WHOLE)
        .when(decimal_number(value).isNotNull(), DECIMAL)
        .otherwise(TEXT)
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each extract's column types from all of its well-formed records to reveal schema drift between files.

    A column is 'bigint' if every value is an integer, 'double' if every non-empty value is a decimal number, and
    'string' otherwise. Each line is reduced to a one-character type code per field before the shuffle.
    """
    lines = read_table(spark, data_dir, "loan_csv_lines")
    headers, header_bytes = _parse_headers(lines)
    data_lines = _join_lines_with_headers(
        lines, headers.drop("names"), header_bytes
    ).where(col("line") != col("header"))
    type_codes = array_join(transform(fields(col("line")), _infer_value_type), "")
    is_well_formed = length("kinds") == col("width")
    column_stats = (
        data_lines.select("file_id", "line_no", "width", type_codes.alias("kinds"))
        .distinct()
        .groupBy("file_id", "width", "kinds")
        .agg(count_if(is_well_formed).alias("n"))
        .where("n > 0")
        .select("file_id", "n", posexplode(split("kinds", "")).alias("place", "kind"))
        .groupBy("file_id", "place")
        .agg(
            F.max("kind").alias("widest"),
            F.sum("n").alias("n_records"),
            sum_where(col("kind") == EMPTY, "n").alias("n_empty"),
        )
    )
    inferred_type = (
        when(col("widest") == WHOLE, "bigint")
        .when(col("widest") == TEXT, "string")
        .otherwise("double")
    )
    return (
        headers.select("file_id", posexplode("names").alias("place", "column_name"))
        .join(column_stats, ["file_id", "place"], "left")
        .withColumns({"position": col("place") + 1, "inferred_type": inferred_type})
        .fillna(0, ["n_records", "n_empty"])
        .select(
            "file_id",
            "position",
            "column_name",
            "inferred_type",
            "n_records",
            "n_empty",
        )
    )
