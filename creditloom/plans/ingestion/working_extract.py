"""Extract a subset of the loan book that is small enough for interactive analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.numbers import finite
from creditloom.operators.ranking import first_rows_by_key
from creditloom.sources.tables import read_loans

EXTRACT_COLUMNS = ("loan_status", "loan_amnt", "int_rate", "purpose", "addr_state")


def first_rows_extract(
    spark: SparkSession, data_dir: str, row_cap: int = 200_000
) -> DataFrame:
    """Deterministically select the first ``row_cap`` loans by id. A smaller cap returns a prefix of a larger one."""
    loans = (
        read_loans(spark, data_dir)
        .select("loan_id", *EXTRACT_COLUMNS)
        .withColumn("loan_amnt", finite("loan_amnt"))
    )
    return first_rows_by_key(loans, "loan_id", row_cap).select(
        "loan_id", "position", *EXTRACT_COLUMNS
    )
