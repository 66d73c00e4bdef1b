"""Overview of the loan book: label distribution, column completeness and sample rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import FractionalType

from creditloom.functions.labels import LabelRule, default_label
from creditloom.functions.loan_fields import require_features, string_columns
from creditloom.functions.numbers import finite, sum_where
from creditloom.operators.frequencies import unpivot_columns
from creditloom.operators.ranking import filter_lowest_key_range
from creditloom.operators.rows import fill_missing_groups
from creditloom.sources.tables import create_local_table, read_loans
from creditloom.sources.workspace import stage_with_metrics

TARGET_BY_OUTCOME = {"paid": 0, "defaulted": 1, "open": None}


def count_targets(loans: DataFrame) -> DataFrame:
    require_features(loans, ["loan_status"], "label loans")
    return loans.groupBy(default_label().alias("target")).agg(F.count("*").alias("n"))


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance as row counts for repaid (0), defaulted (1) and unlabelled (null) loans."""
    return count_targets(read_loans(spark, data_dir))


def label_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by raw status and report each status's label under the wide and narrow default rules.

    ``share`` is the fraction of all rows with that status; ``wide_class_n`` counts the rows with the same wide label.
    """
    wide_label = col("target_wide")
    status_counts = (
        read_loans(spark, data_dir).groupBy("loan_status").agg(F.count("*").alias("n"))
    )
    status_counts, totals = stage_with_metrics(
        status_counts.withColumn("target_wide", default_label()),
        rows=F.sum("n"),
        **{
            name: sum_where(wide_label.eqNullSafe(target), "n")
            for name, target in TARGET_BY_OUTCOME.items()
        },
    )
    class_count = (
        when(wide_label == 0, totals["paid"])
        .when(wide_label == 1, totals["defaulted"])
        .otherwise(totals["open"])
    )
    return status_counts.select(
        "loan_status",
        "target_wide",
        default_label(rule=LabelRule.NARROW).alias("target_narrow"),
        "n",
        (col("n") / totals["rows"]).alias("share"),
        class_count.cast("bigint").alias("wide_class_n"),
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's type, missing-value count and whether it has more than one distinct value.

    Non-finite numbers count as missing; empty strings do not. Values are compared by their 64-bit hashes, so columns
    of all types can share one fixed-width aggregation.
    """
    loans = read_loans(spark, data_dir)
    fractional_columns = [
        field.name
        for field in loans.schema
        if isinstance(field.dataType, FractionalType)
    ]
    cleaned = loans.withColumns({name: finite(name) for name in fractional_columns})
    hashed = cleaned.selectExpr(
        *(
            f"nvl2(`{name}`, xxhash64(`{name}`), NULL) AS `{name}`"
            for name in loans.columns
        )
    )
    summary = (
        unpivot_columns(hashed, loans.columns)
        .groupBy(col("feature").alias("column_name"))
        .agg(
            F.count("*").alias("n_rows"),
            count_if(col("value").isNull()).alias("n_missing"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
    )
    full_summary = fill_missing_groups(
        summary, "column_name", loans.columns, n_rows=0, n_missing=0, varies=False
    )
    column_type = when(
        col("column_name").isin(string_columns(loans)), "text"
    ).otherwise("number")
    return full_summary.select(
        "column_name", column_type.alias("kind"), "n_rows", "n_missing", "varies"
    )


def preview_transposed(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return a transposed preview of the loans with the lowest IDs, with one row per source column.

    String values go in ``text_1`` onwards and numeric values in ``number_1`` onwards; non-finite numbers become null.
    """
    loans = read_loans(spark, data_dir)
    text_columns = string_columns(loans)
    sample_loans = (
        filter_lowest_key_range(loans, "loan_id", count)
        .distinct()
        .orderBy("loan_id")
        .limit(count)
        .collect()
    )
    rows = [
        {"column_name": name}
        | {
            f"{'text' if name in text_columns else 'number'}_{i}": loan[name]
            for i, loan in enumerate(sample_loans, 1)
        }
        for name in loans.drop("loan_id").columns
    ]
    positions = range(1, count + 1)
    column_defs = [f"text_{i} string" for i in positions] + [
        f"number_{i} double" for i in positions
    ]
    preview = create_local_table(
        spark, rows, ", ".join(["column_name string", *column_defs])
    )
    return preview.withColumns(
        {f"number_{i}": finite(f"number_{i}") for i in positions}
    )
