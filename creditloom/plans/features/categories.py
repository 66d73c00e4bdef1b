"""One-hot encoding vocabularies, kept as Spark DataFrames to support columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from creditloom.functions.labels import LabelRule
from creditloom.operators.encoding import Vocabulary
from creditloom.plans.book import outcomes
from creditloom.plans.features.cleaning import build_model_table
from creditloom.sources.tables import read_loans


def category_vocabulary(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("home_ownership", "purpose", "addr_state"),
) -> DataFrame:
    """List each value of the model's categorical columns with its loan count, indicator position and indicator name.

    A column's first category in code-point order is the reference category and has no indicator.
    """
    vocabulary = Vocabulary.fit(
        outcomes(read_loans(spark, data_dir), *columns), columns
    )
    return vocabulary.table.select(
        col("feature").alias("column_name"),
        col("value").alias("category"),
        "n",
        col("position").cast("int"),
        when(col("position").isNotNull(), concat_ws("_", "feature", "value")).alias(
            "indicator_name"
        ),
    )


def encode_wide_categories(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("emp_title", "zip_code", "sub_grade"),
) -> DataFrame:
    """One-hot encode high-cardinality categorical columns for paid and charged-off loans.

    ``positions`` holds the non-zero indices of a sparse vector of size ``width``. Rare categories are not dropped.
    """
    loans = build_model_table(read_loans(spark, data_dir), columns, LabelRule.NARROW)
    vocabulary = Vocabulary.fit(loans, columns)
    width = lit(vocabulary.width).cast("bigint")
    return vocabulary.sparse_positions(loans, "loan_id").select(
        "loan_id", "target", width.alias("width"), "positions"
    )
