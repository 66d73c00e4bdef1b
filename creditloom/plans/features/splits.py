"""Create and persist train, validation and test splits of labelled loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from creditloom.functions.draws import SEED
from creditloom.operators.splits import TRAIN_VAL_TEST, hash_split, stratified_split
from creditloom.plans.book import outcomes
from creditloom.sources import files
from creditloom.sources.tables import read_loans
from creditloom.sources.versions import get_current_version, publish
from creditloom.sources.workspace import stage, materialize

DEFAULT_SPLIT_FRACTIONS = {"test": 0.2, "val": 0.125}


def write_splits(df: DataFrame, version_dir: str) -> DataFrame:
    """Write ``df`` partitioned by ``split`` so each split can be read separately, and return the materialized copy."""
    spark = df.sparkSession
    path = f"{version_dir}/splits"
    materialized = materialize(df, path, "split")
    partitions = [
        name for name in files.list_folder(spark, path) if name.startswith("split=")
    ]
    files.write_json(
        spark, f"{path}.json", {"parts": partitions, "schema": df.schema.jsonValue()}
    )
    return materialized


def read_splits(spark: SparkSession, version_dir: str | None) -> DataFrame | None:
    """Read the splits saved in ``version_dir``. Return None if the manifest or any partition is missing."""
    if not version_dir or not files.exists(spark, f"{version_dir}/splits.json"):
        return None
    manifest = files.read_json(spark, f"{version_dir}/splits.json")
    if not set(manifest["parts"]) <= set(
        files.list_folder(spark, f"{version_dir}/splits")
    ):
        return None
    return spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        f"{version_dir}/splits"
    )


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Filter to the given splits. For persisted splits, partition pruning skips the others."""
    return df.where(col("split").isin(*split_names))


def select_train_and_val(df: DataFrame) -> DataFrame:
    """Return the train and validation rows, used to fit a final model."""
    return filter_splits(df, "train", "val")


def load_or_make_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Load the splits saved under ``output_dir``. If they are missing or incomplete, create and save an exact
    stratified 70/10/20 split of the labelled loans.
    """
    splits = read_splits(spark, get_current_version(spark, output_dir))
    if splits is None:
        loans = stage(outcomes(read_loans(spark, data_dir)))
        with publish(spark, output_dir) as version_dir:
            splits = write_splits(
                stratified_split(
                    loans, "loan_id", "target", DEFAULT_SPLIT_FRACTIONS, seed
                ),
                version_dir,
            )
    return splits.select("loan_id", "target", "split")


def approx_stable_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split labelled loans roughly 72/8/20 by hashing the loan id, so assignments stay stable as loans are added."""
    return outcomes(read_loans(spark, data_dir)).withColumn(
        "split", hash_split("loan_id", TRAIN_VAL_TEST, seed)
    )
