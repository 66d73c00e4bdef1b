"""Permutation feature importance for saved classifiers."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from creditloom.functions.draws import SEED, random_bits, random_bucket
from creditloom.functions.loan_fields import parse_numeric_feature
from creditloom.models.network import Network, iter_network_batches
from creditloom.operators.roc import roc_auc
from creditloom.plans.book import outcomes
from creditloom.plans.scoring.saved_networks import (
    classify,
    resolve_input_columns,
    read_saved_models,
)
from creditloom.session import get_shuffle_partitions
from creditloom.sources.tables import create_local_table, read_loans
from creditloom.sources.workspace import stage_with_metrics

RING_LOANS = 1000
IMPORTANCES = "network_id bigint, feature string, n bigint, base_auc double, shuffled_auc double, auc_drop double"


def permutation_feature_importance(
    spark: SparkSession, data_dir: str, models_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Compute each saved classifier's drop in exact ROC-AUC when one input column is permuted across loans.

    Raw values are permuted, including nulls, so every feature derived from the column is affected. Nothing is refitted.
    """
    batches = iter_network_batches(
        read_saved_models(spark, data_dir, models_dir), "classifier"
    )
    loans = read_loans(spark, data_dir)
    return create_local_table(
        spark,
        [
            row
            for batch in batches
            for row in _compute_permutation_importances(loans, batch, seed)
        ],
        IMPORTANCES,
    )


def _compute_permutation_importances(
    loans: DataFrame, classifiers: Sequence[Network], seed: int
) -> Iterator[dict]:
    columns = sorted(resolve_input_columns(loans, classifiers))
    labelled_loans = outcomes(loans, *columns).withColumns(
        _parse_numeric_columns(loans, classifiers)
    )
    labelled_loans, counts = stage_with_metrics(labelled_loans, n=count("*"))
    offsets = {name: 1 + loans.columns.index(name) for name in columns}
    permuted_df = shuffled_copies(labelled_loans, counts["n"], offsets, seed)
    scored_df = classify(permuted_df, classifiers, "target", "feature", "moved")
    aucs = roc_auc(
        scored_df,
        ["network_id", "feature"],
        counts["n"],
        moved=col("moved").cast("int"),
    )
    aucs = {
        (row.network_id, row.feature): row.auc
        for row in aucs.collect()
        if row.feature is None or row.moved
    }
    for network in classifiers:
        base_auc = aucs.get((network.network_id, None))
        for feature in network.encoder.source_columns(loans):
            shuffled_auc = aucs.get((network.network_id, feature), base_auc)
            metrics = {
                "base_auc": base_auc,
                "shuffled_auc": shuffled_auc,
                "auc_drop": None if base_auc is None else base_auc - shuffled_auc,
            }
            yield {
                "network_id": network.network_id,
                "feature": feature,
                **counts,
                **metrics,
            }


def _parse_numeric_columns(
    loans: DataFrame, classifiers: Sequence[Network]
) -> dict[str, Column]:
    """Return parsing expressions for the input columns that no classifier treats as categorical.

    Applying these before permutation parses each value once per loan rather than once per copy.
    """
    inputs = (spec for network in classifiers for spec in network.encoder.inputs)
    excluded_cols = {
        "loan_id",
        "target",
        *(spec.source for spec in inputs if spec.category is not None),
    }
    return {
        name: parse_numeric_feature(loans, name)
        for name in resolve_input_columns(loans, classifiers)
        if name not in excluded_cols
    }


def shuffled_copies(
    loans: DataFrame, rows: int, steps: dict[str, int], seed: int = SEED
) -> DataFrame:
    """Return a baseline copy of the loans plus one copy per ``feature`` with that column permuted.

    All columns share a single Spark shuffle: loans are hashed by ID into buckets of about a thousand and randomly
    ordered within each bucket. Each column is then rotated within the bucket by its offset in ``steps``. The
    ``moved`` column flags rows whose value changed.
    """
    permuted_names = {name: f"_donor{i}" for i, name in enumerate(steps)}

    def rotate_column(name: str) -> Column:
        values, size = col("ring")[name], F.size("ring")
        return F.slice(concat(values, values), steps[name] % size + 1, size)

    bucket_id = random_bucket(
        max(math.ceil(rows / RING_LOANS), 1), "ring", "loan_id", seed=seed
    )
    loan_struct = struct(
        random_bits("ring order", "loan_id", seed=seed), "target", *steps
    )
    # Each loan explodes into many rows, so set the partition count explicitly to stop AQE from coalescing on input size.
    buckets = (
        loans.withColumn("_ring", bucket_id)
        .repartition(get_shuffle_partitions(loans.sparkSession), "_ring")
        .groupBy("_ring")
    )
    buckets = buckets.agg(sort_array(collect_list(loan_struct)).alias("ring"))
    original_arrays = (col("ring")[name].alias(name) for name in ["target", *steps])
    permuted_arrays = (
        rotate_column(name).alias(permuted_names[name]) for name in steps
    )
    paired_df = buckets.select(inline(arrays_zip(*original_arrays, *permuted_arrays)))
    features = array(*(lit(name).cast("string") for name in [None, *steps]))
    exploded_df = paired_df.select("*", posexplode(features).alias("_copy", "feature"))
    is_permuted = {name: col("_copy") == i for i, name in enumerate(steps, 1)}
    changed_flags = (
        when(is_permuted[name], ~col(permuted_names[name]).eqNullSafe(col(name)))
        for name in steps
    )
    feature_cols = (
        when(is_permuted[name], col(permuted_names[name]))
        .otherwise(col(name))
        .alias(name)
        for name in steps
    )
    return exploded_df.select(
        "feature",
        coalesce(*changed_flags, lit(False)).alias("moved"),
        "target",
        *feature_cols,
    )
