"""Batch scoring with the networks in a ``saved_models`` table.

``models_dir`` is the output directory of a training job. If omitted, the table is read from ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
)

from creditloom.functions.actions import (
    APPROVAL_THRESHOLD,
    greedy_action,
    threshold_action,
)
from creditloom.functions.loan_fields import parse_numeric_feature
from creditloom.functions.numbers import sigmoid
from creditloom.functions.rewards import money_gain
from creditloom.models.network import (
    Network,
    forward,
    iter_network_batches,
    load_latest_network,
)
from creditloom.operators.roc import roc_auc
from creditloom.operators.rows import deduplicate
from creditloom.operators.thresholds import STEPS, at_best, f1_sweep
from creditloom.plans.book import outcomes
from creditloom.plans.features.splits import filter_splits, read_splits
from creditloom.plans.features.vectors import FeatureTable
from creditloom.sources import files
from creditloom.sources.tables import create_local_table, read_loans, read_table
from creditloom.sources.versions import get_current_version, publish
from creditloom.sources.workspace import run_concurrently, stage_with_metrics

EVALUATION_SCHEMA = """
    network_id bigint, hidden_dims array<int>, n bigint, test_auc double, test_f1 double, best_threshold double
"""


def _resolve_models_folder(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> str:
    return get_current_version(spark, models_dir) or models_dir or data_dir


def read_saved_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    return read_table(
        spark, _resolve_models_folder(spark, data_dir, models_dir), "saved_models"
    )


def resolve_input_columns(loans: DataFrame, networks: Sequence[Network]) -> list[str]:
    """Return the distinct input columns of the networks, raising an error if any is missing from ``loans``."""
    return list(
        dict.fromkeys(
            name
            for network in networks
            for name in network.encoder.source_columns(loans)
        )
    )


def _deduplicate_inputs(loans: DataFrame, networks: Sequence[Network]) -> DataFrame:
    return deduplicate(
        loans.select("loan_id", *resolve_input_columns(loans, networks)), "loan_id"
    )


def apply_networks(
    loans: DataFrame, networks: Sequence[Network], *passthrough_cols: str
) -> DataFrame:
    """Run all networks in one pass.

    Returns one row per loan and network, with ``network_id``, ``outputs`` and the passthrough columns.
    """
    output_structs = (
        struct(
            lit(network.network_id).cast("bigint").alias("network_id"),
            network.outputs(loans).alias("outputs"),
        )
        for network in networks
    )
    return loans.select(inline(array(*output_structs)), *passthrough_cols)


def classify(
    loans: DataFrame, classifiers: Sequence[Network], *passthrough_cols: str
) -> DataFrame:
    scored_df = apply_networks(loans, classifiers, *passthrough_cols)
    return scored_df.select(
        "network_id", *passthrough_cols, sigmoid(col("outputs")[0]).alias("p_default")
    )


def _read_saved_hyperparameters(spark: SparkSession, models_folder: str) -> dict:
    """Read the best grid-search hyperparameters, if present. They cannot be recovered from a saved network's layers."""
    path = f"{models_folder}/grid_best_metrics.json"
    return (
        files.read_json(spark, path)["best_config"] if files.exists(spark, path) else {}
    )


def classify_test_split(
    feature_table: FeatureTable, classifiers: Sequence[Network]
) -> DataFrame:
    """Score the stored test split without reading raw loans. The classifiers must share the table's encoder."""
    logits = posexplode(
        forward("features", *(network.layers for network in classifiers))
    ).alias("at", "logit")
    network_id = lit([network.network_id for network in classifiers]).cast(
        "array<bigint>"
    )[col("at")]
    scored_df = filter_splits(feature_table.rows, "test").select("target", logits)
    return scored_df.select(
        network_id.alias("network_id"),
        "target",
        sigmoid(col("logit")).alias("p_default"),
    )


def write_classifier_metrics(
    scored_df: DataFrame, classifiers: Sequence[Network], hyperparams: dict, folder: str
) -> list[dict]:
    """Write and return each classifier's final metrics. All classifiers must have scored the same loans."""
    spark = scored_df.sparkSession
    scored_df, counts = stage_with_metrics(scored_df, rows=count("*"))
    n_loans = counts["rows"] // len(classifiers)
    aucs = roc_auc(scored_df, ["network_id"], n_loans).select("network_id", "auc")
    best_thresholds = (
        f1_sweep(scored_df, ["network_id"])
        .groupBy("network_id")
        .agg(at_best(struct("f1", "percent")))
    )
    aucs, best_thresholds = map(
        dict, run_concurrently(spark, aucs.collect, best_thresholds.collect)
    )

    results = []
    for network in classifiers:
        f1, percent = best_thresholds.get(network.network_id, (0.0, 1))
        metrics = {
            "test_auc": aucs.get(network.network_id),
            "test_f1": f1,
            "best_threshold": percent / STEPS,
        }
        architecture = {"hidden_dims": network.hidden_dims}
        path = f"{folder}/experiments/{network.network_id}/final_best_metrics.json"
        files.write_json(spark, path, metrics | {"config": hyperparams | architecture})
        results.append(
            {"network_id": network.network_id, "n": n_loans, **architecture, **metrics}
        )
    return results


def evaluate_classifiers(
    spark: SparkSession,
    data_dir: str,
    models_folder: str,
    features_folder: str | None,
    folder: str,
) -> list[dict]:
    """Evaluate all saved classifiers, reading raw loans only for batches that cannot use the stored features."""
    feature_table = FeatureTable.load(spark, features_folder)
    splits = read_splits(spark, features_folder)

    def score_batch(classifiers: Sequence[Network]) -> DataFrame:
        if feature_table and all(
            network.encoder == feature_table.encoder for network in classifiers
        ):
            return classify_test_split(feature_table, classifiers)
        loans = read_loans(spark, data_dir)
        labelled_loans = outcomes(
            loans,
            *resolve_input_columns(loans, classifiers),
            for_join=splits is not None,
        )
        if splits is not None:
            labelled_loans = labelled_loans.join(
                filter_splits(splits, "test"), "loan_id", "left_semi"
            )
        return classify(labelled_loans, classifiers, "target")

    batches = iter_network_batches(
        read_table(spark, models_folder, "saved_models"), "classifier"
    )
    hyperparams = _read_saved_hyperparameters(spark, models_folder)
    return [
        result
        for batch in batches
        for result in write_classifier_metrics(
            score_batch(batch), batch, hyperparams, folder
        )
    ]


def _write_network_results(batch_dfs: Iterable[DataFrame], path: str) -> DataFrame:
    """Append each network batch's results to ``path``, which must be new, and return the combined results."""
    for batch_df in batch_dfs:
        batch_df.write.parquet(path, mode="append", partitionBy="network_id")
    return (
        batch_df.sparkSession.read.schema(batch_df.schema)
        .parquet(path)
        .select(*batch_df.columns)
    )


def compare_networks(
    loans: DataFrame,
    classifier: Network,
    policy: Network,
    threshold: float,
    subset_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate labelled loans with a known amount and interest rate by classifier action and policy action.

    If ``subset_df`` is given, only loans whose ``loan_id`` appears in it are included.
    """
    labelled_loans = outcomes(
        loans,
        *dict.fromkeys(
            [
                "loan_amnt",
                "int_rate",
                *resolve_input_columns(loans, [classifier, policy]),
            ]
        ),
    )
    if subset_df is not None:
        labelled_loans = labelled_loans.join(subset_df, "loan_id", "left_semi")
    gain = money_gain(
        col("target"),
        parse_numeric_feature(labelled_loans, "loan_amnt"),
        parse_numeric_feature(labelled_loans, "int_rate"),
    )
    priced_loans = labelled_loans.where(
        parse_numeric_feature(labelled_loans, "loan_amnt").isNotNull()
        & parse_numeric_feature(labelled_loans, "int_rate").isNotNull()
    )
    scored_df = priced_loans.withColumns(
        {
            "p_default": classifier.default_probability(priced_loans),
            "values": policy.outputs(priced_loans),
            "gain": gain,
        }
    )
    return scored_df.groupBy(
        threshold_action(col("p_default"), threshold).alias("model_action"),
        greedy_action(col("values")[0], col("values")[1]).alias("policy_action"),
    ).agg(
        count("*").alias("n"),
        avg("p_default").alias("mean_score"),
        avg("target").alias("default_rate"),
        avg("gain").alias("mean_gain"),
    )


def apply_saved_preprocessing(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Encode every loan as a feature vector using the latest classifier's saved medians, scaler and categories.

    ``n_filled`` counts the imputed numeric values; an increase is an early sign of a broken upstream feed.
    """
    network = load_latest_network(
        read_saved_models(spark, data_dir, models_dir), "classifier"
    )
    loans = _deduplicate_inputs(read_loans(spark, data_dir), [network])
    encoder = network.encoder
    features = encoder.vector(loans)
    imputed_count = encoder.filled_count(loans)
    return loans.select(
        "loan_id", features.alias("features"), imputed_count.alias("n_filled")
    )


def score_saved_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score all loans with every saved classifier and write the probabilities, partitioned by ``network_id``."""
    batches = iter_network_batches(
        read_saved_models(spark, data_dir, models_dir), "classifier"
    )
    loans = read_loans(spark, data_dir)
    scored_dfs = (
        classify(_deduplicate_inputs(loans, batch), batch, "loan_id")
        for batch in batches
    )
    with publish(spark, output_dir) as folder:
        return _write_network_results(scored_dfs, f"{folder}/scores")


def decide_with_saved_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write each saved policy's approve or deny decision for every loan, taking the action with the higher Q-value."""
    batches = iter_network_batches(
        read_saved_models(spark, data_dir, models_dir), "policy"
    )
    loans = read_loans(spark, data_dir)
    q_deny = col("outputs")[0]
    q_approve = col("outputs")[1]
    decision_cols = {
        "q_deny": q_deny,
        "q_approve": q_approve,
        "action": greedy_action(q_deny, q_approve),
    }
    scored_dfs = (
        apply_networks(_deduplicate_inputs(loans, batch), batch, "loan_id")
        for batch in batches
    )
    with publish(spark, output_dir) as folder:
        return _write_network_results(
            (df.withColumns(decision_cols).drop("outputs") for df in scored_dfs),
            f"{folder}/decisions",
        )


def evaluate_saved_classifiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Record each saved classifier's exact ROC-AUC, best F1 over 99 thresholds, and the corresponding threshold.

    Uses the test split saved under ``features_dir`` if it exists, otherwise all labelled loans. Classifiers trained
    on those stored features do not need the raw loans table.
    """
    models_folder = _resolve_models_folder(spark, data_dir, models_dir)
    features_folder = get_current_version(spark, features_dir)
    with publish(spark, output_dir) as folder:
        results = evaluate_classifiers(
            spark, data_dir, models_folder, features_folder, folder
        )
    return create_local_table(spark, results, EVALUATION_SCHEMA)


def compare_saved_networks(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    threshold: float = APPROVAL_THRESHOLD,
    policy_dir: str | None = None,
) -> DataFrame:
    """Compare the latest classifier's threshold rule with the latest policy on labelled loans with an amount and rate.

    Returns one row per pair of actions with the loan count, default risk and mean profit if approved, which shows
    which network performs better where they disagree. Set ``policy_dir`` to the output of a policy training job if
    the policy is not stored with the classifier.
    """
    classifier = load_latest_network(
        read_saved_models(spark, data_dir, models_dir), "classifier"
    )
    policy = load_latest_network(
        read_saved_models(spark, data_dir, policy_dir or models_dir), "policy"
    )
    return compare_networks(read_loans(spark, data_dir), classifier, policy, threshold)
