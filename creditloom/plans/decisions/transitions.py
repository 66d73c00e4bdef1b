"""Offline RL datasets for policy training: one row per decision, with its observation, action and reward."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit
from pyspark.sql.types import ArrayType

from creditloom.functions.actions import SMOOTHING, approval_propensity, sample_action
from creditloom.functions.draws import SEED
from creditloom.functions.loan_fields import require_features
from creditloom.functions.rewards import (
    realised_reward,
    money_gain,
    rate_reward,
    unit_reward,
)
from creditloom.models.linear import SingleClassError, fit_logistic
from creditloom.operators.encoding import Encoder
from creditloom.operators.splits import TRAIN_TEST, stratified_split
from creditloom.plans.book import join_decisions_to_loans
from creditloom.plans.features.cleaning import (
    MODEL_COLUMNS,
    clean_loans,
    fit_encoder,
    build_model_table,
    split_features_by_type,
)
from creditloom.plans.features.splits import filter_splits, select_train_and_val
from creditloom.plans.features.vectors import FeatureTable, saved_features
from creditloom.sources import files
from creditloom.sources.tables import read_loans
from creditloom.sources.versions import publish
from creditloom.sources.workspace import materialize

log = logging.getLogger(__name__)

PRICE_FEATURES = ("loan_amnt", "int_rate")
REWARD_SCALINGS = ("standardised", "money", "per_unit")


@dataclass(frozen=True)
class Transitions:
    """Rows of ``decision_id``, ``loan_id``, ``target``, ``observation``, ``p_approve``, ``action``, ``reward`` and
    ``terminal``, with the encoder that produced the observations. Observations are sparse vectors, but external
    datasets may use dense arrays and may omit ``target``.
    """

    rows: DataFrame
    encoder: Encoder
    scaling: str = "standardised"

    @classmethod
    def rewarded(cls, decisions: DataFrame, encoder: Encoder) -> Transitions:
        """Build transitions from decisions, with rewards in standardised units. Every transition is terminal."""
        df = decisions.select(
            "decision_id", "loan_id", "target", "observation", "p_approve", "action"
        )
        reward = realised_reward(col("action"), cls(df, encoder).gain())
        return cls(df.withColumns({"reward": reward, "terminal": lit(True)}), encoder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Transitions:
        return cls(
            spark.read.parquet(f"{folder}/transitions"), Encoder.load(spark, folder)
        )

    def save(self, folder: str) -> Transitions:
        """Write the rows, feature names and encoder to ``folder`` and return a copy backed by the saved data."""
        spark = self.rows.sparkSession
        self.encoder.save(spark, folder)
        files.write_json(spark, f"{folder}/feature_names.json", self.encoder.names)
        return replace(self, rows=materialize(self.rows, f"{folder}/transitions"))

    @property
    def has_outcomes(self) -> bool:
        return "target" in self.rows.columns

    def gain(self, scaling: str | None = None) -> Column:
        """Return the reward for approving a loan, by default in the same scaling as ``reward``.

        'standardised' is the standardised rate if repaid, otherwise the negated standardised amount; it is not monetary.
        'money' is the monetary gain divided by the mean loan amount, and 'per_unit' is the monetary gain per unit lent.
        """
        scaling = scaling or self.scaling
        target = col("target")
        amount_index, rate_index = price_feature_indices(self.encoder)
        if scaling == "standardised":
            return rate_reward(
                target, self._number(amount_index), self._number(rate_index)
            )
        if scaling == "money":
            return self.money_gain() / (self.encoder.inputs[amount_index].mean or 1.0)
        if scaling == "per_unit":
            return money_gain(target, lit(1.0), self._unscaled(rate_index))
        raise ValueError(
            f"Unknown reward scaling {scaling!r}; choose from {', '.join(REWARD_SCALINGS)}"
        )

    def money_gain(self) -> Column:
        return money_gain(
            col("target"), *map(self._unscaled, price_feature_indices(self.encoder))
        )

    def rescaled(self, scaling: str) -> Transitions:
        """Return the same transitions with rewards in the given scaling."""
        if scaling == self.scaling:
            return self
        require_features(self.rows, ["target"], "rescale rewards")
        reward = realised_reward(col("action"), self.gain(scaling))
        return Transitions(
            self.rows.withColumn("reward", reward), self.encoder, scaling
        )

    def _number(self, index: int) -> Column:
        if isinstance(self.rows.schema["observation"].dataType, ArrayType):
            return col("observation")[index]
        return col("observation.values")[list(self.encoder.fields).index(index)]

    def _unscaled(self, index: int) -> Column:
        feature = self.encoder.inputs[index]
        return self._number(index) * feature.scale + feature.mean


def price_feature_indices(encoder: Encoder) -> list[int]:
    """Return the observation indices of the loan amount and interest rate; raise ValueError if either is missing."""
    if missing := [name for name in PRICE_FEATURES if name not in encoder.names]:
        raise ValueError(
            f"Cannot compute rewards: the features lack {', '.join(missing)}"
        )
    return [encoder.names.index(name) for name in PRICE_FEATURES]


def logged_transitions(decision_log: DataFrame, loans: DataFrame) -> Transitions:
    """Build transitions from the logged decisions on labelled loans."""
    model_table = build_model_table(loans)
    encoder = fit_encoder(model_table)
    decisions = join_decisions_to_loans(
        decision_log, encoder.with_places(model_table), "p_approve"
    )
    return Transitions.rewarded(
        decisions.withColumn("observation", encoder.sparse_vector(decisions)), encoder
    )


def _simulate(
    examples: DataFrame, encoder: Encoder, seed: int, smoothing: float
) -> Transitions:
    """Simulate one decision per loan, approving with the smoothed repayment probability predicted from ``features``."""
    price_feature_indices(encoder)
    train_df = filter_splits(
        stratified_split(examples, "loan_id", "target", TRAIN_TEST, seed, "behaviour"),
        "train",
    )
    try:
        p_default = fit_logistic(train_df, "target", encoder.width).probability()
    except SingleClassError as error:
        log.warning("%s; using the mean target instead", error)
        p_default = lit(examples.agg(avg("target")).first()[0]).cast("double")
    decisions = (
        examples.withColumns(
            {"decision_id": col("loan_id"), "observation": col("features")}
        )
        .withColumn("p_approve", approval_propensity(p_default, smoothing))
        .withColumn("action", sample_action(col("p_approve"), "loan_id", seed=seed))
    )
    return Transitions.rewarded(decisions, encoder)


def simulated_transitions(
    table: FeatureTable, seed: int = SEED, smoothing: float = SMOOTHING
) -> Transitions:
    """Simulate decisions on the train and validation splits of a saved feature table, holding out the test split."""
    return _simulate(select_train_and_val(table.rows), table.encoder, seed, smoothing)


def decision_dataset(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None,
    seed: int = SEED,
    smoothing: float = SMOOTHING,
) -> Transitions:
    """Simulate decisions on the saved train and validation splits, or on all labelled loans if none are saved."""
    if feature_table := saved_features(spark, data_dir, features_dir):
        return simulated_transitions(feature_table, seed, smoothing)
    model_table = build_model_table(read_loans(spark, data_dir))
    encoder = fit_encoder(model_table)
    indexed_df = encoder.with_places(model_table)
    return _simulate(
        indexed_df.withColumn("features", encoder.sparse_vector(indexed_df)),
        encoder,
        seed,
        smoothing,
    )


def build_decision_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    seed: int = SEED,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Build and save an offline decision dataset for a loan book that contains only approved loans.

    A logistic behaviour model gives each loan an approval propensity, an action is sampled from it, and the reward is
    computed from the outcome. ``smoothing`` is the fraction of decisions made uniformly at random. Rewards are in the
    observation's standardised units, not monetary units.
    """
    with publish(spark, output_dir) as folder:
        dataset = decision_dataset(spark, data_dir, features_dir, seed, smoothing).save(
            folder
        )
    return dataset.rows.withColumn(
        "observation", dataset.encoder.expanded(col("observation"))
    ).drop("decision_id")


def build_approve_all_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert paid and charged-off loans to single-step transitions, all approved, with unscaled state and reward.

    The reward is monetary. If the amount or rate column is missing, it is 1 for a repaid loan and 0 for a default.
    """
    cleaned_df = clean_loans(read_loans(spark, data_dir))
    numeric_cols, categorical_cols = split_features_by_type(cleaned_df, MODEL_COLUMNS)
    target = col("target")
    has_price_features = set(PRICE_FEATURES) <= set(numeric_cols)
    reward = (
        money_gain(target, *map(col, PRICE_FEATURES))
        if has_price_features
        else unit_reward(target).cast("double")
    )
    log.info(
        "%d transitions with states of width %d",
        cleaned_df.count(),
        len(numeric_cols) + len(categorical_cols),
    )
    return cleaned_df.select(
        "loan_id",
        "target",
        array(*numeric_cols).cast("array<double>").alias("state_numbers"),
        array(*categorical_cols).cast("array<string>").alias("state_categories"),
        lit(1).alias("action"),
        reward.alias("reward"),
    )
