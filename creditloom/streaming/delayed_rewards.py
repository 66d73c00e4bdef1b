"""Streaming join of decisions with outcomes, which can arrive years earlier or later and can be corrected.

Spark's stream-stream join only supports append mode, but a reward must be updated or retracted when its loan changes.
Both sides are therefore persisted as tables range-partitioned by loan id, and each micro-batch reads only the affected
key ranges and recomputes only the affected rewards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.functions.labels import default_label
from creditloom.functions.rewards import unit_reward
from creditloom.operators.joins import skew_aware_join
from creditloom.operators.rows import latest_per_key
from creditloom.plans.book import has_valid_action
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.workspace import run_concurrently, generate_unique_path
from creditloom.streaming.runner import read_stream, run

DECISIONS_SCHEMA = "decision_id bigint, loan_id bigint, action int"
OUTCOMES_SCHEMA = "loan_id bigint, outcome_at timestamp, update_id bigint, target int"
REWARDS_SCHEMA = f"{DECISIONS_SCHEMA}, target int, outcome_at timestamp, reward int"
RECENCY_COLUMNS = ("outcome_at", "update_id")


class RewardLedger:
    """State tables for decisions, the latest update per loan, and rewards. A null target marks a retracted reward."""

    def __init__(self, spark: SparkSession, path: str):
        self.decisions = KeyedTable(
            spark,
            f"{path}/decisions",
            DECISIONS_SCHEMA,
            ["decision_id"],
            ranged_by="loan_id",
        )
        self.outcomes = KeyedTable(
            spark,
            f"{path}/outcomes",
            OUTCOMES_SCHEMA,
            ["loan_id"],
            RECENCY_COLUMNS,
            ranged_by="loan_id",
        )
        self.rewards = KeyedTable(
            spark, f"{path}/rewards", REWARDS_SCHEMA, ["decision_id"]
        )

    def absorb(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of decisions and loan updates. Retries are idempotent, even after a partial failure."""
        decisions = events.dropna(subset="decision_id").select(
            *self.decisions.schema.names
        )
        updates = events.dropna(subset="update_id").select(*self.outcomes.schema.names)
        batch_size = events.count()
        affected = decisions.unionByName(
            self.decisions.read_matching(
                updates.select("loan_id").distinct(), batch_size
            )
        )
        run_concurrently(
            events.sparkSession,
            lambda: self.decisions.upsert(decisions.distinct(), batch_id),
            lambda: self.outcomes.upsert(
                latest_per_key(updates, ["loan_id"], RECENCY_COLUMNS), batch_id
            ),
        )
        outcomes = self.outcomes.read_matching(
            events.select("loan_id").distinct(), batch_size
        )
        joined_df = skew_aware_join(
            affected.distinct(),
            outcomes,
            "loan_id",
            identity="decision_id",
            key_source=affected,
        )
        self.rewards.upsert(
            joined_df.withColumn("reward", col("action") * unit_reward(col("target"))),
            batch_id,
        )

    def rewarded_decisions(self) -> DataFrame:
        return self.rewards.read().dropna(subset="target")

    def waiting_decisions(self) -> DataFrame:
        return self.decisions.read().join(
            self.rewarded_decisions(), "decision_id", "left_anti"
        )


def stream_delayed_rewards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of rewarded decisions for policy training from the decision stream and the servicing feed.

    A decision is pending until its loan has an outcome. Its reward is then 1 if it approved a repaid loan and 0
    otherwise. A newer update corrects the row, or retracts it if the loan reopens.
    """
    output_dir = output_dir or generate_unique_path(spark, "rewards")
    decision_log = read_stream(spark, data_dir, "decision_log")
    decisions = decision_log.where(has_valid_action()).select(
        "decision_id", "loan_id", "action"
    )
    updates = (
        read_stream(spark, data_dir, "loan_updates")
        .dropna(subset=["changed_at", "loan_status"])
        .select(
            "loan_id",
            col("changed_at").alias("outcome_at"),
            "update_id",
            default_label().alias("target"),
        )
    )
    events = decisions.unionByName(updates, allowMissingColumns=True).dropna(
        subset="loan_id"
    )
    ledger = RewardLedger(spark, output_dir)
    run(
        spark, output_dir, every, rewards=events.writeStream.foreachBatch(ledger.absorb)
    )
    return ledger.rewarded_decisions()
