"""Streaming jobs for loan applications, decisions and servicing updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    struct,
    unix_seconds,
    when,
)

from creditloom.functions.actions import APPROVAL_THRESHOLD, threshold_action
from creditloom.functions.labels import default_label
from creditloom.functions.loan_fields import category
from creditloom.models.network import load_latest_network
from creditloom.plans.book import has_valid_action
from creditloom.plans.scoring.saved_networks import (
    resolve_input_columns,
    read_saved_models,
)
from creditloom.sources.workspace import generate_unique_path
from creditloom.streaming.runner import (
    build_append_writer,
    deduplicate_stream,
    upsert_streaming_aggregation,
    read_stream,
    run,
)

SECONDS_PER_DAY = 86_400


def stream_score_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    models_dir: str | None = None,
    threshold: float = APPROVAL_THRESHOLD,
) -> DataFrame:
    """Score incoming loans with the latest saved classifier and append one approve or deny decision per loan."""
    output_dir = output_dir or generate_unique_path(spark, "decisions")
    network = load_latest_network(
        read_saved_models(spark, data_dir, models_dir), "classifier"
    )
    loans_df = read_stream(spark, data_dir, "loans")
    deduplicated_df = deduplicate_stream(
        loans_df.select("loan_id", *resolve_input_columns(loans_df, [network])),
        "loan_id",
    )
    decisions_df = deduplicated_df.select(
        "loan_id",
        lit(network.network_id).cast("bigint").alias("network_id"),
        network.default_probability(deduplicated_df).alias("p_default"),
    ).withColumn("action", threshold_action(col("p_default"), threshold))
    run(
        spark,
        output_dir,
        every,
        decisions=build_append_writer(decisions_df, f"{output_dir}/decisions"),
    )
    return spark.read.schema(decisions_df.schema).parquet(f"{output_dir}/decisions")


def stream_loan_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each loan's current status and default label from late, out-of-order servicing updates.

    The latest update by ``changed_at``, then ``update_id``, is used, so reopening a loan clears its label. Updates
    with a null ``loan_id`` or ``changed_at`` are appended to ``quarantine``.
    """
    updates_df = read_stream(spark, data_dir, "loan_updates")
    has_required_fields = col("loan_id").isNotNull() & col("changed_at").isNotNull()
    statuses_df = updates_df.select(
        "update_id", "loan_id", "changed_at", "loan_status"
    ).dropna()
    outcomes_df = (
        deduplicate_stream(statuses_df, "update_id")
        .groupBy("loan_id")
        .agg(
            F.max(struct("changed_at", "update_id", "loan_status")).alias("last"),
            count("*").alias("n_updates"),
        )
        .withColumn("target", default_label("last.loan_status"))
        .select("loan_id", "last.loan_status", "last.changed_at", "target", "n_updates")
    )
    quarantine_df = deduplicate_stream(
        updates_df.where(~has_required_fields), "update_id"
    )
    return upsert_streaming_aggregation(
        outcomes_df, ["loan_id"], "outcomes", output_dir, every, quarantine_df
    )


def stream_daily_approvals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the decision count, approval rate and mean logged propensity per desk and UTC day.

    A late-arriving decision updates the stored row for its event date.
    """
    decisions_df = read_stream(spark, data_dir, "decision_log").where(
        has_valid_action() & col("decided_at").isNotNull()
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds("decided_at") / SECONDS_PER_DAY).cast("int")
    )
    dated_decisions_df = decisions_df.select(
        "decision_id",
        utc_day.alias("decision_date"),
        category("desk").alias("desk"),
        "action",
        "p_approve",
    )
    daily_approvals_df = (
        deduplicate_stream(dated_decisions_df, "decision_id")
        .groupBy("decision_date", "desk")
        .agg(
            count("*").alias("n"),
            avg("action").alias("approval_rate"),
            avg(when(col("p_approve").between(0, 1), col("p_approve"))).alias(
                "mean_propensity"
            ),
        )
    )
    return upsert_streaming_aggregation(
        daily_approvals_df,
        ["decision_date", "desk"],
        "daily_approvals",
        output_dir,
        every,
    )
