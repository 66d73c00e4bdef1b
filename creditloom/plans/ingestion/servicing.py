"""Merge the servicing feed into a persisted copy of the loan book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from creditloom.functions.labels import default_label
from creditloom.functions.loan_fields import available_features
from creditloom.functions.numbers import finite
from creditloom.operators.joins import skew_aware_join
from creditloom.operators.rows import deduplicate
from creditloom.plans.features.cleaning import MODEL_COLUMNS
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import read_loans, read_table
from creditloom.sources.workspace import (
    run_concurrently,
    generate_unique_path,
    stage,
    stage_with_metrics,
)

UPDATED_COLUMNS = ("loan_status", "total_pymnt")
UPDATES_SCHEMA = """
    update_id bigint, loan_id bigint, changed_at timestamp, loan_status string, total_pymnt double, verdict string
"""


def merge_updates(loans: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Merge updates into the loan table under ``path`` and return it. Other jobs can use ``path`` as a ``data_dir``.

    The keyed table ``loans`` holds the current state, and ``updates`` holds every update with its status. Only the
    key ranges covering the incoming loan ids are read, and only new or updated loans are written. Each is recomputed
    from its full update history, so duplicates count once and late-arriving updates never overwrite newer values.
    Updates with no change time or no matching loan are 'quarantined'; the latter are applied once the loan arrives.
    """
    spark = loans.sparkSession
    initial_snapshot = _build_initial_snapshot(loans)
    loans_table = KeyedTable(
        spark,
        f"{path}/loans",
        initial_snapshot.schema,
        ["loan_id"],
        ranged_by="loan_id",
    )
    updates_table = KeyedTable(
        spark, f"{path}/updates", UPDATES_SCHEMA, ["update_id"], ranged_by="loan_id"
    )
    updates = updates.withColumn("verdict", lit("new")).select(
        *updates_table.schema.names
    )

    loan_ids, metrics = loans.select("loan_id").union(
        updates.select("loan_id")
    ).distinct(), {"rows": 0}
    if loans_table.upserts or updates_table.upserts:
        loan_ids, metrics = stage_with_metrics(loan_ids, rows=count("*"))
    existing_loans, existing_updates = (
        table.read_matching(loan_ids, metrics["rows"])
        for table in (loans_table, updates_table)
    )
    new_loans, new_updates = run_concurrently(
        spark,
        lambda: stage(initial_snapshot.join(existing_loans, "loan_id", "left_anti")),
        lambda: stage(
            updates.distinct().join(existing_updates, "update_id", "left_anti")
        ),
    )

    history = new_updates.unionByName(existing_updates)
    has_timestamp = col("changed_at").isNotNull()
    pending_loan_ids = (
        history.where(has_timestamp & (col("verdict") != "applied"))
        .select("loan_id")
        .distinct()
    )
    affected_loans = new_loans.unionByName(
        existing_loans.join(pending_loan_ids, "loan_id", "left_semi")
    )
    affected_loan_ids = affected_loans.select("loan_id", lit(True).alias("known"))
    classified_updates = skew_aware_join(
        history, affected_loan_ids, "loan_id", identity="update_id", how="left"
    ).where("known or verdict = 'new'")
    status = when(col("known") & has_timestamp, "applied").otherwise("quarantined")
    classified_updates = stage(
        classified_updates.withColumns(
            {"changed": col("verdict") != status, "verdict": status}
        )
    )

    # Upsert loans first: if the job fails between the two writes, the updates remain pending and are merged on retry.
    loans_table.upsert(
        _apply_updates(
            affected_loans, classified_updates.where(col("verdict") == "applied")
        )
    )
    updates_table.upsert(classified_updates.where("changed"))
    return loans_table.read()


def _build_initial_snapshot(loans: DataFrame) -> DataFrame:
    return deduplicate(loans, "loan_id").withColumns(
        {
            "total_pymnt": finite("total_pymnt"),
            "n_updates": lit(0).cast("bigint"),
            "last_changed_at": lit(None).cast("timestamp"),
            "old_target": default_label(),
        }
    )


def _apply_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the loans with all of their updates applied."""

    def get_latest_non_null(name: str) -> Column:
        return F.max(
            when(col(name).isNotNull(), struct("changed_at", "update_id", name))
        )[name]

    agg_exprs = {"n_updates": count("*"), "last_changed_at": F.max("changed_at")}
    agg_exprs |= {name: get_latest_non_null(name) for name in UPDATED_COLUMNS}
    changes = updates.withColumn("total_pymnt", finite("total_pymnt")).groupBy(
        "loan_id"
    )
    changes = changes.agg(
        *(expr.alias(f"new_{name}") for name, expr in agg_exprs.items())
    )
    merged_columns = {name: coalesce(f"new_{name}", name) for name in agg_exprs}
    return (
        loans.join(changes, "loan_id", "left")
        .withColumns(merged_columns)
        .select(*loans.columns)
    )


def merge_status_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    carried_columns: Sequence[str] = MODEL_COLUMNS,
) -> DataFrame:
    """Merge the servicing feed into the loan book and refresh each loan's default label for retraining.

    Each loan gets its latest non-null status and latest finite payment total, ordered by change time and update id.
    The merge is idempotent and independent of batching, so later runs need only the new loans and updates in
    ``data_dir``. The persisted table also retains ``carried_columns``.
    """
    loans = read_loans(spark, data_dir)
    merged = merge_updates(
        loans.select(
            "loan_id", *UPDATED_COLUMNS, *available_features(loans, carried_columns)
        ),
        read_table(spark, data_dir, "loan_updates"),
        output_dir or generate_unique_path(spark, "book"),
    )
    target = default_label().alias("target")
    return merged.select(
        "loan_id",
        *UPDATED_COLUMNS,
        "n_updates",
        "last_changed_at",
        "old_target",
        target,
    )
