"""Tests for incremental ingestion, idempotency and crash recovery."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from creditloom import jobs
from creditloom.plans.ingestion import sql
from creditloom.plans.ingestion.csv_extracts import LoanStore
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import read_loans
from tests import odd_book
from tests.tables import (
    DataFolder,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    day,
    records,
    crash_at_upsert,
)


def test_records_are_typed_and_invalid_lines_quarantined(spark, odd_dir, output):
    loans = index_by_key(jobs.ingest_loan_csv(spark, odd_dir, output), "loan_id")
    assert set(loans) == {1, 2, 12, 20, 21}
    assert (loans[1]["loan_status"], loans[1]["dti"], loans[1]["line_no"]) == (
        "Default",
        2.5,
        17,
    )
    assert (loans[2]["file_id"], loans[2]["loan_status"], loans[2]["loan_amnt"]) == (
        3,
        "Late",
        None,
    )
    assert (loans[12]["loan_status"], loans[12]["purpose"]) == (
        " padded ",
        'long, "text" ' * 3000,
    )
    assert (loans[20]["grade"], loans[21]["grade"], loans[21]["dti"]) == (
        '"',
        None,
        9.0,
    )

    store = LoanStore(spark, output)
    assert Counter(row["reason"] for row in records(store.quarantine())) == {
        "no header": 2,
        "unclosed or misplaced quote": 3,
        "wrong number of fields": 3,
        "bad id": 4,
        "bad number in loan_amnt": 2,
        "bad number in dti": 1,
    }
    assert (
        index_by_key(store.file_counts.read(), "file_id")[1].items()
        >= {"n_accepted": 4, "n_rejected": 12}.items()
    )


def test_ingestion_handles_out_of_order_files_reruns_and_crashes(spark, data, output):
    lines = odd_book.generate_csv_lines()
    data.add("loan_csv_lines", [line for line in lines if line[0] in (3, 4)])
    jobs.ingest_loan_csv(spark, data.path, output)
    data.add("loan_csv_lines", lines)
    with crash_at_upsert("file_counts"), pytest.raises(SimulatedCrash):
        jobs.ingest_loan_csv(spark, data.path, output)
    for _ in range(2):
        assert_matches_sql(
            jobs.ingest_loan_csv(spark, data.path, output),
            sql.INGEST_LOAN_CSV,
            data.path,
        )
    store = LoanStore(spark, output)
    assert (store.quarantine().count(), store.file_counts.upserts) == (15, 2)


def test_incremental_load_of_out_of_order_lines_matches_full_load(
    spark, data, odd_dir, tmp_path, output
):
    lines = odd_book.generate_csv_lines()
    early_lines, late_lines = (
        [line for line in lines if line[1] > 1 and line[1] % 2 == parity]
        for parity in (0, 1)
    )
    for batch in (
        early_lines,
        [line for line in lines if line[1] == 1],
        late_lines + early_lines[:3],
    ):
        loaded_df = jobs.ingest_loan_csv(
            spark, data.add("loan_csv_lines", batch), output
        )
        assert_matches_sql(loaded_df, sql.INGEST_LOAN_CSV, data.path)
    jobs.ingest_loan_csv(spark, odd_dir, f"{tmp_path}/at_once")
    incremental_store = LoanStore(spark, output)
    full_load_store = LoanStore(spark, f"{tmp_path}/at_once")
    assert_same_rows(
        records(incremental_store.quarantine()), records(full_load_store.quarantine())
    )
    assert_same_rows(
        records(incremental_store.file_counts.read()),
        records(full_load_store.file_counts.read()),
    )


def test_incremental_merge_handles_duplicate_updates_and_late_arriving_loans(
    spark, data, output
):
    loans = odd_book.loans(Random(1))
    updates = odd_book.updates(Random(2))
    for new_loans, new_updates in (
        (loans[:300], updates[400:]),
        (loans[300:], updates[:500]),
        ([], []),
    ):
        data.add("loans", new_loans)
        data.add("loan_updates", new_updates)
        assert_matches_sql(
            jobs.merge_status_updates(spark, data.path, output),
            sql.MERGE_STATUS_UPDATES,
            data.path,
        )

    loans_table, updates_table = (
        KeyedTable.open(spark, f"{output}/{name}") for name in ("loans", "updates")
    )
    quarantined = index_by_key(
        updates_table.read().where("verdict = 'quarantined'"), "update_id"
    )
    assert set(quarantined) == {
        row[0] for row in updates if None in row[1:3] or row[1] > len(loans)
    }
    assert jobs.select_and_clean(spark, output).count() > 0

    pruned_dir = f"{output}-pruned"
    for live_dir in loans_table.live_folders() + updates_table.live_folders():
        shutil.copytree(live_dir, Path(pruned_dir, Path(live_dir).relative_to(output)))
    assert_matches_sql(
        jobs.merge_status_updates(spark, data.path, pruned_dir),
        sql.MERGE_STATUS_UPDATES,
        data.path,
    )
    assert KeyedTable.open(spark, f"{pruned_dir}/loans").upserts == 4


def test_failed_merge_preserves_previous_snapshot_and_retry_is_idempotent(
    spark, data, output
):
    updates = odd_book.updates(Random(2))
    data.add("loans", odd_book.loans(Random(1)))
    jobs.merge_status_updates(spark, data.add("loan_updates", updates[:300]), output)
    previous_counts = dict(
        read_loans(spark, output).select("loan_id", "n_updates").collect()
    )
    data.add("loan_updates", updates)
    with crash_at_upsert("loans"), pytest.raises(SimulatedCrash):
        jobs.merge_status_updates(spark, data.path, output)
    assert (
        dict(read_loans(spark, output).select("loan_id", "n_updates").collect())
        == previous_counts
    )
    with crash_at_upsert("updates"), pytest.raises(SimulatedCrash):
        jobs.merge_status_updates(spark, data.path, output)
    assert_matches_sql(
        jobs.merge_status_updates(spark, data.path, output),
        sql.MERGE_STATUS_UPDATES,
        data.path,
    )


def test_small_merge_prunes_reads_and_writes_only_changed_rows(
    spark, data, tmp_path, output, ranged_reads
):
    data.add(
        "loans",
        [{"loan_id": loan_id, "loan_status": "Current"} for loan_id in range(1000)],
    )
    data.add(
        "loan_updates",
        [(loan_id, loan_id, day(1), day(1), "Late", None) for loan_id in range(1000)],
    )
    jobs.merge_status_updates(spark, data.path, output)
    incremental_data = DataFolder(tmp_path / "change")
    incremental_data.add("loans", [])
    incremental_data.add("loan_updates", [(1000, 555, day(2), day(2), "Default", None)])
    merged = index_by_key(
        jobs.merge_status_updates(spark, incremental_data.path, output), "loan_id"
    )
    assert (len(merged), merged[555]["n_updates"], merged[555]["target"]) == (
        1000,
        2,
        1,
    )
    assert len(ranged_reads) == 2 and all(
        spark.read.parquet(path).count() <= 100 for path in ranged_reads
    )
    for name in ("loans", "updates"):
        assert (
            spark.read.parquet(
                KeyedTable.open(spark, f"{output}/{name}").live_folders()[-1]
            ).count()
            == 1
        )


def test_row_cap_limits_extract_to_first_rows(spark, odd_dir):
    extract_df = jobs.first_rows_extract(spark, odd_dir, row_cap=5)
    assert dict(extract_df.select("position", "loan_id").collect()) == {
        position: position for position in range(1, 6)
    }
