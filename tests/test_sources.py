"""Tests for reading inputs and writing outputs."""

from __future__ import annotations

import shutil
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from creditloom import jobs
from creditloom.sources import files, keyed_table
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import create_local_table, read_table
from creditloom.sources.versions import PUBLISHED_MARKER, get_current_version, publish
from creditloom.sources.workspace import get_shared_folder, stage
from tests.tables import index_by_key, records


def test_interrupted_publish_keeps_previous_version_current(spark, output):
    assert get_current_version(spark, output) is None
    with publish(spark, output) as first_version:
        spark.range(1).write.parquet(first_version)
    with pytest.raises(KeyboardInterrupt), publish(spark, output) as aborted_version:
        spark.range(2).write.parquet(aborted_version)
        raise KeyboardInterrupt
    assert get_current_version(spark, output) == first_version
    with publish(spark, output) as second_version:
        spark.range(3).write.parquet(second_version)
    assert spark.read.parquet(get_current_version(spark, output)).count() == 3


@pytest.mark.parametrize("order", [(), ("stamp",)])
def test_keyed_table_upserts_match_reference_across_compactions(
    spark, output, monkeypatch, order
):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    schema = "key int, stamp int, batch int"
    rng = Random(1)
    expected = {}
    for batch_id in range(7):
        changes = [
            {"key": key, "stamp": rng.randrange(3), "batch": batch_id}
            for key in rng.sample(range(12), 5)
        ]
        table = KeyedTable(spark, output, schema, ["key"], order)
        table.upsert(create_local_table(spark, changes, schema), batch_id)
        table.upsert(create_local_table(spark, [{"key": 99}], schema), batch_id)
        for row in changes:
            if not order or row["stamp"] >= expected.get(row["key"], row)["stamp"]:
                expected[row["key"]] = row
    assert index_by_key(table.read(), "key") == expected

    pruned_dir = f"{output}-pruned"
    for folder in table.live_folders():
        shutil.copytree(folder, Path(pruned_dir, Path(folder).name))
    table = KeyedTable(spark, pruned_dir, schema, ["key"], order)
    assert len(table.live_folders()) == 3
    table.upsert(create_local_table(spark, [], schema), 7)
    assert (
        index_by_key(table.read(), "key") == expected and len(table.live_folders()) == 1
    )


def test_interrupt_after_publish_loses_no_rows(spark, output, monkeypatch):
    def write_and_interrupt(session, path, text):
        original_write_text(session, path, text)
        if path.endswith(PUBLISHED_MARKER):
            raise KeyboardInterrupt

    table = KeyedTable(spark, output, "id bigint", ["id"])
    original_write_text = files.write_text
    table.upsert(spark.range(2))
    monkeypatch.setattr(files, "write_text", write_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(spark.range(5))
    assert (table.read().count(), table.upserts) == (5, 2)


def test_publish_markers_are_checked_only_for_live_versions(spark, output, monkeypatch):
    for version in range(1, 67):
        Path(output, f"v{version:08d}-00000000").mkdir(parents=True)
        Path(output, f"v{version:08d}-00000000", PUBLISHED_MARKER).touch()
    monkeypatch.setattr(files, "exists", exists_spy := Mock(wraps=files.exists))
    live_folders = KeyedTable(spark, output, "id bigint", ["id"]).live_folders()
    assert [Path(folder).name[7:9] for folder in live_folders] == ["64", "65", "66"]
    assert {call.args[1] for call in exists_spy.call_args_list} == {
        f"{folder}/{PUBLISHED_MARKER}" for folder in live_folders
    }


def test_lookups_match_at_range_boundaries_and_across_files(
    spark, output, ranged_reads
):
    df = spark.range(1000).selectExpr(
        "id", "nullif(if(id between 250 and 520, 2500, 10 * id), 0) AS value"
    )
    table = KeyedTable(spark, output, df.schema, ["id"], ranged_by="value")
    table.upsert(df)
    lookup_df = spark.createDataFrame(
        [(value,) for value in (-5, 995, 2500, 8990, 9000, None)], "value bigint"
    )
    assert {row.id for row in table.read_matching(lookup_df, 6).collect()} == {
        *range(250, 521),
        899,
        900,
    }
    assert len(ranged_reads) == 6


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_input_error_lists_all_searched_paths(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError,
        match="one/loan_csv_lines.parquet.*one/loan_extracts.*two/loan_csv_lines",
    ):
        jobs.ingest_loan_csv(
            spark, f"{tmp_path}/one", fallback_dirs=[f"{tmp_path}/two"]
        )


def test_jobs_run_on_a_plain_csv_export(spark, tmp_path):
    # Synthetic export with a footer row and a non-numeric value in a numeric column.
    Path(tmp_path, "loans.csv").write_text(
        "id,loan_status,loan_amnt,int_rate,purpose\n"
        '1,Fully Paid,1000,10.5%,"car, ""used"""\n'
        "2,Charged Off,unknown,20%,house\n"
        "3,Fully Paid,3000,,\n"
        "Total amount funded: 4000\n"
    )
    cleaned_df = jobs.select_and_clean(spark, str(tmp_path))
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (1, 1000.0, 10.5, 'car, "used"', 0),
        (2, 2000.0, 20.0, "house", 1),
        (3, 3000.0, 15.25, "missing", 0),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["id,term", *(f"{loan_id},36" for loan_id in range(2000)), "", "end"]
    Path(tmp_path, "loan_extracts").mkdir()
    Path(tmp_path, "loan_extracts", "12.csv").write_text("\n".join(lines))
    Path(tmp_path, "loan_extracts", "march.csv").write_text("id\n5000\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    try:
        rows = records(read_table(spark, str(tmp_path), "loan_csv_lines"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {
        row["line_no"]: row["line"] for row in rows if row["file_id"] == 12
    } == dict(enumerate(lines, 1))
    assert jobs.ingest_loan_csv(spark, str(tmp_path)).count() == 2001


def test_metric_files_are_read_from_experiment_folders(spark, tmp_path):
    Path(tmp_path, "experiments", "3").mkdir(parents=True)
    Path(tmp_path, "experiments", "3", "metrics.json").write_text(
        '{\n  "test_auc": 0.75\n}'
    )
    (row,) = jobs.experiment_scorecard(spark, str(tmp_path)).collect()
    assert (row.experiment_id, row.fixed_test_auc, row.grid_test_auc) == (3, 0.75, None)
