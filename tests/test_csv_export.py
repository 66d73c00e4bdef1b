"""Tests for importing standard CSV exports. The edge-case strings and malformed records are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from creditloom import jobs
from creditloom.sources.files import read_json
from creditloom.sources.tables import read_loans
from creditloom.sources.versions import get_current_version
from tests import brute_force
from tests.tables import INF, index_by_key, records

SPECIAL_CHARACTER_VALUES = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    ' "quoted", ',
    '"',
    '""',
    "back\\",
    '\\"',
]
SPECIAL_CHARACTER_VALUES += [" ", "n/a", "nan", "#é漢", "x" * 99_999]


def write_export(
    path: Path, rows: list[dict], line_end: str = "\n", encoding: str = "utf-8"
) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerow(rows[0])
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_STRINGS).writerows(
            map(dict.values, rows)
        )
    return str(path)


def test_sample_loans_round_trip_with_multiline_fields(spark, sample_dir, tmp_path):
    loans = brute_force.table(sample_dir("sf0.01"), "loans")
    loans = [
        {
            name: None if value == "" or value != value else value
            for name, value in loan.items()
        }
        for loan in loans
    ]
    assert any("\n" in (loan["loan_desc"] or "") for loan in loans)
    write_export(tmp_path / "loans.csv", loans)
    assert records(read_loans(spark, str(tmp_path))) == loans


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_text_values(spark, tmp_path, line_end):
    rows = [
        {"loan_desc": text, "dti": -INF, "emp_title": text}
        for text in SPECIAL_CHARACTER_VALUES
    ]
    imported_df = jobs.import_csv_export(
        spark, write_export(tmp_path / "book.csv", rows, line_end)
    )
    assert records(imported_df.orderBy("row_id").drop("row_id")) == rows


def test_files_without_ids_are_unioned_by_name_with_deterministic_row_ids(
    spark, tmp_path, output
):
    export_dir = tmp_path / "my export"
    write_export(
        export_dir / "a.csv",
        [{"loan_status": "Fully Paid", "dti": 1.5, "score": "7"}] * 2,
        encoding="utf-8-sig",
    )
    write_export(
        export_dir / "b.csv", [{"dti": "", "note": "8x", "loan_status": "Charged Off"}]
    )
    with (export_dir / "b.csv").open("a") as file:
        file.write("1,too short\n1,2,3,too long\n")
    imported_df = jobs.import_csv_export(
        spark, f"{tmp_path}/absent", output, [str(export_dir)]
    )
    expected = [(row_id, "Fully Paid", 1.5, 7.0, None) for row_id in (0, 1)] + [
        (2, "Charged Off", None, None, "8x")
    ]
    assert (
        sorted(imported_df.collect())
        == sorted(jobs.import_csv_export(spark, str(export_dir)).collect())
        == expected
    )

    version_dir = get_current_version(spark, output)
    assert read_json(spark, f"{version_dir}/load_report.json") == {
        "rows": 3,
        "columns": 5,
        "rejected_records": 2,
    }
    rejected_rows = sorted(
        spark.read.parquet(f"{version_dir}/rejected_records").drop("reason").collect()
    )
    assert rejected_rows == [
        (3, "b.csv", "1,too short"),
        (4, "b.csv", "1,2,3,too long"),
    ]
    assert index_by_key(jobs.select_and_clean(spark, version_dir), "loan_id")[2] == {
        "loan_id": 2,
        "dti": 1.5,
        "target": 1,
    }


def test_logs_rejected_record_counts(spark, tmp_path, caplog):
    Path(tmp_path, "loans.csv").write_text("id,dti\n1,2\nx,3\nTotal\n")
    assert read_loans(spark, str(tmp_path)).collect() == [(1, 2.0)]
    assert "'bad id': 1" in caplog.text and "'wrong number of fields': 1" in caplog.text


def test_header_only_export_is_empty_and_missing_export_raises(spark, tmp_path):
    Path(tmp_path, "empty.csv").write_text("loan_status,dti\n")
    imported_df = jobs.import_csv_export(spark, f"{tmp_path}/empty.csv")
    assert (imported_df.columns, imported_df.count()) == (
        ["row_id", "loan_status", "dti"],
        0,
    )
    with pytest.raises(FileNotFoundError, match="one.csv.*two.csv"):
        jobs.import_csv_export(
            spark, f"{tmp_path}/one.csv", fallback_paths=[f"{tmp_path}/two.csv"]
        )
