"""Tests for the end-to-end study and the command-line interface."""

from __future__ import annotations

import pytest

from creditloom import jobs
from creditloom.command_line import main
from creditloom.plans import study
from tests.tables import records


def test_command_line_runs_a_job_with_options(spark, odd_dir, output):
    assert (
        main(
            [
                "top_categories",
                odd_dir,
                "--columns",
                '["grade"]',
                "--count",
                "1",
                "--result",
                output,
            ]
        )
        == 0
    )
    assert [
        (row.column_name, row.rank) for row in spark.read.parquet(output).collect()
    ] == [("grade", 1)]


def test_command_line_lists_every_job(capsys):
    assert main([]) == 0 and main(["no_such_job"]) == 2
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in jobs.JOBS)
