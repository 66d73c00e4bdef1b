"""Tests for the exploration job and the sketch-based approximate aggregations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from creditloom import jobs
from creditloom.plans.exploration import sql
from creditloom.sources.versions import get_current_version
from tests import brute_force, odd_book
from tests.tables import assert_matches_sql, index_by_key, records


@pytest.fixture(params=["odd", "sample"])
def book_dir(request, odd_dir, sample_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def test_saved_tables_match_reference_sql(spark, odd_dir, empty_dir, output):
    jobs.explore_loans(spark, empty_dir, output)
    summary = index_by_key(jobs.explore_loans(spark, odd_dir, output), "table_name")
    version_dir = get_current_version(spark, output)
    row_count = len(brute_force.table(odd_dir, "loans"))
    assert len(summary) == 8
    assert_matches_sql(
        spark.read.parquet(f"{version_dir}/target_counts"), sql.TARGET_COUNTS, odd_dir
    )
    for name, row in summary.items():
        saved_df = spark.read.parquet(f"{version_dir}/{name}")
        assert_matches_sql(saved_df, getattr(sql, name.upper()), odd_dir)
        assert row["table_rows"] == saved_df.count()
        assert (
            row["loaded_rows"]
            == row["paid_rows"] + row["default_rows"] + row["unlabelled_rows"]
            == row_count
        )


def test_missing_columns_are_skipped(spark, data):
    data.add(
        "loans",
        odd_book.loans(Random(1), 40),
        without=["purpose", "annual_inc", "grade"],
    )
    row_counts = dict(
        jobs.explore_loans(spark, data.path)
        .select("table_name", "table_rows")
        .collect()
    )
    assert (row_counts["numeric_profile"], row_counts["feature_histograms"]) == (4, 160)
    assert (
        row_counts["default_rate_by_purpose"]
        == row_counts["loan_amount_box_by_purpose"]
        == 0
    )


def test_exploration_requires_loans_table_with_status_column(spark, data):
    with pytest.raises(FileNotFoundError, match="loans.parquet"):
        jobs.explore_loans(spark, data.path)
    with pytest.raises(ValueError, match="lacks loan_status"):
        jobs.explore_loans(
            spark, data.add("loans", [{"loan_id": 1}], without=["loan_status"])
        )


def test_high_outlier_is_clipped_into_constant_income_bin(spark, data):
    incomes = [50.0] * 200 + [9e9]
    data.add(
        "loans",
        [
            {"loan_id": i, "loan_status": "Default", "annual_inc": x}
            for i, x in enumerate(incomes)
        ],
    )
    (nonempty_bin,) = jobs.feature_histograms(spark, data.path).where("n > 0").collect()
    assert (nonempty_bin.bin, nonempty_bin.bin_low, nonempty_bin.n) == (40, 50.0, 201)


def test_approx_quantiles_are_within_rank_error(spark, book_dir):
    loans = brute_force.table(book_dir, "loans")
    for row in records(jobs.approx_numeric_quantiles(spark, book_dir)):
        values = np.array(
            [
                x
                for loan in loans
                if (x := brute_force.parse_numeric_feature(loan, row["feature"]))
                is not None
            ]
        )
        assert row["n"] == len(values)
        if not len(values):
            assert row["estimate"] is None
            continue
        level = row["percent"] / 100
        assert row["estimate"] in values
        assert (values < row["estimate"]).sum() <= (level + 0.001) * len(values) + 1
        assert (values <= row["estimate"]).sum() >= (level - 0.001) * len(values) - 1


def test_approx_cardinalities_are_within_tolerance(spark, book_dir):
    loans = brute_force.table(book_dir, "loans")
    for name, row in index_by_key(
        jobs.approx_category_cardinality(spark, book_dir), "column_name"
    ).items():
        distinct_count = len({brute_force.category(loan, name) for loan in loans})
        assert row["n_null"] == sum(loan[name] is None for loan in loans)
        assert (
            1 <= row["n_categories"] == pytest.approx(distinct_count, rel=0.05, abs=2)
        )


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark, tmp_path):
    titles_df = spark.range(0, 100_000, 1, 1).selectExpr("string(id) AS emp_title")
    estimates = set()
    for df in (titles_df, titles_df.repartition(3)):
        df.write.mode("append").parquet(f"{tmp_path}/loans.parquet")
        estimates.add(
            jobs.approx_category_cardinality(spark, str(tmp_path)).first().n_categories
        )
    assert list(estimates) == [pytest.approx(100_000, rel=0.05)]


def test_frequent_titles_include_all_heavy_hitters_and_exclude_rare_titles(
    spark, book_dir
):
    counts = Counter(loan["emp_title"] for loan in brute_force.table(book_dir, "loans"))
    del counts[None]
    actual = index_by_key(jobs.approx_frequent_titles(spark, book_dir), "emp_title")
    total = counts.total()
    assert set(actual) >= {
        title for title, count in counts.items() if count >= 0.002 * total
    }
    for title, row in actual.items():
        assert row["n_total"] == total and counts[title] >= 0.001 * total
        assert row["n_estimate"] == pytest.approx(counts[title], abs=0.001 * total)


def test_frequent_titles_are_detected_when_long_tail_exceeds_sketch_capacity(
    spark, tmp_path
):
    title_expr = "CASE WHEN id % 500 = 0 THEN 'common' WHEN id % 1001 = 1 THEN 'rare' ELSE string(id) END AS emp_title"
    spark.range(0, 400_000, 1, 4).selectExpr(title_expr).write.parquet(
        f"{tmp_path}/loans.parquet"
    )
    (actual,) = jobs.approx_frequent_titles(spark, str(tmp_path)).collect()
    assert tuple(actual) == ("common", pytest.approx(800, abs=100), 400_000)
