"""Tests for operators against a brute-force reference, covering the small-table and large-table code paths."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    nullif,
    spark_partition_id,
    stddev_pop,
    when,
)

from creditloom.operators import joins, splits
from creditloom.operators.bootstrap import bootstrap_mean_intervals
from creditloom.operators.cells import nested_range_buckets
from creditloom.operators.correlation import pairwise_correlations
from creditloom.operators.distributions import histograms
from creditloom.operators.frequencies import Frequencies
from creditloom.operators.ranking import first_rows_by_key, add_row_numbers
from creditloom.operators.rows import collect_at_most
from creditloom.sources.tables import create_local_table
from tests import brute_force
from tests.tables import index_by_key, records

RNG = np.random.default_rng(5)
SAMPLES = {
    "spread": RNG.normal(size=901) * 10.0 ** RNG.integers(-30, 30, 901),
    "crowded": 0.3 + RNG.random(700) * 1e-11,
    "tied": RNG.integers(-2, 3, 1000).astype(float),
    "constant": np.full(50, 0.1),
    "extreme": np.array([-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300]),
    "single": np.array([4.0]),
}
TARGETS = {
    name: (RNG.random(len(x)) < 0.2 + 0.5 * (x > np.median(x))).astype(int)
    for name, x in SAMPLES.items()
}


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def samples(spark):
    rows = [
        {"sample": name, "value": value, "p_default": value, "target": target}
        for name in SAMPLES
        for value, target in zip(SAMPLES[name], TARGETS[name])
    ]
    return create_local_table(
        spark, rows, "sample string, value double, p_default double, target int"
    )


def test_range_buckets_are_monotonic(samples):
    coarse, fine = zip(
        *samples.orderBy("value").select(*nested_range_buckets(col("value"))).collect()
    )
    assert list(coarse) == sorted(coarse) and list(fine) == sorted(fine)


def test_quantiles_are_exact(samples, either_size):
    levels = {"low": 0.0, "q25": 0.25, "median": 0.5, "q99": 0.99, "high": 1.0}
    actual = index_by_key(
        Frequencies.of(samples, ["sample"]).quantiles(levels), "sample"
    )
    for name, values in SAMPLES.items():
        expected = np.quantile(values, list(levels.values()))
        assert [actual[name][level] for level in levels] == pytest.approx(
            expected, rel=1e-15, abs=0
        )


def test_moments_are_numerically_stable_with_large_offset_and_nulls(spark):
    values = 1e12 + RNG.integers(0, 9, 101)
    df = create_local_table(
        spark, [{"x": value} for value in [*values, None, None]], "x double"
    )
    (stats,) = Frequencies.of_columns(df, ["x"]).describe().collect()
    imputed = np.append(values, [np.median(values)] * 2) - 1e12
    assert (stats.n, stats.n_missing) == (101, 2)
    assert (stats.std, stats.filled_std) == pytest.approx(
        (imputed[:-2].std(ddof=1), imputed.std()), rel=1e-12
    )


def test_histogram_is_centred_on_constant_value(samples):
    counts = Frequencies.of(samples.where("sample = 'single'"), ["sample"])
    bins = (
        histograms(counts, counts.quantiles({"low": 0, "high": 1}), 4)
        .orderBy("bin")
        .collect()
    )
    assert [(row.bin_low, row.n) for row in bins] == [
        (3.5, 0),
        (3.75, 0),
        (4.0, 1),
        (4.25, 0),
    ]


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark, either_size):
    df = spark.range(1000).select(
        (col("id") % 50 == 0).cast("int").alias("group"), F.hash("id").alias("x")
    )
    numbered_rows = sorted(map(tuple, add_row_numbers(df, ["x"], ["group"]).collect()))
    assert [row[2:] for row in numbered_rows] == [
        (position, size) for size in (980, 20) for position in range(size)
    ]


@pytest.mark.parametrize("count", [0, 3, 50])
def test_first_rows_handles_sparse_and_duplicate_keys(spark, count):
    ids = [-(2**63), 5, 6, 10**9, 2**63 - 1]
    df = create_local_table(
        spark, [{"id": value} for value in ids[::-1] + ids[:1] * 100], "id bigint"
    )
    assert dict(first_rows_by_key(df, "id", count).collect()) == {
        value: i for i, value in enumerate(ids[:count], 1)
    }


@pytest.mark.parametrize("rows, bits", [(1, 12), (7, 12), (20_001, 12), (3000, 3)])
def test_stratified_split_is_exact_and_ignores_partitioning(
    spark, monkeypatch, rows, bits
):
    monkeypatch.setattr(splits, "BITS_PER_PASS", bits)
    df = spark.range(rows).withColumn("target", (col("id") % 7 < 2).cast("int"))
    first, second = (
        index_by_key(
            splits.stratified_split(
                df.repartition(num_partitions), "id", "target", splits.TRAIN_VAL_TEST
            ),
            "id",
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    brute_force.assert_stratified(list(first.values()), "target", test=5, val=10)


def test_splits_are_independent_of_key_order_and_each_other(spark):
    df = spark.range(10_000).withColumn("target", lit(0))
    baseline_ids, *other_id_sets = (
        {row.id for row in split_df.where("split = 'test'").collect()}
        for options in ({}, {"seed": 1}, {"purpose": "other"})
        for split_df in [
            splits.stratified_split(df, "id", "target", splits.TRAIN_TEST, **options)
        ]
    )
    assert np.mean(list(baseline_ids)) == pytest.approx(5000, abs=250)
    assert [
        len(baseline_ids & other_ids) for other_ids in other_id_sets
    ] == pytest.approx([400, 400], abs=80)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_matches_plain_join_and_distributes_hot_key(
    spark, as_if_large, how
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    facts_df = spark.range(3000).withColumn("key", join_key)
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS detail")
    joined_df = joins.skew_aware_join(
        facts_df, lookup_df, "key", identity="id", how=how
    )
    assert Counter(joined_df.collect()) == Counter(
        facts_df.join(lookup_df, "key", how).collect()
    )
    partition_counts = Counter(
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 7
    )
    assert max(partition_counts.values()) < 500


def test_skew_aware_join_matches_hot_keys_of_different_types(spark, as_if_large):
    facts_df = spark.range(300).selectExpr("id", "int(id % 2) AS key")
    assert (
        joins.skew_aware_join(
            facts_df, spark.range(2).toDF("key"), "key", identity="id"
        ).count()
        == 300
    )


def test_skew_aware_anti_join_excludes_hot_key(spark, as_if_large):
    facts_df = spark.range(300).withColumn("key", nullif(col("id") % 3, lit(2)))
    unmatched_df = joins.skew_aware_join(
        facts_df, spark.range(1).toDF("key"), "key", identity="id", how="left_anti"
    )
    assert Counter(row.key for row in unmatched_df.collect()) == {1: 100, None: 100}


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="More than 4 rows"):
        collect_at_most(spark.range(5), 4, "rows")


def test_correlations_aggregate_across_batches(spark):
    df = spark.range(0, 50_000, 1, 2).selectExpr(
        "double(id) AS a",
        "if(id % 3 = 0, NULL, id + hash(id) / 1e5) AS b",
        "if(id % 3 = 0, double(id), 0.1D) AS c",
    )
    expected = df.toPandas().corr()
    actual = {
        (row.feature_a, row.feature_b): row.correlation
        for row in pairwise_correlations(df, "cab").collect()
    }
    assert actual.pop(("b", "c")) is None
    assert actual == pytest.approx(
        {("a", "b"): expected.a.b, ("a", "c"): expected.a.c}, rel=1e-10
    )


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(spark):
    df = spark.range(60_001).selectExpr(
        "id",
        "int(id > 0) + int(id > 2000) AS size",
        "if(pmod(hash(id), 9) = 0, -800D, 110D) AS gain",
    )
    actual = index_by_key(bootstrap_mean_intervals(df, "size", "id", "gain"), "size")
    assert actual == index_by_key(
        bootstrap_mean_intervals(df.repartition(7), "size", "id", "gain"), "size"
    )
    for row in records(
        df.groupBy("size").agg(F.count("*"), avg("gain"), stddev_pop("gain"))
    ):
        size, n, mean, stddev = row.values()
        std_error = stddev / np.sqrt(n)
        assert (actual[size]["n"], actual[size]["mean"]) == (n, pytest.approx(mean))
        interval = [actual[size]["ci_low"], actual[size]["ci_high"]]
        assert interval == pytest.approx(
            [mean - 1.96 * std_error, mean + 1.96 * std_error], abs=0.3 * std_error
        )
