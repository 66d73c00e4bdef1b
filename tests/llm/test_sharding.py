from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import replace

import pytest

from creditloom.llm import jobs, sharding
from creditloom.llm.sharding import Shard
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, uses_python_workers

NUM_ROWS = 40_000


def count_shard_moves(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> dict[tuple[int, int], int]:
    assignments_df = sharding.assign_shards(
        sharding.assign_shards(spark.range(NUM_ROWS).toDF("doc_id"), old_tree),
        new_tree,
        "later",
    )
    return {
        (old_shard, new_shard): count
        for old_shard, new_shard, count in assignments_df.groupBy("shard", "later")
        .count()
        .collect()
    }


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [Shard(0, 0, 0, 1), Shard(0, 0, 1, 2), Shard(0, 1, 2, 3), Shard(1, 0, 3, 4)]
    assert count_shard_moves(spark, tree, tree) == pytest.approx(
        {(n, n): NUM_ROWS * (n + 1) / 10 for n in range(4)}, rel=0.05
    )


def test_adding_region_moves_proportional_share_only_to_new_shard(spark):
    move_counts = count_shard_moves(
        spark, sharding.build_uniform_tree(8), sharding.build_uniform_tree(9)
    )
    assert {
        new_shard for old_shard, new_shard in move_counts if new_shard != old_shard
    } == {8}
    assert sum(move_counts[old_shard, 8] for old_shard in range(8)) == pytest.approx(
        NUM_ROWS / 9, rel=0.05
    )


def test_rebalancing_moves_rows_only_into_reweighted_subtrees(spark):
    tree = sharding.build_uniform_tree(8)
    rebalanced_tree = [
        replace(tree[0], weight=0.5),
        replace(tree[1], weight=1.5),
        *tree[2:],
    ]
    assert {
        pair
        for pair in count_shard_moves(spark, tree, rebalanced_tree)
        if pair[0] != pair[1]
    } == {(0, 1)}
    upweighted_tree = [replace(tree[0], weight=3), *tree[1:]]
    assert all(
        new_shard < 4
        for old_shard, new_shard in count_shard_moves(spark, tree, upweighted_tree)
        if new_shard != old_shard
    )


def test_write_shards_preserves_edge_case_rows_with_contiguous_slots(
    spark, odd_docs, output
):
    sharding.write_shards(
        odd_docs.selectExpr("*", "'old' as shard", "'old' as slot"),
        sharding.build_uniform_tree(3),
        output,
    )
    written_df = spark.read.parquet(output)
    assert set(written_df.columns) == {*odd_docs.columns, "shard", "slot"}
    rows = written_df.collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)


def test_job_returns_metadata_for_every_document_without_python_workers(
    spark, corpus_dir, corpus_rows
):
    result_df = jobs.shard_documents(spark, corpus_dir)
    rows = result_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in corpus_rows
    ]
    assert result_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)
    assert not uses_python_workers(result_df)


def test_slots_do_not_depend_on_partitioning(spark):
    assignments_df = sharding.assign_shards(
        spark.range(500).toDF("doc_id"), sharding.build_uniform_tree(4)
    )
    assert to_multiset(
        sharding.assign_slots(assignments_df.coalesce(1))
    ) == to_multiset(sharding.assign_slots(assignments_df.repartition(7)))


def test_empty_input_returns_no_slots(no_docs):
    assert (
        sharding.assign_slots(
            sharding.assign_shards(no_docs, sharding.build_uniform_tree(8))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0), Shard(1, 0, 0)], [Shard(0, 0, 0, 0.0)]]
)
def test_rejects_invalid_shard_tree(no_docs, tree):
    with pytest.raises(ValueError):
        sharding.assign_shards(no_docs, tree)
