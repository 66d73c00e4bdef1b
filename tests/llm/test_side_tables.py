from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length

from creditloom.llm import sieve
from creditloom.llm.documents import StagedTable, to_keyed_rows
from tests.llm.corpus import to_multiset, uses_python_workers

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_JOINED_SLOTS": 1, "FIELDS": (63,)}, {"MAX_SIFTED_KEYS": 0}]
)
def test_matches_plain_join_with_default_saturated_or_disabled_bloom_filter(
    odd_docs, as_if_large, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(sieve, name, value)
    texts_df = to_keyed_rows(odd_docs)
    subset_df = texts_df.where(
        col("key.doc_id").isNull() | col("key.doc_id").isin(1, 7, 8)
    )
    staged = StagedTable.stage(
        subset_df.select("key", length("row.text").alias("length"))
    )
    for how in JOIN_TYPES:
        assert to_multiset(staged.join_to_texts(texts_df, "key", how)) == to_multiset(
            texts_df.join(staged.table, "key", how)
        )


def test_empty_staged_table_matches_no_rows(odd_docs, as_if_large):
    texts_df = to_keyed_rows(odd_docs)
    staged = StagedTable.stage(texts_df.select("key").limit(0))
    assert staged.join_to_texts(texts_df, "key").isEmpty()
    assert to_multiset(
        staged.join_to_texts(texts_df, "key", "left_anti")
    ) == to_multiset(texts_df)


@pytest.mark.parametrize(
    ("slots", "most_strays"), [(sieve.MAX_JOINED_SLOTS, 0.002), (64, 0.2)]
)
def test_bloom_filter_false_positive_rate_is_bounded(
    spark, monkeypatch, slots, most_strays
):
    monkeypatch.setattr(sieve, "MAX_JOINED_SLOTS", slots)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(50_000), spark.range(1024), "id", 1024
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= set(range(1024))
        and len(candidate_ids) - 1024 < most_strays * 50_000
    )
    assert unmatched_df.count() == 50_000 - len(candidate_ids)
    assert not uses_python_workers(candidates_df)
