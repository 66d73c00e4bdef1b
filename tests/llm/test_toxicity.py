from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jobs, toxicity
from creditloom.llm.segments import NullModel, find_maximal_segments
from creditloom.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents,
    generate_text,
)

# Synthetic insult, invented for these tests.
TOXIC_PHRASE = "grumpish zorgling"
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            id_,
            f"{generate_text(id_, 60)} {TOXIC_PHRASE * (id_ % 5 == 0)} {generate_text(-id_ - 999, 60)}",
        )
        for id_ in range(100, 400)
    ]
    labels = [(id_, int(id_ % 5 == 0)) for id_, _ in rows]
    labels += [(100, 0), (101, None), (102, 7), (None, 1), (1, 0), (2, 0)]
    return toxicity.fit_toxicity(
        create_documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def brute_force_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple]:
    """Find maximal segments by definition: take the highest-scoring one (shortest on ties), then recurse on each side."""
    candidates = (
        (sum(scores[left:right]), left - right, left)
        for left, right in combinations(range(start, end + 1), 2)
    )
    score, neg_length, left = max(candidates, default=(0, 0, 0))
    if score <= 0:
        return []
    right = left - neg_length
    return [
        *brute_force_maximal_segments(scores, start, left),
        (left, right, score),
        *brute_force_maximal_segments(scores, right, end),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(-5, 5), max_size=25), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_maximal_segments_match_brute_force(sequences, min_score):
    scores = np.array([score for sequence in sequences for score in sequence], np.int64)
    actual, best_scores = find_maximal_segments(
        scores,
        lengths_to_offsets(list(map(len, sequences))),
        np.full(len(sequences), min_score),
    )
    expected = [
        brute_force_maximal_segments(sequence, 0, len(sequence))
        for sequence in sequences
    ]
    assert actual == [
        (i, *segment)
        for i, segments in enumerate(expected)
        for segment in segments
        if segment[2] >= min_score
    ]
    assert best_scores.tolist() == [
        max((segment[2] for segment in segments), default=0) for segments in expected
    ]


def test_null_model_recovers_gumbel_parameters():
    random = np.random.default_rng(2)
    lengths = random.integers(5, 5000, 20_000)
    null_model = NullModel.fit(
        lengths, np.maximum(random.gumbel(np.log(0.01 * lengths) / 1.5, 1 / 1.5), 0)
    )
    assert (null_model.rate, null_model.decay) == pytest.approx((0.01, 1.5), rel=0.08)


def test_locates_toxic_phrases_and_unseen_variants_in_long_text(spark, model):
    text = f"{generate_text(1, 5000)} {TOXIC_PHRASE} {generate_text(2, 5000)} Grumpier, zorglike! {generate_text(3, 5000)}"
    scored_row = toxicity.score_toxicity(
        create_documents(spark, [(1, text)]), model
    ).first()
    assert scored_row.score > 0.9
    assert [
        passage[:2] for passage in scored_row.passages if passage.e_value < 1e-4
    ] == [(5000, 5002), (10002, 10004)]


def test_edge_case_rows_are_non_toxic_and_preserve_columns(spark, odd_docs, model):
    scored_rows = toxicity.score_toxicity(odd_docs, model).collect()
    expected_zero_score = [
        (id_, not any(map(str.isalpha, text or ""))) for id_, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row.score == 0) for row in scored_rows
    ) == to_multiset(expected_zero_score)
    filtered_df = toxicity.drop_toxic(
        create_documents(
            spark, [*EDGE_CASE_ROWS, (None, TOXIC_PHRASE), (7, TOXIC_PHRASE)]
        ),
        model,
    )
    assert to_multiset(filtered_df) == to_multiset(odd_docs)


def test_fit_and_score_handle_empty_input(spark, odd_docs, no_docs, model):
    empty_model = toxicity.fit_toxicity(
        no_docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {
        row.score for row in toxicity.score_toxicity(odd_docs, empty_model).collect()
    } == {0.0}
    assert toxicity.score_toxicity(no_docs, model).collect() == []


def test_job_achieves_high_f1_on_held_out_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    rows = jobs.score_document_toxicity(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = rows.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion = to_multiset((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    ), confusion
