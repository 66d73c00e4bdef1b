from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import jobs, quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents,
    generate_text,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_edge_case_counts_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c a b c d\n \n \nx\nx\r\nx"),
        (21, "x x x x <#|>"),
        (22, "b c a"),
    ]
    scored_df = quality.score_quality(create_documents(spark, rows))
    assert to_multiset(scored_df.select(BASE_COLUMNS)) == to_multiset(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )
    assert (
        scored_df.where("base_failed and kept or not p_good between 0 and 1").count()
        == 0
    )


def test_job_matches_reference_counts_and_agrees_with_held_out_labels(
    spark, corpus_dir, corpus_rows
):
    scored_df = jobs.rate_document_quality(spark, corpus_dir)
    assert to_multiset(scored_df.select(BASE_COLUMNS)) == to_multiset(
        (doc_id, *compute_base_counts(text)) for doc_id, text in corpus_rows
    )
    labelled_df = scored_df.where("not base_failed").join(
        jobs.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled_df.select("quality", "kept"))
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


def test_keeps_documents_with_one_negative_vote_but_not_several(spark):
    # The low-quality documents are synthetic test data.
    clean_rows = [
        (doc_id, generate_text(doc_id, 100)[: -1 if doc_id % 10 == 0 else None])
        for doc_id in range(80)
    ]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 100).upper().replace(" ", "!! "))
        for doc_id in range(80, 100)
    ]
    scored_rows = quality.score_quality(
        create_documents(spark, clean_rows + low_quality_rows)
    ).collect()
    assert {row.doc_id for row in scored_rows if row.kept} == set(range(80))
    assert sum(row.kept and min(row.votes) < 0 for row in scored_rows) == 8


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_empty_input_returns_no_scores(no_docs):
    assert quality.score_quality(no_docs).collect() == []
