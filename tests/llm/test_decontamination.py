from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from creditloom.llm import decontamination, jobs, sieve, sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents,
    generate_text,
)
from tests.tables import assert_matches_sql

QUESTION = generate_text(50, 25)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (10, QUESTION),
    (2, f"{generate_text(51, 5)} {QUESTION[:120]}"),
    (2, "two WORDS"),
    (3, "One!"),
    (4, "same line same line"),
    (5, None),
    (6, "?!"),
    (None, "ÄÖÜ straße"),
]
CONTAMINATED_DOCS = [
    (20, QUESTION.upper().replace(" ", " -\n")),
    (21, f"{generate_text(1, 40)} {QUESTION} {generate_text(2, 40)} {QUESTION[:100]}"),
    (22, " ".join(QUESTION.split()[3:12])),
    (23, " ".join(QUESTION.split()[3:13])),
    (24, " ".join(reversed(QUESTION.split()))),
    (None, QUESTION),
    (None, QUESTION),
]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_ngram_matches(rows: list[tuple], items: list[tuple]):
    """Match n-grams against the benchmark, yielding each document's ID, word count, matched positions and item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        matches = [
            (start, n)
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
            if words[start : start + n] in item_ids_by_ngram
        ]
        matched_item_ids = {
            item_id
            for start, n in matches
            for item_id in item_ids_by_ngram[words[start : start + n]]
        } - {None}
        yield doc_id, len(words), {
            start + offset for start, n in matches for offset in range(n)
        }, matched_item_ids


def create_benchmark(spark, items):
    return create_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_job_matches_brute_force_and_sql(spark, corpus_dir, corpus_rows):
    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    matches = brute_force_ngram_matches(
        corpus_rows, jobs.read_corpus_table(spark, corpus_dir, "benchmark").collect()
    )
    expected = [
        (
            doc_id,
            num_words,
            len(positions),
            len(item_ids),
            hash_item_ids(item_ids),
            bool(positions),
        )
        for doc_id, num_words, positions, item_ids in matches
    ]
    assert any(row[-1] for row in expected)
    overlap_df = jobs.find_benchmark_overlap(spark, corpus_dir)
    assert to_multiset(overlap_df) == to_multiset(expected)
    assert_matches_sql(overlap_df, sql.BENCHMARK_OVERLAP, corpus_dir)


def test_edge_cases_with_saturated_prefilter_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    def to_spans(positions):
        next_positions = {position + 1 for position in positions}
        return list(
            zip(sorted(positions - next_positions), sorted(next_positions - positions))
        )

    monkeypatch.setattr(sieve, "MAX_SLOTS", 1)
    rows = EDGE_CASE_ROWS + CONTAMINATED_DOCS
    expected = [
        (doc_id, num_words, len(positions), sorted(item_ids), to_spans(positions))
        for doc_id, num_words, positions, item_ids in brute_force_ngram_matches(
            rows, BENCHMARK_ITEMS
        )
    ]
    assert to_multiset(
        decontamination.benchmark_overlap(
            create_documents(spark, rows), create_benchmark(spark, BENCHMARK_ITEMS)
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["odd items", "no items"])
def test_drops_only_contaminated_rows(spark, items):
    rows = EDGE_CASE_ROWS + CONTAMINATED_DOCS
    docs_df = create_documents(spark, rows)
    decontaminated_df = decontamination.drop_contaminated(
        docs_df, create_benchmark(spark, items)
    )
    assert decontaminated_df.columns == docs_df.columns
    assert to_multiset(decontaminated_df.select("doc_id", "text")) == to_multiset(
        row
        for row, overlap in zip(rows, brute_force_ngram_matches(rows, items))
        if not overlap[2]
    )


def test_empty_input_returns_no_overlap(spark, no_docs):
    assert (
        decontamination.benchmark_overlap(
            no_docs, create_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
