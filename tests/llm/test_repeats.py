from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import compress
from random import Random

import numpy as np
import pytest

from creditloom.llm import jobs, repeats, suffix_index
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents,
    generate_text,
)


def brute_force_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + window_size]
        for _, data in encoded_docs
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for doc_id, data in encoded_docs:
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((doc_id, len(data), spans, bytes(compress(data, keep_mask))))
    return results


def test_job_matches_brute_force(spark, sample_dir):
    rows = (
        jobs.read_corpus_table(spark, sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 200)
    ]
    assert any(0 < removed_size < size for _, size, removed_size, *_ in expected)
    assert to_multiset(
        jobs.remove_repeated_passages(spark, sample_dir("sf0.001"))
    ) == to_multiset(expected)


def test_edge_cases_and_duplicates_at_length_threshold(spark):
    below_threshold = generate_text(20, 60)[:199]
    at_threshold = generate_text(21, 60)[:200]
    repeated_passage = generate_text(22, 60)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (20, f"<{below_threshold}>"),
            (21, f"[{below_threshold}]"),
            (22, f"<{at_threshold}>"),
            (23, at_threshold),
        ),
        (24, f"{repeated_passage}é{generate_text(23, 50)}{repeated_passage}è"),
        (25, "\0" * 201),
        (26, "b" * 200),
    ]
    assert to_multiset(
        repeats.remove_duplicate_substrings(create_documents(spark, rows))
    ) == to_multiset(brute_force_repeats(rows, 200))


def test_splitting_skewed_groups_preserves_all_matches(spark, as_if_large, monkeypatch):
    for name, value in {
        "CORE_PIECES": 3,
        "BATCH_BYTES": 500,
        "CHUNK_WINDOWS": 37,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    rng = Random(3)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    rows = [
        (doc_id, f"{generate_noise()} a line in every text {generate_noise()}")
        for doc_id in range(200)
    ]
    assert to_multiset(
        repeats.remove_duplicate_substrings(create_documents(spark, rows), 30)
    ) == to_multiset(brute_force_repeats(rows, 30))


def test_index_levels_merge_in_powers_of_two_and_stay_sorted(monkeypatch):
    monkeypatch.setattr(suffix_index, "SCAN_SUFFIXES", 7)
    rng, index, windows = Random(4), suffix_index.IndexFamily(6), []
    for _ in range(11):
        data = bytes(rng.choices(b"\0a\xff", k=rng.randint(6, 90)))
        index.add(np.frombuffer(data, np.uint8), np.arange(len(data) - 5))
        windows += [data[start : start + 6] for start in range(len(data))]
        assert index.matched().tolist() == [
            len(window) == 6 and windows.count(window) > 1 for window in windows
        ]
    assert [level.batches for level in index.levels] == [8, 2, 1]
    for level in index.levels:
        prefixes = [level.text[start : start + 6].tobytes() for start in level.suffixes]
        assert prefixes == sorted(prefixes)


def test_empty_input_returns_no_rows(no_docs):
    assert repeats.remove_duplicate_substrings(no_docs).collect() == []


def test_rejects_window_too_short_for_anchor(no_docs):
    with pytest.raises(ValueError, match="at least 24 bytes"):
        repeats.remove_duplicate_substrings(no_docs, 23)
