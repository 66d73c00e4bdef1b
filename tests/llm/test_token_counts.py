from __future__ import annotations

import math

import pytest
import sentencepiece

from creditloom.llm import jobs, token_counts
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_documents


@pytest.fixture(scope="module")
def scores():
    return token_counts.read_piece_scores(jobs.resolve_tokenizer_path(jobs.PIECES_FILE))


def brute_force_token_count(text: str | None, costs: dict[bytes, int]) -> int:
    """Count tokens in the lowest-cost segmentation of the full text, without pre-tokenization or a trie."""
    encoded = f" {text}".encode() if text else b""
    max_piece_len = max(map(len, costs))
    best = [(0, 0)]
    for end in range(1, len(encoded) + 1):
        starts = (
            start
            for start in range(max(0, end - max_piece_len), end)
            if encoded[start:end] in costs
        )
        best.append(
            min(
                (best[start][0] + costs[encoded[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1][1]


def test_counts_match_brute_force_segmentation(odd_docs, scores):
    costs = token_counts.piece_costs(scores)
    counts_df = token_counts.count_tokens(odd_docs, scores).select("doc_id", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        (id_, brute_force_token_count(text, costs)) for id_, text in EDGE_CASE_ROWS
    )


def test_segmentation_ranks_by_likelihood_then_length_with_byte_fallback(spark):
    scores = {b" ": -1.0, b"a": -1.0, b"b": -1.0, b"ab": -2.0, b"ba": -5.0}
    docs_df = create_documents(spark, [(1, "ab"), (2, "ba"), (3, "é"), (4, "ab  ba")])
    assert to_multiset(token_counts.count_tokens(docs_df, scores)) == to_multiset(
        [(1, 1, 2), (2, 1, 3), (3, 1, 3), (4, 2, 6)]
    )


def test_shared_prefix_is_scored_once():
    trie = token_counts.ScoredTrie(
        token_counts.piece_costs({}) | {b"alk": math.inf, b"lk": math.inf, b"walk": 1}
    )
    assert [
        trie.insert(word) for word in (b"walked", b"walks", b"walk", b"walked")
    ] == [[3], [2], [1], [3]]
    assert len(trie.forward) == 1 + len("walked") + len("s")


def test_trie_resets_at_node_limit_without_changing_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_TRIE_NODES", 4)
    trie = token_counts.ScoredTrie(token_counts.piece_costs({b"ab": -1.0}))
    assert [trie.insert(word) for word in (b"ababa", b"abc", b"ab")] == [[3], [2], [1]]
    assert len(trie.forward) == 1 + len("abc")


def test_job_approximates_sentencepiece_token_count(spark, corpus_dir, corpus_rows):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(jobs.resolve_tokenizer_path(jobs.PIECES_FILE))
    )
    rows = jobs.count_document_tokens(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_rows)
    expected_total = sum(len(tokenizer.encode(text)) for _, text in corpus_rows)
    assert sum(row.n_tokens for row in rows) == pytest.approx(expected_total, rel=0.08)


def test_empty_input_returns_no_counts(no_docs, scores):
    assert token_counts.count_tokens(no_docs, scores).collect() == []
