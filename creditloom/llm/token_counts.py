"""Token counting with a unigram vocabulary, using a trie to reuse computation across words with a common prefix."""

from __future__ import annotations

import math
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from creditloom.llm.word_exchange import map_distinct_words
from creditloom.llm.words import (
    Words,
    binary_array,
    expand_ranges,
    hash_strings,
    lengths_to_offsets,
    segment_sums,
    flatten_text_bytes,
)

# Costs are fixed-point negative log probabilities (integer millionths), so sums and ties are exact.
COST_UNITS = 10**6
# Extra cost per byte of an unknown character, relative to the rarest piece, in nats.
FALLBACK_PENALTY = 10
STEM_STEP = 4
# Bounds task memory. A trie exceeding this size is reset, which costs time but does not affect counts.
MAX_TRIE_NODES = 2**20


def read_piece_scores(path: str | Path) -> dict[bytes, float]:
    """Read the log probability of each normal piece in a SentencePiece model, replacing the word marker with a space.

    Unigram scores are returned unchanged. BPE models store only integer ranks, so their probabilities are derived
    from piece order using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_piece_ids = [
        piece
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece).replace("▁", " ").encode(): model.get_score(piece)
        for piece in normal_piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def piece_costs(scores: Mapping[bytes, float]) -> dict[bytes, int]:
    """Convert piece scores to fixed-point costs, adding a fallback cost for each out-of-vocabulary byte."""
    fallback = min(scores.values(), default=0.0) - FALLBACK_PENALTY
    all_scores = {bytes([value]): fallback for value in range(256)} | dict(scores)
    return {piece: round(-score * COST_UNITS) for piece, score in all_scores.items()}


def count_tokens(docs: DataFrame, scores: Mapping[bytes, float]) -> DataFrame:
    """Count tokens in the most likely segmentation of each full text, returning ``doc_id, n_pre_tokens, n_tokens``.

    As in SentencePiece, each text is prefixed with a space and split before each run of spaces. The corpus's distinct
    pre-tokens are shuffled by stem into buckets, with one trie per bucket. Ties go to the segmentation with the fewest
    tokens, and out-of-vocabulary characters count as one token per byte.

    Returns one row per input row, including null ids and duplicates. Null or empty texts have zero tokens. Other
    columns are ignored, and empty input produces empty output.
    """
    costs = piece_costs(scores)
    suffix_costs = {
        piece[start:]: math.inf for piece in costs for start in range(1, len(piece))
    } | costs
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(suffix_costs)

    def aggregate_counts(counts: pa.ListArray) -> dict:
        offsets = counts.offsets.to_numpy()
        return {
            "n_pre_tokens": np.diff(offsets),
            "n_tokens": segment_sums(counts.values.to_numpy(), offsets),
        }

    return map_distinct_words(
        docs,
        split=spaced_words,
        new_evaluator=lambda: ScoredTrie(broadcast_costs.value).insert,
        finish=aggregate_counts,
        columns="n_pre_tokens bigint, n_tokens bigint",
        route=stem_hashes,
    )


class ScoredTrie:
    """A trie of pre-tokens. Each node caches the cost and token count of the Viterbi path for its prefix.

    ``endings`` maps each piece to its cost and every other piece suffix to infinity, so the backward search can stop
    at the first missing key.
    """

    def __init__(self, endings: Mapping[bytes, float]):
        self.endings = endings
        self.children: dict[int, int] = {}
        self.forward: list[tuple[float, int]] = [(0, 0)]

    def insert(self, word: bytes) -> list[int]:
        """Insert a word, scoring only new nodes, and return its token count as a single-element list."""
        if len(self.forward) > MAX_TRIE_NODES:
            self.children, self.forward = {}, self.forward[:1]
        node, path = 0, self.forward[:1]
        for byte in word:
            node = self.children.setdefault(node << 8 | byte, len(self.forward))
            if node == len(self.forward):
                self.forward.append(self._extend(path, word))
            path.append(self.forward[node])
        return [path[-1][1]]

    def _extend(self, path: list[tuple[float, int]], word: bytes) -> tuple[float, int]:
        end, best = len(path), (math.inf, 0)
        for start in range(end - 1, -1, -1):
            cost = self.endings.get(word[start:end])
            if cost is None:
                break
            prefix_cost, prefix_tokens = path[start]
            best = min(best, (prefix_cost + cost, prefix_tokens + 1))
        return best


def spaced_words(texts: pa.Array) -> Words:
    """Prefix each non-empty text with a space and split it before every run of spaces."""
    data, offsets = flatten_text_bytes(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:-1] &= data[:-1] != ord(" ")
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def stem_hashes(words: pa.Array) -> np.ndarray:
    """Hash words minus their last few bytes, co-locating related words without making prefixes like 'http' hot keys."""
    data, offsets = flatten_text_bytes(words)
    lengths = np.diff(offsets)
    stem_lengths = np.where(
        lengths > STEM_STEP, (lengths - 1) // STEM_STEP * STEM_STEP, lengths
    )
    return hash_strings(
        binary_array(
            data[expand_ranges(offsets[:-1], stem_lengths)],
            lengths_to_offsets(stem_lengths),
        )
    )
