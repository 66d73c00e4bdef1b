"""Maximal-scoring segments of score sequences and their statistical significance.

The search follows Ruzzo and Tompa (1999), and the statistics follow Karlin and Altschul (1990).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from creditloom.llm.words import lengths_to_offsets

DECAY_GRID = np.geomspace(0.02, 50, 400)


class Segment(NamedTuple):
    """The half-open range ``[start, end)`` of one sequence and its total score."""

    sequence: int
    start: int
    end: int
    score: int


def find_maximal_segments(
    scores: np.ndarray, offsets: np.ndarray, thresholds: np.ndarray
) -> tuple[list[Segment], np.ndarray]:
    """Return all maximal segments that meet their sequence's threshold, and each sequence's best score.

    ``scores`` holds the concatenated integer scores of all sequences, delimited by ``offsets``. A maximal segment
    never crosses a new minimum of the prefix sum, so only excursions above a minimum that reach the threshold are
    searched. Runs in linear time.
    """
    positive_indices = np.flatnonzero(scores > 0)
    sequence_ids = np.searchsorted(offsets, positive_indices, "right") - 1
    best_scores = np.zeros(len(offsets) - 1, np.int64)
    if not len(positive_indices):
        return [], best_scores
    # Shift each sequence's prefix sums below those of earlier sequences so that the running minimum resets.
    lows = lengths_to_offsets(scores)[positive_indices] - sequence_ids * (
        np.abs(scores).sum() + 1
    )
    highs = lows + scores[positive_indices]
    excursion_starts = np.flatnonzero(lows == np.minimum.accumulate(lows))
    peak_scores = np.maximum.reduceat(highs, excursion_starts) - lows[excursion_starts]
    np.maximum.at(best_scores, sequence_ids[excursion_starts], peak_scores)

    segments = []
    meets_threshold = peak_scores >= thresholds[sequence_ids[excursion_starts]]
    for start, stop in zip(
        excursion_starts[meets_threshold],
        np.append(excursion_starts[1:], len(positive_indices))[meets_threshold],
    ):
        sequence_id = int(sequence_ids[start])
        positions = (positive_indices[start:stop] - offsets[sequence_id]).tolist()
        for first, last, low, high, _ in _scan(
            lows[start:stop].tolist(), highs[start:stop].tolist()
        ):
            if high - low >= thresholds[sequence_id]:
                segments.append(
                    Segment(
                        sequence_id, positions[first], positions[last] + 1, high - low
                    )
                )
    return segments, best_scores


class _Candidate(NamedTuple):
    first: int
    last: int
    low: int
    high: int
    lower: int


def _scan(lows: list[int], highs: list[int]) -> list[_Candidate]:
    """Run the Ruzzo-Tompa scan over the prefix sums before (``lows``) and after (``highs``) each positive score.

    Each new segment merges with the nearest candidate that starts lower, unless that candidate ends at least as high.
    """
    stack: list[_Candidate] = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, previous_index = last, len(stack) - 1
        while previous_index >= 0:
            previous = stack[previous_index]
            if previous.low < low:
                if previous.high >= high:
                    break
                first, low = previous.first, previous.low
                del stack[previous_index:]
            previous_index = previous.lower
        stack.append(_Candidate(first, last, low, high, previous_index))
    return stack


@dataclass(frozen=True)
class NullModel:
    """Null model in which a sequence of length n has about (1 + rate * n) * exp(-decay * s) segments scoring >= s."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, lengths: np.ndarray, best_scores: np.ndarray) -> NullModel:
        """Fit a zero-censored Gumbel distribution to the best scores of background sequences by maximum likelihood."""
        # Add a pseudo-observation so that the fit is defined when all scores are zero.
        lengths, best_scores = np.append(lengths, 100), np.append(best_scores, 1.0)
        num_uncensored = np.count_nonzero(best_scores)
        rates = np.array(
            [
                num_uncensored / (lengths @ np.exp(-decay * best_scores))
                for decay in DECAY_GRID
            ]
        )
        best_index = np.argmax(
            num_uncensored * np.log(DECAY_GRID * rates) - DECAY_GRID * best_scores.sum()
        )
        return cls(float(rates[best_index]), float(DECAY_GRID[best_index]))

    def surprise(self, lengths: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the negative log of the E-value, the expected number of chance segments scoring at least this high."""
        return self.decay * scores - np.log1p(self.rate * lengths)

    def score_for(self, lengths: np.ndarray, neg_log_evalue: float) -> np.ndarray:
        return (neg_log_evalue + np.log1p(self.rate * lengths)) / self.decay
