"""A log-structured set of suffix arrays that indexes the text processed by a single Spark task.

Each new batch gets its own suffix array, which is merge-scanned against every level to find long matches. Levels with
the same number of batches are then merged, like carries in a binary counter. This keeps the number of levels
logarithmic, and no suffix is sorted twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SCAN_SUFFIXES = 8192


@dataclass(frozen=True)
class Level:
    """A text buffer, its suffix array sorted by the first ``width`` bytes, and a mask of matched start offsets."""

    width: int
    text: np.ndarray
    suffixes: np.ndarray
    matched: np.ndarray
    batches: int = 1

    @classmethod
    def build(cls, width: int, text: np.ndarray, starts: np.ndarray) -> Level:
        """Sort the suffixes at the given start offsets and mark adjacent suffixes with equal prefixes."""
        order = np.argsort(_suffix_prefixes(text, starts, width), kind="stable")
        level = cls(
            width, text, starts[order].astype(np.int32), np.zeros(len(text), bool)
        )
        for offset in range(0, len(starts), SCAN_SUFFIXES):
            prefixes = level.heads(offset, SCAN_SUFFIXES + 1)
            matches = offset + np.flatnonzero(prefixes[1:] == prefixes[:-1])
            level.matched[level.suffixes[matches]] = level.matched[
                level.suffixes[matches + 1]
            ] = True
        return level

    def heads(self, offset: int, count: int) -> np.ndarray:
        return _suffix_prefixes(
            self.text, self.suffixes[offset : offset + count], self.width
        )

    def merge_scan(self, newer: Level) -> np.ndarray:
        """Mark matches between both levels and return each newer suffix's insertion point in this level."""
        insertion_points = np.full(len(newer.suffixes), len(self.suffixes), np.int32)
        stride = min(
            SCAN_SUFFIXES, 1 + SCAN_SUFFIXES * len(newer.suffixes) // len(self.suffixes)
        )
        old_offset = new_offset = 0
        while old_offset < len(self.suffixes) and new_offset < len(newer.suffixes):
            old_prefixes = self.heads(old_offset, SCAN_SUFFIXES)
            new_prefixes = newer.heads(new_offset, stride)
            probes = new_prefixes[
                : np.searchsorted(new_prefixes, old_prefixes[-1:], "right")[0]
            ]
            positions = np.searchsorted(old_prefixes, probes)
            matches = np.flatnonzero(old_prefixes[positions] == probes)
            self.matched[self.suffixes[old_offset + positions[matches]]] = (
                newer.matched[newer.suffixes[new_offset + matches]]
            ) = True
            insertion_points[new_offset : new_offset + len(probes)] = (
                old_offset + positions
            )
            old_offset += (
                positions[-1] if len(probes) == len(new_prefixes) else len(old_prefixes)
            )
            new_offset += len(probes)
        return insertion_points

    def merged(self, newer: Level, insertion_points: np.ndarray) -> Level:
        suffixes = np.insert(
            self.suffixes, insertion_points, newer.suffixes + len(self.text)
        )
        text = np.append(self.text, newer.text)
        matched = np.append(self.matched, newer.matched)
        return Level(self.width, text, suffixes, matched, self.batches + newer.batches)


@dataclass
class IndexFamily:
    """Suffix array levels, ordered from oldest and largest to newest and smallest."""

    width: int
    levels: list[Level] = field(default_factory=list)

    def add(self, text: np.ndarray, starts: np.ndarray) -> None:
        """Index a batch's suffixes at ``starts``. Requires at least one suffix, each at least ``width`` bytes long."""
        newer = Level.build(self.width, text, starts)
        insertion_points = [level.merge_scan(newer) for level in self.levels]
        while self.levels and self.levels[-1].batches == newer.batches:
            older = self.levels.pop()
            newer = older.merged(
                newer,
                insertion_points[-1] if newer.batches == 1 else older.merge_scan(newer),
            )
        self.levels.append(newer)

    def matched(self) -> np.ndarray:
        """Return a mask over all added bytes, true where an indexed suffix has a duplicate ``width``-byte prefix."""
        return np.concatenate([level.matched for level in self.levels])


def _suffix_prefixes(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(text, width)[starts].view(f"S{width}").ravel()
