"""Vectorized word splitting and hashing for blocks of texts, avoiding per-word Python loops."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2**21
ROW_BYTES = 64
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
LETTER_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
CHARACTER_START_BYTES = byte_class(rb"[^\x80-\xBF]")


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that divide a batch into blocks of roughly ``block_bytes`` without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    total_bytes = int(sizes.sum())
    if total_bytes:
        block_ids = (
            (np.cumsum(sizes) - sizes)
            * max(1, round(total_bytes / block_bytes))
            // total_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
        yield from (slice(start, end) for start, end in pairwise(boundaries))
        # Python workers are reused across tasks and would otherwise retain the memory of their largest batch.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values within each segment defined by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` unsigned integers, indexed by start position."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes += values[offset : offset + num_windows]
    return hashes


def sliding_window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and segment index of each sliding window that fits within a single segment."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return expand_ranges(offsets[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )


@dataclass(frozen=True)
class Words:
    """The flattened words of a block of texts. Text i spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each occurrence's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        distinct_words, word_indices = self.distinct()
        return hash_strings(distinct_words)[word_indices]


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE_BYTES) -> Words:
    """Split texts into words, defined as maximal runs of bytes in the ``word_bytes`` class."""
    data, offsets = flatten_text_bytes(texts)
    is_word_byte = byte_class_mask(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return Words(
        binary_array(
            data[is_word_byte], lengths_to_offsets(inclusive_ends - starts + 1)
        ),
        np.searchsorted(starts, offsets),
    )


def split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters and combining marks, in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    return split_words(pc.utf8_lower(cleaned), LETTER_BYTES)
