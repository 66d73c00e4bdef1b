"""Byte-level byte-pair encoding (BPE) and decoding. Each distinct word in the corpus is encoded only once."""

from __future__ import annotations

import base64
import functools
import heapq
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from creditloom.llm.documents import configure_arrow_batch_size
from creditloom.llm.word_exchange import map_distinct_words
from creditloom.llm.words import (
    Words,
    binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
)

# Pre-tokenizer regex for the public 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limits memory per task. If a bucket has more distinct words, some rare ones are evicted and re-encoded.
WORD_CACHE_SIZE = 2**20
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class DerivedColumn(NamedTuple):
    """A column's name and SQL type, and the function that computes it from a block of token id lists."""

    name: str
    kind: str
    of_ids: Callable[[pa.Array], pa.Array]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file on the driver. Each line has a base64-encoded token and its rank (the token id)."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    derived: Sequence[DerivedColumn] = (),
) -> DataFrame:
    """Tokenize full texts into ``doc_id, token_ids``, encoding each ``pattern`` match separately.

    Pre-tokens are exploded with their positions and shuffled by word. Each distinct pre-token is encoded once, and its
    ids are joined back to the positions (see ``word_exchange``). Only the vocabulary is broadcast. ``derived`` columns
    are appended after the ids; computing them here avoids a second Python worker per task.

    Returns one row per input row, including null ids and duplicate rows. Null and empty texts have no tokens, and
    special tokens are not used. On rank ties, the leftmost pair merges first. Other columns are ignored, and empty
    input produces an empty DataFrame.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a token for each of the 256 bytes"
        )
    ranks_bc = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    unassigned = unassigned_class()
    return map_distinct_words(
        docs,
        split=lambda texts: pre_tokenize(texts, pattern, unassigned),
        new_evaluator=lambda: functools.lru_cache(WORD_CACHE_SIZE)(
            functools.partial(merge_bytes, ranks_bc.value)
        ),
        finish=lambda ids: {"token_ids": ids}
        | {column.name: column.of_ids(ids) for column in derived},
        columns=", ".join(
            [
                "token_ids array<int>",
                *(f"{column.name} {column.kind}" for column in derived),
            ]
        ),
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace the ``decoded`` column, computed from ``token_ids``. See ``build_decoded_column``."""
    name, data_type, decode_tokens = build_decoded_column(
        encoded_df.sparkSession, ranks
    )
    return configure_arrow_batch_size(encoded_df).withColumn(
        name, arrow_udf(decode_tokens, data_type)("token_ids")
    )


def build_decoded_column(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> DerivedColumn:
    """Build the derived column ``decoded``, which converts token ids back to bytes.

    The lookup table is no larger than the vocabulary, so it is broadcast and joined within each task, preserving
    token order without a shuffle. A null list decodes to empty bytes; a null or unknown id raises an error.
    """
    token_table = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks, pa.large_binary()),
        }
    )
    vocab_bc = spark.sparkContext.broadcast(token_table.to_batches()[0])

    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        indices = pc.index_in(token_ids.flatten(), vocab_bc.value["id"])
        if indices.null_count:
            raise ValueError(
                f"Token id {token_ids.flatten().filter(indices.is_null())[0]} is not in the vocabulary"
            )
        data, offsets = flatten_text_bytes(vocab_bc.value["bytes"].take(indices))
        token_offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        return binary_array(data, offsets[token_offsets]).cast(pa.binary())

    return DerivedColumn("decoded", "binary", decode_tokens)


@functools.cache
def unassigned_class() -> str:
    """Build a character class of letters and digits known to ``regex`` but not to tiktoken's older Unicode version.

    Models expect tiktoken's pre-tokenization, so these characters must be treated as symbols.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    symbol_encoder = tiktoken.Encoding(
        "signs", pat_str=r"[^\p{L}\p{N}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    new_chars = symbol_encoder.decode(
        symbol_encoder.encode_ordinary(regex.sub(r"[^\p{L}\p{N}]+", "", all_chars))
    )
    code_points = np.unique([*map(ord, REPLACEMENT_CHAR + new_chars)])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


def pre_tokenize(texts: pa.Array, pattern: str, unassigned: str) -> Words:
    """Split texts into ``pattern`` matches, dictionary-encoded on the fly so each distinct match is stored once.

    Characters in the ``unassigned`` character class are treated as symbols during matching.
    """
    compiled = regex.compile(pattern)
    word_to_index = defaultdict(count().__next__)

    def find_matches(scalar: pa.Scalar, has_unassigned: bool | None) -> Iterable[str]:
        text = scalar.as_py() or ""
        if not has_unassigned:
            return compiled.findall(text)
        return (
            text[slice(*match.span())]
            for match in compiled.finditer(
                regex.sub(unassigned, REPLACEMENT_CHAR, text)
            )
        )

    matches_per_text = map(
        find_matches, texts, pc.match_substring_regex(texts, unassigned).to_pylist()
    )
    indices = [
        np.fromiter(map(word_to_index.__getitem__, matches), np.int32)
        for matches in matches_per_text
    ]
    words = pa.DictionaryArray.from_arrays(
        np.concatenate(indices), pa.array(word_to_index.keys(), pa.large_binary())
    )
    return Words(words, lengths_to_offsets(np.fromiter(map(len, indices), np.int64)))


def merge_bytes(ranks: Mapping[bytes, int], word: bytes) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair. A heap keeps the runtime near linear."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Segments are indexed by start offset. A segment merged into its left neighbour has its end set to None.
    ends: list[int | None] = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, None, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
